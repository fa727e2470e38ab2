"""Locality keys and grid cells for positions given in degrees or planar units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def locality_part(coord: Column) -> Column:
    """One coordinate's part of the locality key.

    The coordinate is printed with six decimals (Java's formatter rounds the
    shortest decimal text half away from zero), then the integer part, with its
    minus sign, and the first two decimals are kept and the point dropped:
    45.4641 -> '4546', -0.004 -> '-000'.
    """
    six = F.format_string("%.6f", coord)
    return F.concat(F.regexp_extract(six, r"^(-?[0-9]+)\.", 1),
                    F.regexp_extract(six, r"\.([0-9]{2})", 1))


def locality_key(lat: Column, lon: Column) -> Column:
    """Routing key of a position: latitude part then longitude part.

    Different positions can share a key, e.g. (1.23, 14.56) and (12.31, 4.56),
    so the key only spreads records over topic partitions; it identifies no cell.
    """
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(locality_part(lat), locality_part(lon)))


def grid_cell(coord: Column, width: float | Column) -> Column:
    """Index of the grid cell of a coordinate for cells ``width`` wide."""
    return F.floor(coord / width)
