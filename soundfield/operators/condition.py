"""Conditioning of sensor readings: validation, outlier repair and smoothing.

Repair and smoothing are count-based frames per sensor ("this reading and the
next nine"), evaluated with :mod:`soundfield.operators.frames` so that a sensor
sending a large share of all messages is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundfield.operators.frames import (
    DEFAULT_CHUNK_ROWS, HALO, RN, chunked, frame_mean, frame_size, frame_window, number_rows,
)


def validate_readings(decoded: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Add ``reject_reason``: ``malformed`` for unreadable input, else ``missing``
    for a null level (or exactly 0, which a drained sensor sends), else
    ``negative`` for a level below 0, else null (valid). Positions are not
    checked; each row is judged on its own."""
    db = F.col("db")
    missing = db.isNull() | (db == 0) if zero_is_missing else db.isNull()
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(missing, F.lit("missing"))
              .when(db < 0, F.lit("negative")))
    return decoded.withColumn("reject_reason", reason)


def _repair(value: str, mean: Column, tol: float | None) -> Column:
    if tol is None:
        return F.col(value)
    return F.when(F.abs(F.col(value) - mean) > tol, mean).otherwise(F.col(value))


def _repaired_flag(value: str, mean: Column, tol: float | None) -> Column:
    if tol is None:
        return F.lit(False)
    return F.coalesce(F.abs(F.col(value) - mean) > tol, F.lit(False))


def _repair_columns(df: DataFrame, group_cols: list[str], size: int, coord_tol: float,
                    db_tol: float | None, lat: str, lon: str) -> DataFrame:
    w = frame_window(group_cols, 0, size - 1)
    means = {c: frame_mean(c, w) for c in (lat, lon, "db")}
    tols = {lat: coord_tol, lon: coord_tol, "db": db_tol}
    out = df.withColumn("_frame", frame_size(w))
    for c in (lat, lon, "db"):
        out = out.withColumn(f"_m_{c}", means[c])
    flags = [_repaired_flag(c, F.col(f"_m_{c}"), tols[c]) for c in (lat, lon, "db")]
    out = out.withColumn("repaired", flags[0] | flags[1] | flags[2])
    for c in (lat, lon, "db"):
        out = out.withColumn(c, _repair(c, F.col(f"_m_{c}"), tols[c]))
    return (out.filter(F.col("_frame") == size)
            .drop("_frame", *[f"_m_{c}" for c in (lat, lon, "db")]))


def _smooth_columns(df: DataFrame, group_cols: list[str], start: int, end: int,
                    threshold: Column, inclusive: bool, lat: str, lon: str) -> DataFrame:
    w = frame_window(group_cols, start, end)
    size = end - start + 1
    out = (df.withColumn("_frame", frame_size(w))
           .withColumn("_m_lat", frame_mean(lat, w)).withColumn("_m_lon", frame_mean(lon, w))
           .withColumn("_m_db", frame_mean("db", w)))
    loud = (F.col("_m_db") >= threshold) if inclusive else (F.col("_m_db") > threshold)
    loud = F.coalesce(loud, F.lit(False))
    out = (out.withColumn("exceeded", loud)
           .withColumn(lat, F.when(loud, F.col(lat)).otherwise(F.col("_m_lat")))
           .withColumn(lon, F.when(loud, F.col(lon)).otherwise(F.col("_m_lon")))
           .withColumn("db", F.when(loud, F.col("db")).otherwise(F.col("_m_db"))))
    return out.filter(F.col("_frame") == size).drop("_frame", "_m_lat", "_m_lon", "_m_db")


SENSOR_ORDER = ["ts", "seq", "msg_id"]


def repair_outliers(raw: DataFrame, size: int = 10, coord_tol: float = 0.001,
                    db_tol: float | None = 0.001, group_cols: list[str] | None = None,
                    order_cols: list[str] | None = None,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Compare each reading with the mean of itself and the next ``size - 1``
    readings of its sensor (original values). A coordinate or level further than
    its tolerance from the mean becomes the mean; ``repaired`` says whether any
    did. The last ``size - 1`` readings of each sensor have no full frame and
    yield no row. ``db_tol=None`` leaves levels alone."""
    groups = group_cols or ["sensor_id"]
    order = order_cols or SENSOR_ORDER
    framed = chunked(number_rows(raw, groups, order), ahead=size - 1, chunk_rows=chunk_rows)
    out = _repair_columns(framed, groups, size, coord_tol, db_tol, "lat", "lon")
    return out.filter(~F.col(HALO)).drop(HALO, "_chunk", RN)


def smooth_leading(readings: DataFrame, size: int = 6, threshold: float = 50.0,
                   group_cols: list[str] | None = None, order_cols: list[str] | None = None,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Frames of a reading and the next ``size - 1`` of its sensor. If the mean
    level is at or above ``threshold`` the reading passes unchanged, flagged
    ``exceeded``; otherwise position and level become the frame means. The last
    ``size - 1`` readings of each sensor yield no row."""
    groups = group_cols or ["sensor_id"]
    order = order_cols or SENSOR_ORDER
    framed = chunked(number_rows(readings, groups, order), ahead=size - 1, chunk_rows=chunk_rows)
    out = _smooth_columns(framed, groups, 0, size - 1, F.lit(threshold), True, "lat", "lon")
    return out.filter(~F.col(HALO)).drop(HALO, "_chunk", RN)


def condition_sensor_readings(valid: DataFrame, repair_size: int = 10, smooth_size: int = 6,
                              coord_tol: float = 0.001, db_tol: float | None = 0.001,
                              threshold: float = 50.0, group_cols: list[str] | None = None,
                              order_cols: list[str] | None = None,
                              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Repair, then smooth, in one shuffle: both frames run over the same
    ``(sensor, chunk)`` partitioning, with a halo covering both frames.
    Equals ``smooth_leading(repair_outliers(valid))``."""
    groups = group_cols or ["sensor_id"]
    order = order_cols or SENSOR_ORDER
    halo = (repair_size - 1) + (smooth_size - 1)
    framed = chunked(number_rows(valid, groups, order), ahead=halo, chunk_rows=chunk_rows)
    repaired = _repair_columns(framed, groups, repair_size, coord_tol, db_tol, "lat", "lon")
    smoothed = _smooth_columns(repaired, groups, 0, smooth_size - 1, F.lit(threshold), True, "lat", "lon")
    return smoothed.filter(~F.col(HALO)).drop(HALO, "_chunk", RN, "repaired")


def smooth_trailing(readings: DataFrame, threshold: str | float = "threshold", size: int = 6,
                    group_cols: list[str] | None = None, order_cols: list[str] | None = None,
                    x: str = "x", y: str = "y", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Frames of a reading and the ``size - 1`` before it. If the mean level is
    strictly above the threshold (a number or a column name) the reading passes
    unchanged, flagged ``exceeded``; otherwise position and level become the
    frame means. The first ``size - 1`` readings of each group yield no row."""
    groups = group_cols or ["entity_id"]
    order = order_cols or ["tick"]
    thr = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    framed = chunked(number_rows(readings, groups, order), behind=size - 1, chunk_rows=chunk_rows)
    out = _smooth_columns(framed, groups, -(size - 1), 0, thr, False, x, y)
    return out.filter(~F.col(HALO)).drop(HALO, "_chunk", RN)
