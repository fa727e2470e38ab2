"""Noise exposure of simulated people and vehicles.

Each entity is a noise source with its kind's level and audible radius and a
receiver at its position. An entity's exposure at a tick is the plain sum of the
levels of every source in its region that it is strictly inside the radius of,
itself included (an arithmetic sum as in the source system, not an energy sum).

The pair search is a grid equi-join: sources of one kind are bucketed into cells
as wide as that kind's radius and copied into the 3 x 3 neighbourhood; each
receiver looks up its own cell in each kind's grid. Only pairs in neighbouring
cells are ever formed, never all pairs of a region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundfield.functions.geo import grid_cell

#: Largest region table, in rows, that is broadcast to the position scan.
MAX_BROADCAST_REGIONS = 200_000
#: Cells are this much wider than the radius so that rounding in the division
#: can never put a source and a receiver inside its radius two cells apart.
_CELL_MARGIN = 1.0 + 1e-9


def _small(df: DataFrame, max_rows: int) -> DataFrame:
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_region(positions: DataFrame, regions: DataFrame) -> DataFrame:
    """Positions (identical repeats once) with their region's parameters:
    ``level`` and ``radius`` of the entity's kind and the region ``threshold``.
    Positions of undefined regions are left out."""
    params = regions.select("region_id", "person_level", "vehicle_level", "person_radius",
                            "vehicle_radius", "threshold")
    unique = positions.dropDuplicates(["entity_id", "tick"])
    joined = unique.join(_small(params, MAX_BROADCAST_REGIONS), "region_id", "inner")
    kind = F.col("kind")
    return joined.select(
        "region_id", "tick", "entity_id", "kind", "x", "y",
        F.when(kind == "person", F.col("person_level")).when(kind == "vehicle", F.col("vehicle_level")).alias("level"),
        F.when(kind == "person", F.col("person_radius")).when(kind == "vehicle", F.col("vehicle_radius")).alias("radius"),
        "threshold")


def _kind_radii(regions: DataFrame) -> DataFrame:
    return regions.select("region_id", F.explode(F.array(
        F.struct(F.lit("person").alias("skind"), F.col("person_radius").alias("cell_w")),
        F.struct(F.lit("vehicle").alias("skind"), F.col("vehicle_radius").alias("cell_w")),
    )).alias("k")).select("region_id", "k.skind", "k.cell_w").filter(F.col("cell_w") > 0)


def noise_exposure(located: DataFrame, regions: DataFrame) -> DataFrame:
    """Exposure ``db`` per entity and tick from positions with level and radius
    (as produced by :func:`attach_region`). Extra receiver columns (such as
    ``threshold``) are carried through."""
    carried = [c for c in located.columns if c not in ("level", "radius")]
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    sources = (located.filter(F.col("level").isNotNull() & (F.col("radius") > 0))
               .select("region_id", "tick", F.col("kind").alias("skind"),
                       F.col("x").alias("sx"), F.col("y").alias("sy"),
                       F.col("level").alias("slevel"), F.col("radius").alias("sr"),
                       grid_cell(F.col("x"), F.col("radius") * _CELL_MARGIN).alias("scx"),
                       grid_cell(F.col("y"), F.col("radius") * _CELL_MARGIN).alias("scy"))
               .select("*", F.explode(offsets).alias("dx"))
               .select("*", F.explode(offsets).alias("dy"))
               .select("region_id", "tick", "skind", "sx", "sy", "slevel", "sr",
                       (F.col("scx") + F.col("dx")).alias("cx"), (F.col("scy") + F.col("dy")).alias("cy")))
    radii = _small(_kind_radii(regions), 2 * MAX_BROADCAST_REGIONS)
    receivers = (located.select(*carried).join(radii, "region_id", "inner")
                 .withColumn("cx", grid_cell(F.col("x"), F.col("cell_w") * _CELL_MARGIN))
                 .withColumn("cy", grid_cell(F.col("y"), F.col("cell_w") * _CELL_MARGIN)))
    pairs = receivers.join(sources, ["region_id", "tick", "skind", "cx", "cy"], "inner")
    dist = F.sqrt((F.col("x") - F.col("sx")) ** 2 + (F.col("y") - F.col("sy")) ** 2)
    heard = pairs.filter(dist < F.col("sr")).select(*carried, F.col("slevel").alias("heard"))
    # every receiver appears once with nothing heard, so it has a row even if
    # it hears no source at all
    silent = located.select(*carried, F.lit(0.0).alias("heard"))
    return heard.unionByName(silent).groupBy(*carried).agg(F.sum("heard").alias("db"))


def region_exposure_summary(exposure: DataFrame) -> DataFrame:
    """Per region and kind: entity-ticks, mean and maximum exposure, and how many
    exceed the region threshold (null when the region has none)."""
    return (exposure.groupBy("region_id", "kind")
            .agg(F.count(F.lit(1)).alias("entity_ticks"), F.avg("db").alias("avg_db"),
                 F.max("db").alias("max_db"), F.max("threshold").alias("_thr"),
                 F.count(F.when(F.col("db") > F.col("threshold"), F.lit(1))).alias("_above"))
            .select("region_id", "kind", "entity_ticks", "avg_db", "max_db",
                    F.when(F.col("_thr").isNotNull(), F.col("_above")).alias("above")))


def without_vehicles(located: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region, how loud it is for its people, and how loud it would be if
    only people were heard: mean exposure and rows above the region's threshold
    (null when it has none)."""
    person, above = F.col("kind") == "person", F.count(F.when(F.col("db") > F.col("threshold"), F.lit(1)))

    def heard(sources: DataFrame, name: str) -> DataFrame:
        return (noise_exposure(sources, regions).filter(person).groupBy("region_id")
                .agg(F.count(F.lit(1)).alias("person_ticks"), F.avg("db").alias(f"avg_{name}db"),
                     F.when(F.max("threshold").isNotNull(), above).alias(f"{name}above")))

    return (heard(located, "").join(heard(located.filter(person), "quiet_").drop("person_ticks"), "region_id")
            .select("region_id", "person_ticks", "avg_db", "avg_quiet_db", "above", "quiet_above"))


def exposure_exceedances(smoothed: DataFrame) -> DataFrame:
    """Per region: smoothed rows, flagged rows, flagged entities, first flagged tick."""
    flagged = F.coalesce(F.col("exceeded"), F.lit(False))
    return (smoothed.groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(flagged, F.lit(1))).alias("flagged_rows"),
                 F.count_distinct(F.when(flagged, F.col("entity_id"))).alias("flagged_entities"),
                 F.min(F.when(flagged, F.col("tick"))).alias("first_tick")))
