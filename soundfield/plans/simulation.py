"""Named queries and the batch job over simulated positions: region parameters,
exposure, trailing smoothing and the simulator's reading feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.functions.geo import locality_key
from soundfield.operators import condition as C
from soundfield.operators import exposure as X
from soundfield.operators import wire as W
from soundfield.plans import inputs as I
from soundfield.session import new_work_dir
from soundfield.sources import topic as TP

#: Simulation clock: tick 0 and the seconds between ticks.
SIMULATION_START = dt.datetime(2025, 12, 15, tzinfo=dt.timezone.utc)
TICK_SECONDS = 10


def located(spark: SparkSession, root: str) -> DataFrame:
    return X.attach_region(I.table(spark, root, "entity_positions"), I.regions(spark, root))


def attach_region(spark: SparkSession, root: str) -> DataFrame:
    return located(spark, root)


def exposure(spark: SparkSession, root: str) -> DataFrame:
    """Exposure per entity and tick, with the region threshold carried along."""
    return X.noise_exposure(located(spark, root), I.regions(spark, root))


def noise_exposure(spark: SparkSession, root: str) -> DataFrame:
    return exposure(spark, root).select("region_id", "tick", "entity_id", "kind", "x", "y", "db")


def smoothed_exposure(exposed: DataFrame) -> DataFrame:
    """Trailing 6-tick frames per entity against its region threshold; entities
    of regions without a threshold are left out."""
    return C.smooth_trailing(exposed.filter(F.col("threshold").isNotNull()), "threshold", 6,
                             ["entity_id"], ["tick"])


def smooth_trailing(spark: SparkSession, root: str) -> DataFrame:
    return smoothed_exposure(exposure(spark, root)).select(
        "region_id", "entity_id", "tick", "x", "y", "db", "exceeded")


def exposure_readings(smoothed: DataFrame, start: dt.datetime = SIMULATION_START,
                      tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Smoothed exposure as readings: event time from the tick and the locality
    key of the planar position."""
    start_s = int(start.timestamp())
    return smoothed.select(
        "region_id", "entity_id", "tick",
        F.timestamp_seconds(F.lit(start_s) + F.col("tick") * F.lit(tick_seconds)).alias("ts"),
        "x", "y", "db", "exceeded", locality_key(F.col("x"), F.col("y")).alias("key"))


def publish_exposure(readings: DataFrame, sink, batch_id: int = 0) -> None:
    """Publish exposure readings in the simulator dialect, identified by entity and tick."""
    value = W.reading_value(F.col("x"), F.col("y"), F.col("db"), F.col("exceeded"), F.col("ts"), "simulator")
    TP.write_topic(readings.select(F.col("entity_id").alias("source_partition"), F.col("tick").alias("source_offset"),
                                   "key", value.alias("value")), sink, batch_id)


def run_exposure_feed(positions: DataFrame, regions: DataFrame, out_dir: str, sink=None) -> DataFrame:
    """The simulator feed over a batch of positions: store the exposure readings
    and publish them. ``sink`` is a folder or the options of a broker; by default
    ``<out_dir>/readings-topic``. Returns the stored readings."""
    exposed = X.noise_exposure(X.attach_region(positions, regions), regions)
    path = f"{out_dir}/readings"
    exposure_readings(smoothed_exposure(exposed)).write.mode("overwrite").parquet(path)
    stored = positions.sparkSession.read.parquet(path)
    publish_exposure(stored, sink or f"{out_dir}/readings-topic")
    return stored


def exposure_feed(spark: SparkSession, root: str) -> DataFrame:
    return run_exposure_feed(I.table(spark, root, "entity_positions"), I.regions(spark, root),
                             new_work_dir(spark, "exposure-feed"))


def region_exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    return X.region_exposure_summary(exposure(spark, root))


def exposure_without_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return X.without_vehicles(located(spark, root), I.regions(spark, root))


def exposure_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return X.exposure_exceedances(smoothed_exposure(exposure(spark, root)))
