"""Typed inputs shared by the named queries, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.operators import wire
from soundfield.operators.condition import validate_readings
from soundfield.sources import tables


#: Input tables carrying per-record work (JSON decoding, frames, grids).
RECORD_TABLES = {"gateway_messages", "reading_records", "enriched_records", "entity_positions", "trace_lines"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name, spread=name in RECORD_TABLES)


def pois(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_pois(table(spark, root, "poi_sites"))


def noise_bands(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_noise_bands(table(spark, root, "loudness_bands"))


def day_periods(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_day_periods(table(spark, root, "day_periods"))


def regions(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_regions(table(spark, root, "region_configs"))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Readable enriched topic records, decoded."""
    return wire.decode_enriched(table(spark, root, "enriched_records"))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Reading topic records decoded, malformed ones included (flagged)."""
    return wire.decode_readings(table(spark, root, "reading_records"))


def complete_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readable reading records with position, level and time all present."""
    return readings(spark, root).filter(
        ~F.col("malformed") & F.col("lat").isNotNull() & F.col("lon").isNotNull() &
        F.col("db").isNotNull() & F.col("ts").isNotNull())


def judged_messages(spark: SparkSession, root: str) -> DataFrame:
    """Gateway messages decoded and given their rejection reason (null = valid)."""
    return validate_readings(wire.decode_sensor_messages(table(spark, root, "gateway_messages")))


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    return judged_messages(spark, root).filter(F.col("reject_reason").isNull())
