"""Lookup tables and region parameter files as typed DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundfield.functions.numeric import parse_decimal_text, parse_integer_text
from soundfield.session import file_status


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``. With ``spread``, a table
    whose files give fewer scan splits than the cluster has cores is
    redistributed round-robin, so per-row work such as JSON parsing is not
    left to a few tasks; a large table already has enough splits and is read
    as it is."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` redistributed over the default parallelism when it has fewer
    partitions than that (an unsplittable file), else unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def load_dimension(spark: SparkSession, source, table: str) -> DataFrame:
    """A lookup table from a folder of parquet tables (``source`` is the folder)
    or over JDBC (``source`` is a dict of JDBC options with ``url``); pass the
    result to :func:`load_pois`, :func:`load_noise_bands` or
    :func:`load_day_periods`."""
    if isinstance(source, dict):
        return spark.read.format("jdbc").options(dbtable=table, **source).load()
    return read_table(spark, source, table)


def load_pois(places: DataFrame) -> DataFrame:
    """Places of interest as ``poi_id, poi_lat, poi_lon, poi_name``.

    Coordinates stored as 32-bit floats are widened exactly to doubles; names are
    kept byte for byte (padding, case, Unicode, null).
    """
    return places.select(
        F.col("id").cast("bigint").alias("poi_id"),
        F.col("lan").cast("double").alias("poi_lat"),
        F.col("lot").cast("double").alias("poi_lon"),
        F.col("name").alias("poi_name"),
    )


def load_noise_bands(bands: DataFrame) -> DataFrame:
    """Loudness bands as closed decibel intervals ``band_id, lo, hi, label``."""
    return bands.select(
        F.col("band_id").cast("bigint").alias("band_id"),
        F.col("left_db").cast("double").alias("lo"),
        F.col("right_db").cast("double").alias("hi"),
        F.col("level").alias("label"),
    )


def load_day_periods(periods: DataFrame) -> DataFrame:
    """Time-of-day bands as hour intervals ``band_id, lo, hi, label``; a band
    with ``lo > hi`` wraps past midnight."""
    return periods.select(
        F.col("period_id").cast("bigint").alias("band_id"),
        F.col("left_hour").cast("int").alias("lo"),
        F.col("right_hour").cast("int").alias("hi"),
        F.col("name").alias("label"),
    )


# Region parameter object: every value is read as text and parsed afterwards,
# so that quoted numbers count and a stray value never drops the region.
_REGION_TEXT = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))

# Output column, source field and type of each region parameter.
_REGION_FIELDS = [
    ("persons", "p", "int"), ("vehicles", "v", "int"),
    ("x_start", "ws", "double"), ("x_end", "we", "double"),
    ("y_start", "ls", "double"), ("y_end", "le", "double"),
    ("person_level", "np", "double"), ("vehicle_level", "nv", "double"),
    ("person_radius", "dp", "double"), ("vehicle_radius", "dv", "double"),
    ("person_speed", "vp", "double"), ("vehicle_speed", "vv", "double"),
    ("threshold", "thr", "double"),
]


def load_regions(configs: DataFrame) -> DataFrame:
    """One typed row per region from files that each hold a JSON object keyed by
    region id. ``configs`` has ``config_id`` and ``body`` (the file's text)."""
    exploded = configs.select(
        F.col("config_id").cast("bigint").alias("config_id"),
        F.explode(F.from_json("body", _REGION_TEXT)).alias("region_key", "params"),
    )
    cols = [
        parse_integer_text(F.col("region_key")).alias("region_id"),
        F.col("config_id"),
        F.col("params")["name"].alias("region_name"),
    ]
    for out, src, kind in _REGION_FIELDS:
        value = parse_decimal_text(F.col("params")[src])
        cols.append(value.cast(kind).alias(out) if kind == "int" else value.alias(out))
    return exploded.select(*cols)


def region_files(spark: SparkSession, folder: str) -> DataFrame:
    """Region parameter files from a folder, one row per file, as
    ``config_id, body``; the id is a stable hash of the file name."""
    files = spark.read.option("wholetext", "true").text(folder)
    return files.select(F.xxhash64(F.col("_metadata.file_path")).alias("config_id"),
                        F.col("value").alias("body"))


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """The table ``<root>/<name>.parquet`` as a stream from its first record.

    A table may be a folder of part files, whose additions are picked up, or a
    single file, which a stream can only watch through the folder around it.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    status = file_status(spark, path)
    if status is None or status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
