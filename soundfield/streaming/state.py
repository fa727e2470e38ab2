"""Batch-keyed state tables for ``foreachBatch`` jobs.

A batch writes its outputs first and its progress row last; the progress row is
the commit marker. The next batch reads state from the newest committed batch
before it, so retrying a batch (same id) recomputes from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundfield.session import file_status

#: State is written once and read a few times, so its size counts for more than speed.
COMPRESSION = "zstd"

PROGRESS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("kept", T.LongType()),
    T.StructField("newest_ts", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
])


def utc_time(micros: int | None) -> dt.datetime | None:
    """A collected instant. As microseconds it crosses to Python exactly, where a
    timestamp would become local wall-clock time, which clock changes repeat."""
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={int(batch_id)}"


def _exists(spark: SparkSession, path: str) -> bool:
    return file_status(spark, path) is not None


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                 before: int | None = None, only: int | None = None) -> DataFrame | None:
    """Rows of a batch-keyed table (with ``batch`` from the folder name), all
    batches or those before ``before``, or the one batch ``only``."""
    folder = f"{root.rstrip('/')}/{name}"
    if only is not None:
        folder = batch_path(root, name, only)
    if not _exists(spark, folder):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(folder)
    if before is not None and "batch" in df.columns:
        df = df.filter(F.col("batch") < before)
    return df


def write_dated(df: DataFrame, root: str, name: str, batch_id: int, date_col: str = "date",
                within: str | None = None) -> str:
    """Write one batch of a date-first table, ``<root>/<name>/date=<d>/batch=<id>``,
    or of one such table for each value of the column ``within``, ``<root>/<name>/<within>=<value>``.
    Dynamic partition overwrite replaces exactly the partitions of this batch,
    so a retried batch rewrites its own rows and no other."""
    folder = f"{root.rstrip('/')}/{name}"
    (df.withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*([within] if within else []), date_col, "batch").parquet(folder))
    return folder


def _child_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]


def read_dated(spark: SparkSession, root: str, name: str, first: dt.date | None = None,
               last: dt.date | None = None, batch_id: int | None = None) -> DataFrame | None:
    """Rows of a date-first table from the date folders in ``[first, last]``
    (either bound may be open), optionally of one batch only, with ``date`` and
    ``batch`` columns. Only the matching date folders are listed and read, so
    the cost follows the dates asked for, not the age of the table. None when
    no folder matches."""
    folder = f"{root.rstrip('/')}/{name}"
    if not _exists(spark, folder):
        return None
    paths = []
    for child in _child_dirs(spark, folder):
        if not child.startswith("date="):
            continue
        day = dt.date.fromisoformat(child[len("date="):])
        if (first is None or day >= first) and (last is None or day <= last):
            sub = f"{folder}/{child}"
            if batch_id is not None:
                sub = f"{sub}/batch={int(batch_id)}"
                if not _exists(spark, sub):
                    continue
            paths.append(sub)
    if not paths:
        return None
    df = spark.read.option("basePath", folder).parquet(*paths)
    return df.filter(F.col("batch") == int(batch_id)) if batch_id is not None else df


def latest_batch(spark: SparkSession, root: str, name: str, before: int) -> int | None:
    """Id of the newest batch of ``name`` before ``before``. Batch ids follow
    one another, so the batch just before is looked up directly; only when it
    wrote nothing are all batch folders listed."""
    if before > 0 and _exists(spark, batch_path(root, name, before - 1)):
        return before - 1
    df = read_batches(spark, root, name, before=before)
    if df is None or "batch" not in df.columns:
        return None
    return df.agg(F.max("batch")).first()[0]


def last_progress(spark: SparkSession, root: str, before: int) -> dict | None:
    """The progress row of the newest committed batch before ``before``."""
    newest = latest_batch(spark, root, "progress", before)
    if newest is None:
        return None
    instants = ("newest_ts", "watermark")
    row = (read_batches(spark, root, "progress", schema=PROGRESS, only=newest)
           .withColumns({c: F.unix_micros(c) for c in instants}).first())
    return None if row is None else row.asDict() | {c: utc_time(row[c]) for c in instants}


def write_batch(df: DataFrame, root: str, name: str, batch_id: int,
                partition_by: str | None = None) -> str:
    path = batch_path(root, name, batch_id)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, batch_id: int, values: dict) -> None:
    row = {f.name: values.get(f.name) for f in PROGRESS.fields}
    row["batch_id"] = int(batch_id)
    spark.createDataFrame([row], PROGRESS).coalesce(1).write.mode("overwrite").parquet(
        batch_path(root, "progress", batch_id))
