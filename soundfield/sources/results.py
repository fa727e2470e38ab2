"""Report folders, the stored peak view and the reject store.

Every write is idempotent: a report batch goes to its own ``batch=<id>`` folder
written in overwrite mode, and date-partitioned tables are rewritten with
dynamic partition overwrite, so a retried or repeated write replaces exactly
what it wrote before and never appends twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundfield.schemas import PEAK_VIEW

#: CSV settings that keep text exact: quotes doubled, padding kept, fields
#: with separators or line breaks quoted, and null written as ``\N`` so that it
#: stays apart from empty text (written as ``""``).
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_results(df: DataFrame, folder: str, batch_id: int = 0, files: int | None = None) -> str:
    """Write one batch of a report as header-bearing CSV under
    ``<folder>/batch=<batch_id>``; writing the same batch again replaces it."""
    path = f"{folder.rstrip('/')}/batch={int(batch_id)}"
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_results(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a report folder back (all batches, nested folders included) with the
    report's fixed schema; markers and checksum files are skipped."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .csv(folder))


def stream_results(spark: SparkSession, folder: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a report folder and parse new CSV files as they appear."""
    reader = (spark.readStream.schema(schema).options(**CSV_OPTIONS)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def replace_dates(df: DataFrame, folder: str, first: dt.date, last: dt.date, date_col: str = "date") -> str:
    """Write CSV partitioned by ``report_date`` (a copy of ``date_col``, which
    stays in the files), replacing exactly the dates ``[first, last]``: one for
    which ``df`` has no rows is left with an empty report."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.withColumn("report_date", F.col(date_col)).repartitionByRange(parts, "report_date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("report_date")
     .options(**CSV_OPTIONS).csv(folder))
    filled = {row[0] for row in df.select(date_col).distinct().collect()}
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    for day in days:
        if day not in filled:
            nothing = df.sparkSession.createDataFrame([], df.schema)
            nothing.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder.rstrip('/')}/report_date={day}")
    return folder


def read_dates(spark: SparkSession, folder: str, schema: T.StructType, first: dt.date, last: dt.date) -> DataFrame:
    """The dates ``[first, last]`` of a report written by :func:`replace_dates`; other dates are not read."""
    dated = T.StructType(schema.fields + [T.StructField("report_date", T.DateType())])
    return (spark.read.schema(dated).options(**CSV_OPTIONS).csv(folder)
            .filter(F.col("report_date").between(F.lit(first), F.lit(last))).drop("report_date"))


def store_peaks(peaks: DataFrame, path: str) -> str:
    """Store the peak view as parquet partitioned by UTC date. Rewriting a date
    replaces that date's rows and leaves other dates untouched. Rows are
    range-partitioned by (date, ts) first, so each task writes one or a few
    dates and a busy date is split over several tasks instead of one."""
    from soundfield.functions.calendar import utc_date
    dated = peaks.withColumn("date", utc_date(F.col("ts")))
    parts = int(peaks.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (dated.repartitionByRange(parts, "date", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
    return path


def read_peaks(spark: SparkSession, path: str, first_date=None, last_date=None) -> DataFrame:
    """Stored peaks, optionally only the dates in ``[first_date, last_date]``;
    the date filter prunes partitions, so other dates are never read."""
    df = spark.read.schema(T.StructType(PEAK_VIEW.fields + [T.StructField("date", T.DateType())])).parquet(path)
    if first_date is not None:
        df = df.filter(F.col("date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        df = df.filter(F.col("date") <= F.lit(last_date).cast("date"))
    return df


def write_rejects(judged: DataFrame, folder: str, reason_col: str = "reject_reason") -> str:
    """Store rejected rows apart from valid data, partitioned by reason; the
    reason stays in the files as ``reject_reason``."""
    (judged.filter(F.col(reason_col).isNotNull())
     .withColumn("reason", F.col(reason_col))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("reason").parquet(folder))
    return folder


def read_rejects(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Stored rejects with the schema of the judged rows; no rows if nothing was ever rejected."""
    return spark.read.schema(schema).parquet(folder)
