"""Headerless per-sensor CSV trace files (``lat,lon,dB`` per line)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.functions.numeric import parse_decimal_text
from soundfield.operators.frames import RN, number_rows

#: First sample time of a trace when none is given.
DEFAULT_TRACE_START = dt.datetime(2025, 12, 15, tzinfo=dt.timezone.utc)


def trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file in ``folder`` as ``trace_file, line_no, line``.

    Line numbers are positions in the file (1-based) computed from the file
    split and the row order inside it, with the distributed row numbering of
    :func:`soundfield.operators.frames.number_rows`; no file is read whole by
    one task."""
    return number_lines(_with_file(spark.read.text(folder)))


def trace_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files in ``folder`` as a stream of raw lines with their file and
    split (``trace_file, _block, line``). The file source hands over every file
    whole within one micro-batch, so each batch numbers its own files with
    :func:`number_lines`."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_file(reader.load(folder))


def _with_file(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_name").alias("trace_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``trace_file, line_no, line`` from raw lines as the scan produced them
    (``trace_file, _block, line``): the row order inside each split and the
    split's start give the line's position in its file."""
    scanned = lines.withColumn("_row", F.monotonically_increasing_id())
    numbered = number_rows(scanned, ["trace_file"], ["_block", "_row"])
    return numbered.select("trace_file", (F.col(RN) + 1).alias("line_no"), "line")


def read_traces(lines: DataFrame, start: dt.datetime = DEFAULT_TRACE_START,
                period_seconds: int = 1) -> DataFrame:
    """Raw readings from trace lines.

    ``sensor_id`` is the file, ``seq`` the line number and ``ts`` is ``start``
    plus ``(line_no - 1) * period_seconds``. Lines that are empty after trimming
    are skipped. A line splits on commas; with exactly three fields each trimmed
    field is read as a decimal number ('nan', empty and other text give null);
    any other field count gives null values and ``bad_line = true``.
    """
    start_s = int(start.timestamp())
    fields = F.split(F.col("line"), ",", -1)
    three = F.size(fields) == 3

    def field(i: int):
        return F.when(three, parse_decimal_text(F.trim(fields.getItem(i))))

    return (lines.filter(F.trim(F.col("line")) != "")
            .select(F.col("trace_file").alias("sensor_id"),
                    F.col("line_no").cast("bigint").alias("seq"),
                    F.timestamp_seconds(F.lit(start_s) + (F.col("line_no") - 1) * F.lit(period_seconds)).alias("ts"),
                    field(0).alias("lat"), field(1).alias("lon"), field(2).alias("db"),
                    (~three).alias("bad_line")))


def judge_trace_readings(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason``: ``malformed`` for a bad line or a missing position,
    else ``missing`` for a null or zero level, else ``negative``, else null."""
    db = F.col("db")
    reason = (F.when(F.col("bad_line") | F.col("lat").isNull() | F.col("lon").isNull(), F.lit("malformed"))
              .when(db.isNull() | (db == 0), F.lit("missing"))
              .when(db < 0, F.lit("negative")))
    return raw.withColumn("reject_reason", reason)
