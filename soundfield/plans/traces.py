"""Named queries and the batch job over sensor trace files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.operators import condition as C
from soundfield.plans import inputs as I
from soundfield.session import new_work_dir
from soundfield.sources import results as S
from soundfield.sources import traces as TR

READING_COLUMNS = ["sensor_id", "seq", "ts", "lat", "lon", "db"]


def read_traces(spark: SparkSession, root: str) -> DataFrame:
    return TR.read_traces(I.table(spark, root, "trace_lines"))


def judged_traces(spark: SparkSession, root: str) -> DataFrame:
    return TR.judge_trace_readings(TR.read_traces(I.table(spark, root, "trace_lines")))


def run_trace_ingest(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Read trace lines, write rejected lines with their reason to
    ``<out_dir>/rejects`` (by reason) and valid readings to ``<out_dir>/readings``."""
    judged = TR.judge_trace_readings(TR.read_traces(lines))
    rejects = S.write_rejects(judged, f"{out_dir}/rejects")
    readings = f"{out_dir}/readings"
    (judged.filter(F.col("reject_reason").isNull()).select(*READING_COLUMNS)
     .write.mode("overwrite").parquet(readings))
    return {"rejects": rejects, "readings": readings}


def trace_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Trace job: quarantine bad lines and levels, store and return valid readings."""
    out = run_trace_ingest(I.table(spark, root, "trace_lines"), new_work_dir(spark, "trace-ingest"))
    return spark.read.parquet(out["readings"])


def trace_conditioning(spark: SparkSession, root: str) -> DataFrame:
    """Valid trace readings repaired and smoothed per file, ordered by line."""
    valid = judged_traces(spark, root).filter(F.col("reject_reason").isNull()).select(*READING_COLUMNS)
    smoothed = C.condition_sensor_readings(valid, group_cols=["sensor_id"], order_cols=["seq"])
    return smoothed.select(*READING_COLUMNS, "exceeded")
