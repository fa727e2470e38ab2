"""Trace ingestion on a stream of trace lines.

Trace lines need no state across micro-batches: a file source hands over each
new file whole within one batch, so a batch numbers the lines of its own files
(when they arrive unnumbered), reads and judges them, stores rejected lines by
reason under ``rejects/batch=<id>`` and valid readings under
``readings/batch=<id>``. Both are written in overwrite mode, so a retried batch
replaces its own output and a restart from the checkpoint neither loses nor
repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.plans.traces import READING_COLUMNS
from soundfield.sources import results as RS
from soundfield.sources import traces as TR
from soundfield.streaming import state as S


class TraceIngestStream:
    """Outputs and progress of the trace stream under one folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        if "line_no" not in lines.columns:
            lines = TR.number_lines(lines)
        judged = TR.judge_trace_readings(TR.read_traces(lines))
        RS.write_rejects(judged, S.batch_path(self.root, "rejects", batch_id))
        S.write_batch(judged.filter(F.col("reject_reason").isNull()).select(*READING_COLUMNS),
                      self.root, "readings", batch_id)
        S.commit(self.spark, self.root, batch_id, {})

    def readings(self) -> DataFrame:
        """Valid readings of every committed batch."""
        return S.read_batches(self.spark, self.root, "readings").drop("batch")

    def rejects(self) -> DataFrame:
        """Rejected lines of every batch, with ``reject_reason``."""
        return S.read_batches(self.spark, self.root, "rejects").drop("batch", "reason")


def run_trace_stream(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None) -> TraceIngestStream:
    """Start the trace stream over a streaming DataFrame of trace lines, either
    raw (``trace_file, _block, line`` from :func:`soundfield.sources.traces.trace_line_stream`)
    or numbered (``trace_file, line_no, line``), and wait for it."""
    job = TraceIngestStream(spark, root)
    query = (lines.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return job
