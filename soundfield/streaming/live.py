"""Figures kept up to date while readings still arrive.

Both jobs take in records as the report stream does (late records set aside,
repeats dropped, readings stored by date) and differ in what they make of them:

* :class:`RunningHours` shows the mean peaks of every hour as they stand after
  each batch. An hour's figures lie in a folder of their own, which a batch that
  may change them replaces, so a revised figure never stands beside the old one.
* :class:`NoiseIncidents` publishes each incident once, when no reading can
  prolong it any more. Unfinished incidents are carried to the next batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundfield.operators import incidents as IN
from soundfield.schemas import HOURLY_REPORT, REPORT_KEY
from soundfield.streaming import reports as RS
from soundfield.streaming import state as S


class RunningHours(RS.ReportStream):
    """Hourly means that include the hours still running."""

    _STORED = T.StructType([f for f in HOURLY_REPORT.fields if f.name not in ("date", "hour")] +
                           [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                            T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())])

    def _finalise(self, batch_id: int, old_wm, new_wm, newest, out: str | None = None) -> None:
        # a batch's readings are no older than the watermark before it
        since = None if old_wm is None else RS._window_holding(old_wm, "hourly")
        peaks = self._peaks_between(since, None)
        if peaks is not None:
            figures = RS.window_report(peaks, "hourly").select(*self._STORED.fieldNames())
            parts = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
            (figures.repartitionByRange(parts, "date", "hour", "poi_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("date", "hour").parquet(f"{self.root}/running"))

    def finish(self) -> None:
        """Nothing is left to do: open hours are shown already."""

    def figures(self) -> DataFrame:
        """One row per place, bands and hour; ``closed`` tells whether the watermark has passed the hour's end."""
        prev = S.last_progress(self.spark, self.root, 1 << 62)
        folder = f"{self.root}/running"
        stored = (self.spark.read.schema(self._STORED).parquet(folder) if S.file_status(self.spark, folder)
                  else self.spark.createDataFrame([], self._STORED))
        closed = F.col("window_end") <= RS._ts_lit(prev["watermark"] if prev else None)
        return stored.select(*REPORT_KEY, "window_start", "window_end", "avg_db", "n_peaks", closed.alias("closed"))


class NoiseIncidents(RS.ReportStream):
    """Closed incidents under ``incidents/``, unfinished ones under ``open/``."""

    def _finalise(self, batch_id: int, old_wm, new_wm, newest, out: str | None = None) -> None:
        if new_wm is None:
            return
        out = out or self.root
        peaks = self._peaks_between(old_wm, new_wm)
        pieces = IN.exceeding_pieces(self._nothing("peaks") if peaks is None else peaks)
        before = S.latest_batch(self.spark, self.root, "open", batch_id)
        if before is not None:
            pieces = pieces.unionByName(S.read_batches(self.spark, self.root, "open", only=before).select(pieces.columns))
        S.write_batch(IN.join_pieces(pieces), out, "joined", batch_id)
        joined = S.read_batches(self.spark, out, "joined", only=batch_id)
        # peaks still to come are at the new watermark or later
        over = F.col("ended_at") < RS._ts_lit(new_wm - dt.timedelta(seconds=IN.GAP_SECONDS))
        S.write_batch(joined.filter(over), out, "incidents", batch_id)
        S.write_batch(joined.filter(~over), out, "open", batch_id)
