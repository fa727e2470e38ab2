"""The standing reports over the enriched topic as one checkpointed stream.

Per micro-batch (``foreachBatch``):

1. decode the records and store them under ``arrived/``; each record's watermark
   is the newest event time among readable records that arrived strictly before
   it (earlier batches included) minus the allowed delay; a record older than its
   watermark is *late*, listed under ``late/`` and counted in ``progress/``. Only
   arrival columns and event times are put in order for this, not whole records;
2. deduplicate the others against the readings seen recently (the seen-set is
   state that expires with the watermark) and store the new unique readings,
   those that came only late apart from them;
3. peaks whose instant the watermark has passed can no longer change: they are
   built once from the stored readings and appended to ``peaks/`` -- the one
   peak view every report reads;
4. hourly, daily and ISO-weekly windows that the watermark closed are appended
   to their folders once; the loudest places and the longest quiet streak are
   written as snapshots under the batch id, with the newest event time seen as
   the reference time; the quiet streak folds each batch's exceedances into a
   per-place snapshot kept across batches.

The result does not depend on where batch boundaries fall. When the input is
finite, :func:`finish` closes all windows and writes the final snapshots apart
from the batches, so a stream that goes on later takes up where the last batch
left off.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundfield.functions.calendar import iso_week, iso_year, utc_date, utc_hour
from soundfield.operators import reports as R
from soundfield.operators import wire as W
from soundfield.operators.frames import max_before
from soundfield.operators.incidents import noise_incidents
from soundfield.schemas import ARRIVAL_ORDER, PEAK_VIEW, READING_IDENTITY, REPORT_KEY, TOPIC_RECORD
from soundfield.sources.tables import spread_rows
from soundfield.streaming import state as S

DEFAULT_DELAY_SECONDS = 60
_FAR_FUTURE = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
#: Stored peaks as read back: the peak view with its date and batch folders.
_STORED_PEAKS = T.StructType(PEAK_VIEW.fields + [T.StructField("date", T.DateType()),
                                                  T.StructField("batch", T.IntegerType())])

#: Window kinds: length in seconds, or 'iso_week' for Monday-aligned weeks.
WINDOWS = {"hourly": 3600, "daily": 86400, "weekly": "iso_week"}
_WINDOW_SECONDS = {"hourly": 3600, "daily": 86400, "weekly": 7 * 86400}


def _window_start(kind: str):
    secs = F.unix_seconds(F.col("ts"))
    if kind == "weekly":
        day = F.floor(secs / F.lit(86400))
        monday = day - F.pmod(day + F.lit(3), F.lit(7))
        return F.timestamp_seconds(monday * F.lit(86400))
    length = WINDOWS[kind]
    return F.timestamp_seconds(F.floor(secs / F.lit(length)) * F.lit(length))


def _window_end(kind: str):
    length = 7 * 86400 if kind == "weekly" else WINDOWS[kind]
    return F.col("window_start") + F.expr(f"INTERVAL {length} SECONDS")


def _window_holding(at: dt.datetime, kind: str) -> dt.datetime:
    """Start of the window that holds an instant; weeks begin on Mondays, and day 0 was a Thursday."""
    length, shift = dt.timedelta(seconds=_WINDOW_SECONDS[kind]), dt.timedelta(days=3 if kind == "weekly" else 0)
    return at - (at - dt.datetime.fromtimestamp(0, dt.timezone.utc) + shift) % length


def window_report(peaks: DataFrame, kind: str) -> DataFrame:
    """Mean peak per place, bands and window, with the calendar fields of the
    matching batch report (date and hour, date, or ISO year and week)."""
    framed = peaks.withColumn("window_start", _window_start(kind))
    out = (framed.groupBy(*REPORT_KEY, "window_start")
           .agg(F.avg("peak_db").alias("avg_db"), F.count(F.lit(1)).alias("n_peaks"))
           .withColumn("window_end", _window_end(kind)))
    date = utc_date(F.col("window_start"))
    return (out.withColumn("date", date).withColumn("hour", utc_hour(F.col("window_start")))
            .withColumn("iso_year", iso_year(date)).withColumn("iso_week", iso_week(date)))


def _between(df: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= ts < end`` (either bound may be open); the bounds
    are also applied to the ``date`` partition column, so stored data outside
    them is never read."""
    if start is not None and start.year < 9999:
        df = df.filter((F.col("date") >= F.lit(start.astimezone(dt.timezone.utc).date())) &
                       (F.col("ts") >= _ts_lit(start)))
    if end is not None and end.year < 9999:
        df = df.filter((F.col("date") <= F.lit(end.astimezone(dt.timezone.utc).date())) &
                       (F.col("ts") < _ts_lit(end)))
    return df


def _day(value) -> dt.date | None:
    """UTC date of a bound for date-folder pruning; None for an open bound."""
    if value is None or value.year >= 9999:
        return None
    return value.astimezone(dt.timezone.utc).date()


def _ts_lit(value) -> F.Column:
    """Timestamp literal of a datetime, null for None."""
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(round(value.timestamp() * 1_000_000))))


def _mark_late(records: DataFrame, late: DataFrame) -> DataFrame:
    """Flag the records that ``late`` lists. Watermarks never fall within a batch, so of the records of one
    instant the first late one and all that arrived after it are late."""
    order = F.struct(*ARRIVAL_ORDER)
    keys = [c for c in ("ts", "batch") if c in records.columns]
    since = late.groupBy(*keys).agg(F.min(order).alias("_late_from"))
    return (records.join(since, keys, "left")
            .withColumn("late", F.coalesce(order >= F.col("_late_from"), F.lit(False))).drop("_late_from"))


def _marked_by_instant(records: DataFrame, late: DataFrame) -> DataFrame:
    """One batch's records, flagged as by :func:`_mark_late`, each task having all those of a stretch of time.

    Copies of a reading share its instant, so this one shuffle also serves to remove them. Records arrive nearly
    in order of time: a task's rows go to few others and stay side by side with those of their position, so they
    compress as well among many tasks as among few. What ``late`` says of an instant travels with its records.
    """
    order = F.struct(*ARRIVAL_ORDER)
    since = late.groupBy("ts").agg(F.min(order).alias("_late_from"))
    both = records.unionByName(since, allowMissingColumns=True).repartitionByRange("ts")
    both = both.withColumn("_late_from", F.min("_late_from").over(Window.partitionBy("ts"))).filter(F.col("db").isNotNull())
    return both.withColumn("late", F.coalesce(order >= F.col("_late_from"), F.lit(False))).drop("_late_from")


_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400}


def _duration(text: str) -> dt.timedelta:
    """A duration written as '<n> <unit>' (seconds to weeks, plural allowed)."""
    amount, unit = text.split()
    return dt.timedelta(seconds=float(amount) * _UNITS[unit.lower().rstrip("s")])


class ReportStream:
    """State and outputs of the report stream under one folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                 lookback: str = "1 hour", top_k: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay = delay_seconds
        self.lookback = lookback
        self.top_k = top_k

    # -- the micro-batch ---------------------------------------------------

    def process(self, records: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = S.last_progress(spark, self.root, batch_id)
        prev_newest = prev["newest_ts"] if prev else None
        old_wm = prev["watermark"] if prev else None

        decoded = W.decode_enriched(spread_rows(records.select(*ARRIVAL_ORDER, "kafka_value")))
        # readings of one position have the same places: side by side they compress well, here and when shuffled
        S.write_batch(decoded.sortWithinPartitions("lat", "lon"), self.root, "arrived", batch_id)
        arrived = S.read_batches(spark, self.root, "arrived", only=batch_id)

        timed = max_before(arrived.select(*ARRIVAL_ORDER, "ts"), ARRIVAL_ORDER, "ts", "_newest_before",
                           seed=_ts_lit(prev_newest))
        watermark = F.col("_newest_before") - F.expr(f"INTERVAL {self.delay} SECONDS")
        late = timed.withColumn("watermark", watermark).filter(F.col("ts") < F.col("watermark"))
        S.write_batch(late.select("kafka_partition", "kafka_offset", "kafka_ts", "ts", "watermark"),
                      self.root, "late", batch_id)
        late = S.read_batches(spark, self.root, "late", only=batch_id)

        stats = arrived.agg(F.count(F.lit(1)).alias("records"), F.unix_micros(F.max("ts")).alias("newest")).first()
        n_late = late.count()
        newest = max([t for t in (prev_newest, S.utc_time(stats["newest"])) if t is not None], default=None)
        new_wm = newest - dt.timedelta(seconds=self.delay) if newest is not None else None

        fresh = R.dedupe_within(_marked_by_instant(arrived.dropna(subset=["db", "ts"]), late), ["late"])
        seen = S.read_batches(spark, self.root, "seen", only=prev["batch_id"]) if prev else None
        if seen is not None:  # a missing position equals a missing position
            same = reduce(and_, [fresh[c].eqNullSafe(seen[c]) for c in READING_IDENTITY])
            fresh = fresh.join(seen, same, "left_anti")
        S.write_dated(fresh.withColumn("date", utc_date(F.col("ts"))), self.root, "readings", batch_id, within="late")

        # fresh readings are not late, so none lies before the previous watermark
        stored = self._readings(_day(old_wm), None, batch_id=batch_id)
        fresh_keys = stored.select(*READING_IDENTITY) if stored is not None else None
        next_seen = seen.select(*READING_IDENTITY) if seen is not None else None
        if fresh_keys is not None:
            next_seen = fresh_keys if next_seen is None else next_seen.unionByName(fresh_keys)
        if next_seen is None:
            next_seen = fresh.select(*READING_IDENTITY).where(F.lit(False))
        if new_wm is not None:
            next_seen = next_seen.filter(F.col("ts") >= _ts_lit(new_wm))
        S.write_batch(next_seen, self.root, "seen", batch_id)

        self._finalise(batch_id, old_wm, new_wm, newest)
        S.commit(spark, self.root, batch_id, {"records": stats["records"], "late": n_late,
                                              "kept": stats["records"] - n_late,
                                              "newest_ts": newest, "watermark": new_wm})

    def _readings(self, first=None, last=None, batch_id: int | None = None, late: bool = False) -> DataFrame | None:
        """Stored unique readings of the dates ``[first, last]``, None if there are none: those that came
        in time, or those that came late (some of which may have come in time as well)."""
        return S.read_dated(self.spark, f"{self.root}/readings", f"late={str(late).lower()}", first, last, batch_id)

    # -- final peaks and reports -------------------------------------------

    def _finalise(self, batch_id: int, old_wm, new_wm, newest, out: str | None = None) -> None:
        """Write what the new watermark makes final, by default among the batches."""
        spark, out = self.spark, out or self.root
        if new_wm is None:
            return
        lo, hi = _ts_lit(old_wm), _ts_lit(new_wm)
        # readings whose instant the watermark just passed: their peaks are final
        peaks = self._peaks_between(old_wm, new_wm)
        if peaks is not None:
            S.write_dated(peaks.withColumn("date", utc_date(F.col("ts"))), out, "peaks", batch_id)
        for kind in WINDOWS:
            # only windows ending in (old_wm, new_wm] close now, the first of them
            # being the one that holds the old watermark
            since = None if old_wm is None else _window_holding(old_wm, kind)
            if since is not None and new_wm < since + dt.timedelta(seconds=_WINDOW_SECONDS[kind]):
                continue
            window_peaks = self._peaks(_day(since), _day(new_wm), out=out)
            closed = window_report(_between(window_peaks, since, new_wm).drop("batch", "date"), kind)
            closed = closed.filter(F.col("window_end") <= hi)
            if old_wm is not None:
                closed = closed.filter(F.col("window_end") > lo)
            S.write_batch(closed, out, kind, batch_id)
        self._snapshots(batch_id, old_wm, new_wm, newest, out)

    def _peaks_between(self, start, end) -> DataFrame | None:
        """Peaks of the stored readings with ``start <= ts < end``, None if no date of them is stored.

        Stored readings are already unique per (lat, lon, db, ts): the seen-set
        removes repeats, and a repeat arriving after its entry expired is late.
        """
        readings = self._readings(_day(start), _day(end))
        if readings is None:
            return None
        # a peak belongs to one instant: readings are shuffled by it once, before each becomes several events. Cut into
        # stretches of time, each task has whole windows, and combines their peaks before reports shuffle them
        events = R.flatten_pois(_between(readings, start, end).select(
            "db", "ts", "exceeded", "noise_level", "time_of_day", "pois").repartitionByRange("ts"))
        return R.peaks_from_events(events)

    def _peaks(self, first, last, batch_id: int | None = None, out: str | None = None) -> DataFrame:
        """Stored peaks of the dates ``[first, last]`` (of one batch), those under ``out`` too, or none."""
        found = [S.read_dated(self.spark, root, "peaks", first, last, batch_id=batch_id)
                 for root in dict.fromkeys([self.root, out or self.root])]
        return reduce(DataFrame.unionByName, [x for x in found if x is not None],
                      self.spark.createDataFrame([], _STORED_PEAKS))

    def _snapshots(self, batch_id: int, old_wm, new_wm, newest, out: str) -> None:
        spark = self.spark
        # the peaks this batch finalised lie between the two watermarks
        peaks = self._peaks(_day(old_wm), _day(new_wm), batch_id, out).drop("batch", "date")
        since = newest - _duration(self.lookback)
        recent = _between(self._peaks(_day(since), None, out=out), since, None).drop("batch", "date")
        loudest = R.loudest_places(recent, newest, self.lookback, self.top_k)
        S.write_batch(loudest, out, "loudest", batch_id)
        latest = R.last_exceedance(peaks, ["poi_id", "poi_name"])
        newest_batch = S.latest_batch(spark, self.root, "place_snapshot", batch_id)
        if newest_batch is not None:
            prior = S.read_batches(spark, self.root, "place_snapshot", only=newest_batch)
            latest = (prior.unionByName(latest).groupBy("poi_id", "poi_name")
                      .agg(F.max(F.struct("last_ts", "db")).alias("_l"))
                      .select("poi_id", "poi_name", "_l.last_ts", "_l.db"))
        S.write_batch(latest, out, "place_snapshot", batch_id)
        snapshot = S.read_batches(spark, out, "place_snapshot", only=batch_id)
        as_of = _ts_lit(newest)
        quiet = (snapshot.filter(F.col("last_ts") <= as_of)
                 .orderBy(F.col("last_ts").asc(), F.col("poi_id").asc(), F.col("poi_name").asc_nulls_first())
                 .limit(1)
                 .select("poi_id", "poi_name", "db",
                         (F.unix_seconds(as_of) - F.unix_seconds(F.col("last_ts"))).alias("quiet_seconds")))
        S.write_batch(quiet, out, "quiet", batch_id)

    def _closing(self) -> tuple[str, dict | None]:
        """Where the closing rows belong that follow the newest committed batch, and its progress."""
        prev = S.last_progress(self.spark, self.root, 1 << 62)
        return f"{self.root}/closing/after={prev['batch_id'] if prev else -1}", prev

    def finish(self) -> None:
        """Close every window of a finite input and write the final snapshots.

        Nothing is committed: later batches start from the last real one, and
        rows written here count only until the next batch is committed.
        """
        out, prev = self._closing()
        if prev and prev["watermark"]:
            self._finalise(prev["batch_id"] + 1, prev["watermark"], _FAR_FUTURE, prev["newest_ts"], out)

    # -- reading the outputs -----------------------------------------------

    def _nothing(self, name: str) -> DataFrame:
        """The table ``name`` without rows, as it is before anything was written to it."""
        records = W.decode_enriched(self.spark.createDataFrame([], TOPIC_RECORD))
        peaks, instant = R.peak_noise(records), F.col("ts").alias("watermark")
        if name in WINDOWS:
            return window_report(peaks, name)
        return {
            "late": lambda: records.select("kafka_partition", "kafka_offset", "kafka_ts", "ts", instant),
            "marked": lambda: records.select("*", F.lit(True).alias("late")),
            "readings": lambda: R.dedupe_readings(records).drop("copies").withColumn("date", utc_date(F.col("ts"))),
            "peaks": lambda: peaks.withColumn("date", utc_date(F.col("ts"))),
            "incidents": lambda: noise_incidents(peaks),
            "loudest": lambda: R.loudest_places(peaks, _FAR_FUTURE, self.lookback, self.top_k),
            "quiet": lambda: R.longest_quiet_streak(peaks, _FAR_FUTURE),
            "progress": lambda: self.spark.createDataFrame([], S.PROGRESS),
        }[name]()

    def table(self, name: str) -> DataFrame:
        """An output with the rows that closed the input. ``marked`` has all readable records, flagged if late."""
        if name == "marked":
            arrived, late = (S.read_batches(self.spark, self.root, x) for x in ("arrived", "late"))
            return self._nothing(name) if arrived is None else _mark_late(arrived, late).drop("batch")
        if name == "readings":
            readings = self._readings()
            return self._nothing(name) if readings is None else readings.drop("batch")
        read = S.read_dated if name == "peaks" else S.read_batches
        found = [read(self.spark, root, name) for root in (self.root, self._closing()[0])]
        found = [df.drop("batch") for df in found if df is not None]
        return reduce(DataFrame.unionByName, found) if found else self._nothing(name)

    def snapshot(self, name: str) -> DataFrame:
        """The snapshot written last: when the input was finished, or else by the newest batch."""
        df = S.read_batches(self.spark, self._closing()[0], name)
        if df is None:
            df = S.read_batches(self.spark, self.root, name)
        if df is None:
            return self._nothing(name)
        newest = df.agg(F.max("batch")).first()[0]
        return df.filter(F.col("batch") == newest).drop("batch")

    def corrections(self) -> DataFrame:
        """Rows of the hourly report that the records set aside as late would change, before and after.

        Only the dates of late records are read. A late copy of a reading that
        arrived in time changes nothing.
        """
        late = self._readings(late=True)
        late = self._nothing("readings") if late is None else late.drop("batch")
        late = R.dedupe_readings(late.drop("date"), need_position=False).drop("copies")
        days = late.agg(F.min(utc_date(F.col("ts"))), F.max(utc_date(F.col("ts")))).first()
        known = self._readings(*days) if days[0] else None
        if known is None:
            known = self._nothing("readings")
        same = reduce(and_, [late[c].eqNullSafe(known[c]) for c in READING_IDENTITY])
        missed = R.peaks_from_events(R.flatten_pois(late.join(known, same, "left_anti")))
        return R.hourly_corrections(self._peaks(*days, out=self._closing()[0]), missed)

    def reconcile(self) -> DataFrame:
        """Store the corrections beside the hourly report, whose other rows stay as they are, and return them."""
        path = f"{self._closing()[0]}/corrected-hourly"
        self.corrections().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def reconciled_hourly(self) -> DataFrame:
        """The hourly report with its stored corrections put in place."""
        key = [*REPORT_KEY, "date", "hour"]
        report = self.table("hourly").select(*key, "avg_db", "n_peaks")
        fixed = self.spark.read.parquet(f"{self._closing()[0]}/corrected-hourly")
        same = reduce(and_, [report[c].eqNullSafe(fixed[c]) for c in key])
        return report.join(fixed, same, "left_anti").unionByName(fixed.select(report.columns))

    def progress(self) -> DataFrame:
        return self.table("progress")


def run_report_stream(spark: SparkSession, source: DataFrame, root: str, checkpoint: str,
                      delay_seconds: int = DEFAULT_DELAY_SECONDS, finish: bool = True,
                      trigger: dict | None = None, kind: type[ReportStream] = ReportStream) -> ReportStream:
    """Start the report stream over a streaming DataFrame of topic records and
    wait for it; with ``finish`` (finite replays) close all windows at the end.
    ``kind`` is the job that turns the records taken in into figures."""
    job = kind(spark, root, delay_seconds)
    query = (source.writeStream.foreachBatch(lambda df, bid: job.process(df, bid))
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    if finish:
        job.finish()
    return job
