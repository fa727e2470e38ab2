"""Jobs that write folders and topics, and the named queries that run them and
read back what they wrote."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.functions.calendar import utc_date
from soundfield.operators import enrich as E
from soundfield.operators import quality as Q
from soundfield.operators import reports as R
from soundfield.operators import series as SE
from soundfield.operators import wire as W
from soundfield.plans import gateway as G
from soundfield.plans import inputs as I
from soundfield.plans import topic as TQ
from soundfield.plans import traces as TR
from soundfield.schemas import DAILY_REPORT, HOURLY_REPORT, LOUDEST_REPORT, QUIET_REPORT, TOPIC_RECORD, WEEKLY_REPORT
from soundfield.session import new_work_dir
from soundfield.sources import results as S
from soundfield.sources import topic as TP
from soundfield.sources.tables import stream_table

#: The ISO week rebuilt by the backfill query.
BACKFILL_FIRST = dt.date(2025, 12, 29)
BACKFILL_LAST = dt.date(2026, 1, 4)
#: First arrival day of the daily dashboard batches.
FIRST_BATCH_DAY = dt.date(2025, 12, 15)

REPORT_FOLDERS = {"hourly": HOURLY_REPORT, "daily": DAILY_REPORT, "weekly": WEEKLY_REPORT,
                  "loudest": LOUDEST_REPORT, "quiet": QUIET_REPORT}


# ---- stored peak view ----------------------------------------------------

def store_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Build the peak view once and store it partitioned by UTC date."""
    path = S.store_peaks(TQ.peaks(spark, root), new_work_dir(spark, "peaks"))
    return S.read_peaks(spark, path)


def backfill_daily(spark: SparkSession, peaks_path: str, report_folder: str,
                   first: dt.date, last: dt.date) -> DataFrame:
    """Rebuild the daily report for ``[first, last]`` from stored peaks: only
    those date partitions are read and only those report dates are replaced."""
    daily = R.daily_average(S.read_peaks(spark, peaks_path, first, last))
    S.replace_dates(daily, report_folder, first, last)
    return S.read_dates(spark, report_folder, DAILY_REPORT, first, last)


def backfill_daily_report(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "backfill")
    peaks_path = S.store_peaks(TQ.peaks(spark, root), f"{work}/peaks")
    return backfill_daily(spark, peaks_path, f"{work}/daily", BACKFILL_FIRST, BACKFILL_LAST)


# ---- report folders ------------------------------------------------------

def run_noise_reports(spark: SparkSession, records: DataFrame, out_dir: str,
                      recent_as_of=TQ.RECENT_AS_OF, quiet_as_of=TQ.QUIET_AS_OF,
                      batch_id: int = 0) -> dict[str, str]:
    """The analytics job: build the peak view once (stored by date), then write
    the five standing reports, each to its own CSV folder."""
    peaks_path = S.store_peaks(R.peak_noise(W.decode_enriched(records)), f"{out_dir}/peaks")
    peaks = S.read_peaks(spark, peaks_path)
    as_of = dt.datetime.fromisoformat(str(recent_as_of)).astimezone(dt.timezone.utc)
    recent = S.read_peaks(spark, peaks_path, (as_of - dt.timedelta(hours=1)).date(), as_of.date())
    reports = {
        "hourly": R.hourly_average(peaks),
        "daily": R.daily_average(peaks),
        "weekly": R.weekly_average(peaks),
        "loudest": R.loudest_places(recent, recent_as_of),
        "quiet": R.longest_quiet_streak(peaks, quiet_as_of),
    }
    folders = {"peaks": peaks_path}
    for name, df in reports.items():
        folders[name] = f"{out_dir}/{name}"
        S.write_results(df.select(*REPORT_FOLDERS[name].fieldNames()), folders[name], batch_id)
    return folders


def noise_reports(spark: SparkSession, root: str) -> DataFrame:
    folders = run_noise_reports(spark, I.table(spark, root, "enriched_records"),
                                new_work_dir(spark, "reports"))
    return S.read_results(spark, folders["hourly"], HOURLY_REPORT)


def _written(report: DataFrame, name: str) -> DataFrame:
    """Write one report to a folder of its own and return what the folder holds."""
    spark, schema = report.sparkSession, REPORT_FOLDERS[name]
    folder = new_work_dir(spark, f"{name}-report")
    S.write_results(report.select(*schema.fieldNames()), folder)
    return S.read_results(spark, folder, schema)


def hourly_report(spark: SparkSession, root: str) -> DataFrame:
    return _written(TQ.hourly_average(spark, root), "hourly")


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    return _written(TQ.daily_average(spark, root), "daily")


def weekly_report(spark: SparkSession, root: str) -> DataFrame:
    return _written(TQ.weekly_average(spark, root), "weekly")


def loudest_report(spark: SparkSession, root: str) -> DataFrame:
    return _written(TQ.loudest_places(spark, root), "loudest")


def quiet_report(spark: SparkSession, root: str) -> DataFrame:
    return _written(TQ.longest_quiet_streak(spark, root), "quiet")


def write_results(spark: SparkSession, root: str) -> DataFrame:
    """Daily report written twice as the same batch: read back, each row once."""
    folder = f"{new_work_dir(spark, 'results')}/daily"
    daily = TQ.daily_average(spark, root)
    S.write_results(daily, folder, batch_id=0)
    S.write_results(daily, folder, batch_id=0)
    return S.read_results(spark, folder, DAILY_REPORT)


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Stream the hourly report folder back as files appear."""
    work = new_work_dir(spark, "read-results")
    folders = run_noise_reports(spark, I.table(spark, root, "enriched_records"), f"{work}/reports")
    stream = S.stream_results(spark, folders["hourly"], HOURLY_REPORT)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start(f"{work}/rows"))
    query.awaitTermination()
    return spark.read.schema(HOURLY_REPORT).parquet(f"{work}/rows")


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    return SE.chart_series(TQ.hourly_average(spark, root), "hourly", 0)


def daily_batches(decoded: DataFrame, first_day: dt.date = FIRST_BATCH_DAY) -> DataFrame:
    """Tag decoded records with ``batch_id``: whole UTC arrival days since
    ``first_day``, the way a daily dashboard refresh sees the topic."""
    days = F.datediff(utc_date(F.col("kafka_ts")), F.lit(first_day))
    return decoded.withColumn("batch_id", days.cast("bigint"))


def latest_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series computed per arrival-day batch, reduced to the newest value
    per label. Batches are grouping keys, so all batches run in one job."""
    batched = daily_batches(I.enriched(spark, root))
    peaks = R.peak_noise(batched, extra_keys=["batch_id"])
    hourly = R.hourly_average(peaks, ["batch_id"] + TQ.REPORT_KEY)
    return SE.latest_series(SE.chart_series(hourly, "hourly", "batch_id"))


def run_dashboard_feed(spark: SparkSession, report_folder: str, out_dir: str, kind: str = "hourly",
                       schema=HOURLY_REPORT) -> DataFrame:
    """Watch a report folder: every micro-batch of new CSV files becomes series
    rows stored under its batch id; the feed is the newest value per label."""
    stream = S.stream_results(spark, report_folder, schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        SE.chart_series(df, kind, batch_id).write.mode("overwrite").parquet(f"{out_dir}/series/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    series = spark.read.parquet(f"{out_dir}/series").drop("batch")
    return SE.latest_series(series)


def dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    """Read the hourly report folder as it fills, label each figure, keep the
    newest value per label."""
    work = new_work_dir(spark, "dashboard")
    folders = run_noise_reports(spark, I.table(spark, root, "enriched_records"), f"{work}/reports")
    return run_dashboard_feed(spark, folders["hourly"], f"{work}/feed")


def run_all_dashboards(spark: SparkSession, folders: dict[str, str], out_dir: str) -> DataFrame:
    """Take up what is new in each report folder; the newest value per report and label."""
    feeds = [run_dashboard_feed(spark, folders[name], f"{out_dir}/{name}", name, schema)
             .select(F.lit(name).alias("report"), "label", "value") for name, schema in REPORT_FOLDERS.items()]
    return reduce(DataFrame.unionByName, feeds)


def dashboard_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """The figures of all five dashboard charts, read back from the report folders."""
    work = new_work_dir(spark, "dashboards")
    folders = run_noise_reports(spark, I.table(spark, root, "enriched_records"), f"{work}/reports")
    return run_all_dashboards(spark, folders, f"{work}/feeds")


# ---- topics --------------------------------------------------------------

def read_topic(spark: SparkSession, root: str) -> DataFrame:
    """Stream the enriched topic replay from the earliest record into a file
    sink (exactly once through the checkpoint) and return what it consumed."""
    work = new_work_dir(spark, "read-topic")
    stream = stream_table(spark, root, "enriched_records", TOPIC_RECORD)
    raw = stream.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
                        F.col("kafka_ts").alias("timestamp"), F.col("kafka_key").alias("key"),
                        F.col("kafka_value").alias("value"))
    query = (raw.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start(f"{work}/records"))
    query.awaitTermination()
    return spark.read.schema(raw.schema).parquet(f"{work}/records")


def run_enrich_feed(spark: SparkSession, records: DataFrame, pois: DataFrame, noise_bands: DataFrame,
                    day_periods: DataFrame, out_dir: str, batch_id: int = 0, sink=None) -> DataFrame:
    """The enrichment job over a batch of reading records: unreadable or
    incomplete records go to ``<out_dir>/quarantine`` with the raw value, the
    rest are enriched and published keeping their key. ``sink`` is a folder or
    the options of a broker; by default ``<out_dir>/enriched-topic``. Returns the
    enriched rows."""
    decoded = Q.reading_reject_reason(W.decode_readings(records, keep=("kafka_value",)))
    bad = decoded.filter(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_key", "reject_reason", "kafka_value")
    S.write_rejects(bad, f"{out_dir}/quarantine/batch={int(batch_id)}")
    good = decoded.filter(F.col("reject_reason").isNull())
    enriched = E.enrich(good, pois, noise_bands, day_periods).select(*TQ.ENRICHED_COLUMNS)
    published = W.encode_enriched(enriched).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        F.col("kafka_key").alias("key"), "value")
    TP.write_topic(published, sink or f"{out_dir}/enriched-topic", batch_id)
    return enriched


def run_reenrichment(spark: SparkSession, records: DataFrame, pois: DataFrame, noise_bands: DataFrame,
                     day_periods: DataFrame, sink) -> None:
    """Publish anew, with their original keys, the enriched records that edits to
    the lookup tables made stale. ``sink`` is a folder or the options of a broker."""
    stale = E.renew_stale(W.decode_enriched(records, keep=("kafka_key",)), pois, noise_bands, day_periods)
    TP.write_topic(W.encode_enriched(stale.select(*TQ.ENRICHED_COLUMNS)).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        F.col("kafka_key").alias("key"), "value"), sink, 0)


def reenrich_stale_records(spark: SparkSession, root: str) -> DataFrame:
    """Renewed records as published, apart from the topic they came from."""
    sink = f"{new_work_dir(spark, 'reenriched')}/topic"
    run_reenrichment(spark, I.table(spark, root, "enriched_records"), I.pois(spark, root), I.noise_bands(spark, root),
                     I.day_periods(spark, root), sink)
    return published_readings(spark, sink)


def published_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings decoded from the records published to a folder."""
    records = TP.read_published(spark, folder).select(
        F.col("source_partition").alias("kafka_partition"), F.col("source_offset").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"), F.col("key").alias("kafka_key"),
        F.col("value").alias("kafka_value"))
    return W.decode_enriched(records, keep=("kafka_key",)).select(*TQ.ENRICHED_COLUMNS)


def enrich_feed(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "enrich-feed")
    run_enrich_feed(spark, I.table(spark, root, "reading_records"), I.pois(spark, root),
                    I.noise_bands(spark, root), I.day_periods(spark, root), out)
    return published_readings(spark, f"{out}/enriched-topic")


def write_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish encoded enriched readings twice as the same batch; read back,
    every record appears once with its incoming key."""
    sink = f"{new_work_dir(spark, 'write-topic')}/enriched-topic"
    records = TQ.encode_enriched(spark, root).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        F.col("kafka_key").alias("key"), "value")
    TP.write_topic(records, sink, batch_id=0)
    TP.write_topic(records, sink, batch_id=0)
    return TP.read_published(spark, sink).select("source_partition", "source_offset", "key", "value")


# ---- whole system --------------------------------------------------------

def sensor_to_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Gateway messages to the hourly report in batch: quarantine rejects, write
    conditioned readings, write enriched readings, then peaks and the report."""
    work = new_work_dir(spark, "sensor-to-hourly")
    folders = G.run_gateway_ingest(I.table(spark, root, "gateway_messages"), work)
    conditioned = spark.read.parquet(folders["conditioned"])
    deduped = R.dedupe_readings(conditioned, keep_order=["ts", "msg_id"])
    enriched = E.enrich(deduped, I.pois(spark, root), I.noise_bands(spark, root), I.day_periods(spark, root))
    enriched.write.mode("overwrite").parquet(f"{work}/enriched")
    stored = spark.read.parquet(f"{work}/enriched")
    events = R.flatten_pois(stored.select("lat", "lon", "db", "ts", "exceeded", "noise_level",
                                          "time_of_day", "pois"))
    return R.hourly_average(R.peaks_from_events(events))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected input per ingestion source and reason."""
    gateway = Q.quarantine_counts("gateway", I.judged_messages(spark, root))
    trace = Q.quarantine_counts("trace", TR.judged_traces(spark, root))
    readings = Q.quarantine_counts("readings", Q.reading_reject_reason(I.readings(spark, root)))
    return gateway.unionByName(trace).unionByName(readings)
