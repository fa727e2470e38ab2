"""Named queries that run the streaming jobs over a replay of the input tables
(each table file read as a stream from its first record) and return their final
output once the replay is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.operators import condition as CO
from soundfield.operators import wire as W
from soundfield.plans import inputs as I
from soundfield.plans import outputs as O
from soundfield.plans import topic as TQ
from soundfield.schemas import ENTITY_POSITION, GATEWAY_MESSAGE, REPORT_KEY, TOPIC_RECORD, TRACE_LINE
from soundfield.session import new_work_dir
from soundfield.sources import topic as TP
from soundfield.sources.tables import stream_table
from soundfield.streaming.condition import ConditionStream
from soundfield.streaming.exposure import ExposureStream
from soundfield.streaming.live import NoiseIncidents, RunningHours
from soundfield.streaming.reports import ReportStream, run_report_stream
from soundfield.streaming.traces import run_trace_stream


def report_stream(spark: SparkSession, root: str, source_root: str | None = None,
                  max_files: int | None = None, kind: type[ReportStream] = ReportStream) -> ReportStream:
    """Run the report stream over the enriched topic replay in ``source_root``
    (default: the table folder ``root``) to completion."""
    work = new_work_dir(spark, "report-stream")
    source = (TP.read_topic(spark, source_root, max_files_per_trigger=max_files) if source_root
              else stream_table(spark, root, "enriched_records", TOPIC_RECORD, max_files))
    return run_report_stream(spark, source, f"{work}/out", f"{work}/checkpoint", kind=kind)


def stream_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Records dropped as late by the one-minute watermark, with their watermark."""
    return report_stream(spark, root).table("late")


def stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """First arrivals of readings with a position; the peaks also count those without one."""
    return report_stream(spark, root).table("readings").dropna(subset=["lat", "lon"]).select(
        "lat", "lon", "db", "ts", "kafka_partition", "kafka_offset")


def stream_peak(spark: SparkSession, root: str) -> DataFrame:
    return report_stream(spark, root).table("peaks").drop("date")


_WINDOW_COLUMNS = REPORT_KEY + ["window_start", "window_end", "avg_db", "n_peaks"]


def stream_hourly_average(spark: SparkSession, root: str) -> DataFrame:
    return report_stream(spark, root).table("hourly").select(*_WINDOW_COLUMNS)


def stream_daily_average(spark: SparkSession, root: str) -> DataFrame:
    return report_stream(spark, root).table("daily").select(*_WINDOW_COLUMNS)


def stream_weekly_average(spark: SparkSession, root: str) -> DataFrame:
    return report_stream(spark, root).table("weekly").select(*_WINDOW_COLUMNS)


def stream_loudest_places(spark: SparkSession, root: str) -> DataFrame:
    return report_stream(spark, root).snapshot("loudest")


def stream_quiet_streak(spark: SparkSession, root: str) -> DataFrame:
    return report_stream(spark, root).snapshot("quiet")


def stream_reports(spark: SparkSession, root: str) -> DataFrame:
    """All five reports from one shared peak view; returns the hourly report."""
    return report_stream(spark, root).table("hourly").select(
        *REPORT_KEY, "date", "hour", "avg_db", "n_peaks")


def stream_running_hourly_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean peaks per place, bands and hour as they stand after the last batch, open hours included."""
    return report_stream(spark, root, kind=RunningHours).figures()


def stream_noise_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of exceeded thresholds, each published once it is over."""
    return report_stream(spark, root, kind=NoiseIncidents).table("incidents")


def reconcile_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the streamed hourly report that late records correct, before and after."""
    return report_stream(spark, root).reconcile()


def stream_enrich(spark: SparkSession, root: str, live_dimensions: bool = False) -> DataFrame:
    """Enrich the reading topic continuously; each micro-batch is enriched and
    published on its own (no state between records)."""
    work = new_work_dir(spark, "enrich-stream")
    source = stream_table(spark, root, "reading_records", TOPIC_RECORD)
    fixed = None if live_dimensions else (I.pois(spark, root), I.noise_bands(spark, root),
                                          I.day_periods(spark, root))

    def batch(df: DataFrame, batch_id: int) -> None:
        pois, bands, periods = fixed or (I.pois(spark, root), I.noise_bands(spark, root),
                                         I.day_periods(spark, root))
        O.run_enrich_feed(spark, df, pois, bands, periods, f"{work}/out", batch_id)

    query = (source.writeStream.foreachBatch(batch).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return O.published_readings(spark, f"{work}/out/enriched-topic")


def stream_enrich_live_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment that re-reads places and bands for every micro-batch, so edits
    to the lookup tables apply from the next batch on."""
    return stream_enrich(spark, root, live_dimensions=True)


def stream_condition(spark: SparkSession, root: str) -> DataFrame:
    """Repair and smooth gateway messages continuously, per sensor."""
    work = new_work_dir(spark, "condition-stream")
    job = ConditionStream(spark, f"{work}/out")
    messages = stream_table(spark, root, "gateway_messages", GATEWAY_MESSAGE)
    valid = (CO.validate_readings(W.decode_sensor_messages(messages))
             .filter(F.col("reject_reason").isNull()))
    query = (valid.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return job.readings()


def stream_exposure_feed(spark: SparkSession, root: str) -> DataFrame:
    """Exposure readings published as simulation ticks arrive."""
    work = new_work_dir(spark, "exposure-stream")
    job = ExposureStream(spark, f"{work}/out", I.regions(spark, root))
    positions = stream_table(spark, root, "entity_positions", ENTITY_POSITION)
    query = (positions.writeStream.foreachBatch(lambda df, bid: job.process(df, bid))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return job.readings().select("region_id", "entity_id", "tick", "ts", "x", "y", "db", "exceeded", "key")


def stream_trace_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Trace lines ingested continuously: every micro-batch is read and judged,
    its rejected lines kept apart by reason and its valid readings stored."""
    work = new_work_dir(spark, "trace-stream")
    lines = stream_table(spark, root, "trace_lines", TRACE_LINE)
    job = run_trace_stream(spark, lines, f"{work}/out", f"{work}/checkpoint")
    return job.readings().select("sensor_id", "seq", "ts", "lat", "lon", "db")
