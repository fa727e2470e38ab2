"""Streams equal batch over several micro-batches, and a restart from the
checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from soundfield.plans import streams, topic
from soundfield.plans.reference_sql import STREAM_REPORTS_SQL, STREAM_WATERMARK_SQL
from soundfield.sources import topic as TP
from soundfield.streaming.reports import run_report_stream
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root, duck


def _replay_files(spark, root: str, folder: str, parts: int) -> list[str]:
    """Split the enriched topic into ``parts`` files by arrival time, written in
    arrival order (one write per file, so modification times follow it)."""
    records = spark.read.parquet(os.path.join(root, "enriched_records.parquet"))
    # a global order over a small test table; the library never does this
    ranked = records.withColumn("_rank", F.percent_rank().over(
        Window.orderBy("kafka_ts", "kafka_partition", "kafka_offset")))
    paths = []
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        part = ranked.filter((F.col("_rank") >= lo) & ((F.col("_rank") < hi) if i < parts - 1 else F.lit(True)))
        path = os.path.join(folder, f"part-{i:03d}")
        part.drop("_rank").write.parquet(path)
        paths.append(path)
    return paths


def test_report_stream_equals_batch_over_many_batches_with_restart(spark):
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="soundfield-stream-")
    staged = os.path.join(work, "staged")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    parts = _replay_files(spark, root, staged, 4)
    # first run sees two files, the restart sees all four
    for p in parts[:2]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    src = TP.read_topic(spark, incoming + "/*", max_files_per_trigger=1)
    run_report_stream(spark, src, f"{work}/out", f"{work}/checkpoint", finish=False)
    for p in parts[2:]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    src = TP.read_topic(spark, incoming + "/*", max_files_per_trigger=1)
    job = run_report_stream(spark, src, f"{work}/out", f"{work}/checkpoint", finish=True)
    assert job.progress().count() == 4
    con = duck(root)
    hourly = job.table("hourly").select("poi_id", "poi_name", "poi_lat", "poi_lon", "noise_level", "time_of_day",
                                        "date", "hour", "avg_db", "n_peaks")
    l, r = diff(spark_rows(hourly, hourly.columns), duck_rows(con, STREAM_REPORTS_SQL, hourly.columns))
    assert not l and not r
    late = job.table("late")
    l, r = diff(spark_rows(late, late.columns), duck_rows(con, STREAM_WATERMARK_SQL, late.columns))
    assert not l and not r


def test_stream_enrich_equals_batch(spark):
    root = data_root("sf0.001")
    got = streams.stream_enrich(spark, root)
    want = topic.enrich_readings(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_exposure_equals_batch(spark):
    from soundfield.plans import simulation
    root = data_root("odd")
    got = streams.stream_exposure_feed(spark, root)
    want = simulation.exposure_feed(spark, root)
    cols = ["region_id", "entity_id", "tick", "ts", "x", "y", "db", "exceeded", "key"]
    l, r = diff(spark_rows(got, cols), spark_rows(want, cols))
    assert not l and not r


def test_gateway_stream_restart_equals_batch(spark):
    from soundfield.operators import wire as W
    from soundfield.plans import gateway
    from soundfield.schemas import GATEWAY_MESSAGE
    from soundfield.sources import topic as TP
    from soundfield.streaming.gateway import run_gateway_stream
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="soundfield-gateway-")
    incoming = os.path.join(work, "incoming")
    messages = spark.read.parquet(os.path.join(root, "gateway_messages.parquet"))
    cut = messages.approxQuantile("msg_id", [0.5], 0.0)[0]
    messages.filter(F.col("msg_id") <= cut).write.parquet(os.path.join(incoming, "a"))
    stream = spark.readStream.schema(GATEWAY_MESSAGE).parquet(incoming + "/*")
    run_gateway_stream(spark, stream, f"{work}/out", f"{work}/checkpoint")
    messages.filter(F.col("msg_id") > cut).write.parquet(os.path.join(incoming, "b"))
    stream = spark.readStream.schema(GATEWAY_MESSAGE).parquet(incoming + "/*")
    folders = run_gateway_stream(spark, stream, f"{work}/out", f"{work}/checkpoint")
    got = spark.read.parquet(folders["conditioned"]).drop("batch")
    batch = gateway.run_gateway_ingest(messages, f"{work}/batch")
    want = spark.read.parquet(batch["conditioned"])
    cols = ["msg_id", "sensor_id", "seq", "ts", "lat", "lon", "db", "exceeded", "key"]
    l, r = diff(spark_rows(got, cols), spark_rows(want, cols))
    assert not l and not r
    rejects = spark.read.parquet(folders["rejects"])
    assert rejects.count() + want.count() <= messages.count()
    published = TP.read_published(spark, folders["topic"]).selectExpr(
        "0 AS kafka_partition", "source_offset AS kafka_offset", "timestamp'2026-01-01' AS kafka_ts", "key AS kafka_key", "value AS kafka_value")
    fields = ["id", "key", "lat", "lon", "db", "exceeded", "ms"]
    sent = W.decode_readings(published, keep=("kafka_key",)).selectExpr("kafka_offset AS id", "kafka_key AS key", "*", "unix_millis(ts) AS ms")
    l, r = diff(spark_rows(sent, fields), spark_rows(want.selectExpr("msg_id AS id", "*", "unix_millis(ts) AS ms"), fields))
    assert not l and not r


def test_trace_stream_picks_up_files_as_they_appear(spark):
    from soundfield.plans.traces import READING_COLUMNS
    from soundfield.sources import traces as TR
    from soundfield.streaming.traces import run_trace_stream

    work = tempfile.mkdtemp(prefix="soundfield-traces-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    # made-up trace files: good lines, a blank line, a short line, a zero, a
    # negative level, text that is no number and padded fields
    first = {"node-a.csv": ["45.0,9.0,50.5", "45.0,9.0,0", "", "45.0,9.0", "45.1,9.1,-3"],
             "node-b.csv": [f"44.{i},8.{i},{40 + i}" for i in range(1, 40)]}
    second = {"node-c.csv": [" 46.0 , 10.0 , 61.25 ", "46.0,10.0,abc", "46.0,10.0,55,1", "46.0,10.0,70"]}

    def drop(files):
        for name, lines in files.items():
            with open(os.path.join(incoming, name), "w") as fh:
                fh.write("\n".join(lines) + "\n")

    drop(first)
    lines = TR.trace_line_stream(spark, incoming, max_files_per_trigger=1)
    run_trace_stream(spark, lines, f"{work}/out", f"{work}/checkpoint")
    drop(second)
    lines = TR.trace_line_stream(spark, incoming, max_files_per_trigger=1)
    job = run_trace_stream(spark, lines, f"{work}/out", f"{work}/checkpoint")

    judged = TR.judge_trace_readings(TR.read_traces(TR.trace_files(spark, incoming)))
    want = judged.filter(F.col("reject_reason").isNull()).select(*READING_COLUMNS)
    got = job.readings().select(*READING_COLUMNS)
    l, r = diff(spark_rows(got, READING_COLUMNS), spark_rows(want, READING_COLUMNS))
    assert not l and not r
    assert got.count() == 1 + 39 + 2
    reasons = {(r["sensor_id"], r["seq"]): r["reject_reason"] for r in job.rejects().collect()}
    assert reasons == {("node-a.csv", 2): "missing", ("node-a.csv", 4): "malformed",
                       ("node-a.csv", 5): "negative", ("node-c.csv", 2): "missing",
                       ("node-c.csv", 3): "malformed"}
