"""Streams over tables stored as folders, and restarts after a finished replay."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from soundfield.operators import enrich as E
from soundfield.operators import reports as R
from soundfield.operators import wire as W
from soundfield.plans import outputs, streams
from soundfield.schemas import REPORT_KEY, TOPIC_RECORD
from soundfield.sources import topic as TP
from soundfield.streaming.reports import run_report_stream
from tests.conftest import data_root

START = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, table", [
    (outputs.read_topic, "enriched_records"),
    (streams.stream_reports, "enriched_records"),
    (streams.stream_trace_ingest, "trace_lines"),
    (streams.stream_condition, "gateway_messages"),
])
def test_a_table_in_a_folder_gives_what_a_single_file_gives(spark, tmp_path, job, table):
    source = data_root("sf0.001")
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    (tmp_path / "file").mkdir()
    shutil.copy(f"{source}/{table}.parquet", tmp_path / "file" / f"{table}.parquet")
    rows.coalesce(1).write.parquet(str(tmp_path / "folder" / f"{table}.parquet"))
    from_file, from_folder = (job(spark, str(tmp_path / kind)) for kind in ("file", "folder"))
    assert from_file.count() > 0
    assert from_file.exceptAll(from_folder).isEmpty() and from_folder.exceptAll(from_file).isEmpty()


def _records(spark, first: int, readings):
    """Made-up topic records of one place: (minute, dB, latitude)."""
    rows = []
    for i, (minute, db, lat) in enumerate(readings):
        ts = START + dt.timedelta(minutes=minute)
        value = {"latitude": lat, "longitude": 2.0, "db": db, "exceeded": True, "timestamp": int(ts.timestamp() * 1000),
                 "pointOfInterest": [{"id": "7", "lat": 1.0, "lon": 2.0, "name": "Square"}], "noiseLevel": "loud", "timeOfTheDay": "morning"}
        rows.append((0, first + i, ts, "k", json.dumps(value)))
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.mark.parametrize("later", [[], [(58, 50.0, 1.0)], [(59, 90.0, 1.0), (75, 40.0, None), (75, 40.0, None)]],
                         ids=["nothing new", "a late record", "newer records, one without a position sent twice"])
def test_restart_after_a_finished_replay_neither_loses_nor_repeats(spark, tmp_path, later):
    first = [(0, 60.0, 1.0), (30, 70.0, 1.0), (60, 80.0, 1.0)]
    incoming, out, checkpoint = (str(tmp_path / x) for x in ("incoming", "out", "checkpoint"))
    _records(spark, 0, first).coalesce(1).write.parquet(f"{incoming}/a")
    run_report_stream(spark, TP.read_topic(spark, f"{incoming}/*"), out, checkpoint)
    if later:
        _records(spark, 10, later).coalesce(1).write.parquet(f"{incoming}/b")
    job = run_report_stream(spark, TP.read_topic(spark, f"{incoming}/*"), out, checkpoint)

    in_time = [r for r in later if r[0] >= 59]
    peaks = R.peak_noise(W.decode_enriched(_records(spark, 0, first + in_time)))
    assert sorted(job.table("peaks").select("ts", "peak_db", "n_events").collect()) == sorted(peaks.select("ts", "peak_db", "n_events").collect())
    hourly = R.hourly_average(peaks).select(*REPORT_KEY, "hour", "avg_db", "n_peaks")
    assert sorted(job.table("hourly").select(*hourly.columns).collect()) == sorted(hourly.collect())
    assert job.snapshot("loudest").count() == 1


def test_decoders_follow_odd_fields(spark):
    far = 1_700_000_000_000_000_000  # nanoseconds where milliseconds belong
    value = json.dumps({"x": 1.0, "y": 2.0, "value": 50, "exceeded": "true", "timestamp": far})
    record = spark.createDataFrame([(0, 1, START, "k", value)], TOPIC_RECORD)
    assert W.decode_readings(record).first()["ts"] is None
    stamped = W.stamp_event_time(record).first()
    assert stamped["stamped_from"] == "arrival" and stamped["ts"] is not None
    place = W.decode_enriched(_records(spark, 0, [(0, 60.0, None)])).first()["pois"][0]
    assert (place["id"], place["lat"], place["name"]) == (7, 1.0, "Square")

    quoted = '{"Node_ID": "a", "Seq #": "5", "Latitude": "1.5", "Longitude": 2.5, "Noise": "60"}'
    row = W.decode_sensor_messages(spark.createDataFrame([(1, START, quoted)], "msg_id long, received_at timestamp, payload string")).first()
    assert (row["seq"], row["lat"], row["lon"], row["db"], row["malformed"]) == (None, None, 2.5, 60.0, False)


def test_any_number_of_bands_classifies_alike(spark):
    bands = spark.range(1000).select(F.col("id").alias("band_id"), (F.col("id") / 8).alias("lo"), ((F.col("id") + 1) / 8).alias("hi"),
                                     F.concat(F.lit("band "), "id").alias("label"))
    levels = spark.createDataFrame([(-1.0,), (0.0,), (0.125,), (60.06,), (125.0,), (125.1,), (None,)], "db double")
    found = {r["db"]: r["noise_level"] for r in E.classify_noise(levels, bands, default="none").collect()}
    assert found == {-1.0: "none", 0.0: "band 0", 0.125: "band 1", 60.06: "band 480", 125.0: "band 999", 125.1: "none", None: "none"}
