"""The report stream shuffles whole records only where it needs them, and late records stay exact."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from soundfield.operators import reports as R
from soundfield.operators.frames import max_before
from soundfield.schemas import ARRIVAL_ORDER, TOPIC_RECORD
from soundfield.streaming import reports as RS
from soundfield.streaming.live import NoiseIncidents, RunningHours

START = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def _records(spark, readings, first: int = 0):
    """Made-up topic records in arrival order: (seconds after the start, dB)."""
    rows = []
    for i, (seconds, db) in enumerate(readings, first):
        at = START + dt.timedelta(seconds=seconds)
        value = {"latitude": 1.0, "longitude": 2.0, "db": db, "exceeded": True, "timestamp": int(at.timestamp() * 1000),
                 "pointOfInterest": [{"id": 7, "lat": 1.0, "lon": 2.0, "name": "Square"}], "noiseLevel": "loud", "timeOfTheDay": "morning"}
        rows.append((0, i, START + dt.timedelta(seconds=i), "k", json.dumps(value)))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_arrival_columns_and_times_are_put_in_order(spark, tmp_path, monkeypatch):
    ordered = []
    monkeypatch.setattr(RS, "max_before", lambda df, *a, **k: ordered.append(df.columns) or max_before(df, *a, **k))
    RS.ReportStream(spark, str(tmp_path)).process(_records(spark, [(0, 50.0), (90, 60.0)]), 0)
    assert ordered == [[*ARRIVAL_ORDER, "ts"]]


def test_records_of_one_position_are_stored_side_by_side(spark, tmp_path):
    records = _records(spark, [(i, 50.0 + i) for i in range(6)])
    # made-up positions that take turns as they arrive
    turns = F.when(F.col("kafka_offset") % 2 == 0, F.replace("kafka_value", F.lit('"latitude": 1.0'), F.lit('"latitude": 3.0')))
    RS.ReportStream(spark, str(tmp_path)).process(records.withColumn("kafka_value", F.coalesce(turns, "kafka_value")).coalesce(1).localCheckpoint(), 0)
    stored = sorted((tmp_path / "arrived" / "batch=0").glob("*.parquet"))
    parts = [[r["lat"] for r in spark.read.parquet(str(p)).collect()] for p in stored]
    assert sum(map(len, parts)) == 6 and all(part == sorted(part) for part in parts)
    assert all(".zstd." in p.name for p in stored)


def test_running_maximum_does_not_shuffle_rows_to_join_their_offsets(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        plan = _plan(max_before(spark.range(100).withColumn("v", F.col("id") % 7), ["id"], "v", "most"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_running_maximum_equals_a_plain_computation_and_shuffles_rows_once(spark):
    values = [None, 5, 3, None, 9, 2, 9, 11, None, 1] * 4
    rows = spark.createDataFrame(list(enumerate(values)), "id int, v long").repartition(5)
    found = max_before(rows, ["id"], "v", "most", partitions=6, seed=F.lit(4))
    assert _plan(found).count("Exchange hashpartitioning") == 1  # of one row for each range
    expected = {i: max([4, *(v for v in values[:i] if v is not None)]) for i in range(len(values))}
    assert {r["id"]: r["most"] for r in found.collect()} == expected


def test_each_task_removes_the_copies_of_one_stretch_of_time(spark, tmp_path, monkeypatch):
    seen, dedupe = [], R.dedupe_within

    def watched(records, extra):
        seen.extend(records.groupBy(F.spark_partition_id()).agg(F.min("ts"), F.max("ts")).collect())
        return dedupe(records, extra)
    monkeypatch.setattr(R, "dedupe_within", watched)
    RS.ReportStream(spark, str(tmp_path)).process(_records(spark, [(60 * i, 50.0) for i in range(200)]), 0)
    stretches = sorted(tuple(r)[1:] for r in seen)
    assert len(stretches) > 1 and all(a[1] < b[0] for a, b in zip(stretches, stretches[1:]))


def test_peaks_are_shuffled_once_to_correct_a_report(spark):
    peaks = R.peak_noise(RS.W.decode_enriched(_records(spark, [(0, 50.0), (90, 60.0)]))).localCheckpoint()
    assert _plan(R.hourly_corrections(peaks, peaks)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("kind", [RS.ReportStream, RunningHours, NoiseIncidents])
def test_each_task_makes_the_peaks_of_one_stretch_of_time(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    job.process(_records(spark, [(60 * i, 50.0) for i in range(200)]), 0)
    peaks = job._peaks_between(None, None).groupBy(F.spark_partition_id()).agg(F.min("ts"), F.max("ts")).collect()
    stretches = sorted(tuple(r)[1:] for r in peaks)
    assert len(stretches) > 1 and all(a[1] < b[0] for a, b in zip(stretches, stretches[1:]))


@pytest.mark.parametrize("cut", [2, 4, 7])
def test_an_instant_is_in_time_until_the_watermark_passes_it(spark, tmp_path, cut):
    # the reading at 0 s arrives in time, again in time, then twice late; another level at 0 s only late
    readings = [(0, 50.0), (60, 51.0), (0, 50.0), (61, 52.0), (0, 50.0), (0, 70.0), (0, 50.0)]
    job = RS.ReportStream(spark, str(tmp_path))
    job.process(_records(spark, readings[:cut]), 0)
    if cut < len(readings):
        job.process(_records(spark, readings[cut:], cut), 1)
    job.finish()
    assert sorted(r[0] for r in job.table("late").select("kafka_offset").collect()) == [4, 5, 6]
    assert sorted(r[0] for r in job.table("marked").filter("late").select("kafka_offset").collect()) == [4, 5, 6]
    assert sorted(tuple(r) for r in job.table("readings").select("kafka_offset", "db").collect()) == [(0, 50.0), (1, 51.0), (3, 52.0)]
    fixed = job.reconcile().collect()
    assert [(r["streamed_avg_db"], r["avg_db"], r["n_peaks"]) for r in fixed] == [(51.0, pytest.approx(173 / 3), 3)]
