"""Running figures, incidents and corrections over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundfield.operators import incidents
from soundfield.operators import reports as R
from soundfield.operators import wire as W
from soundfield.schemas import PLACE, REPORT_KEY
from soundfield.sources import topic as TP
from soundfield.streaming.live import NoiseIncidents, RunningHours
from soundfield.streaming.reports import ReportStream, run_report_stream
from tests.compare import diff, spark_rows
from tests.conftest import data_root
from tests.test_streams import _replay_files


def replay(spark, folder: str, kind, after_each=lambda job: None):
    """Three files, one batch each; the job is started anew for every file."""
    staged, incoming = os.path.join(folder, "staged"), os.path.join(folder, "incoming")
    os.makedirs(incoming)
    parts = _replay_files(spark, data_root("sf0.001"), staged, 3)
    for i, part in enumerate(parts):
        os.rename(part, os.path.join(incoming, os.path.basename(part)))
        source = TP.read_topic(spark, incoming + "/*", max_files_per_trigger=1)
        job = run_report_stream(spark, source, f"{folder}/out", f"{folder}/checkpoint", kind=kind, finish=i == len(parts) - 1)
        after_each(job)
    return job


def in_time(job: ReportStream) -> DataFrame:
    return R.peak_noise(job.table("marked").filter("NOT late"))


def assert_same(found, wanted, columns):
    left, right = diff(spark_rows(found, columns), spark_rows(wanted, columns))
    assert not left and not right


def test_each_batch_shows_one_figure_per_hour(spark, tmp_path):
    def check(job):
        hour = F.timestamp_seconds(F.unix_seconds(F.col("date").cast("timestamp")) + F.col("hour") * 3600)
        wanted = R.hourly_average(in_time(job)).withColumn("window_start", hour)
        assert_same(job.figures(), wanted, [*REPORT_KEY, "window_start", "avg_db", "n_peaks"])

    job = replay(spark, str(tmp_path), RunningHours, check)
    newest = job.table("progress").agg(F.max("newest_ts")).first()[0]
    for row in job.figures().select("window_end", "closed").distinct().collect():
        assert row["closed"] == (row["window_end"] <= newest - dt.timedelta(minutes=1))


def incidents_by_hand(peaks) -> list[tuple]:
    instants: dict[tuple, dict] = defaultdict(dict)
    for r in peaks.filter("exceeded").collect():
        at = instants[tuple(r[c] for c in PLACE)]
        at[r["ts"]] = max(r["peak_db"], at.get(r["ts"], r["peak_db"]))
    found = []
    for place, levels in instants.items():
        run: list = []
        for ts in sorted(levels):
            if run and ts - run[-1] > dt.timedelta(minutes=10):
                found.append((*place, run[0], run[-1], len(run), max(levels[t] for t in run)))
                run = []
            run.append(ts)
        found.append((*place, run[0], run[-1], len(run), max(levels[t] for t in run)))
    return sorted(found, key=str)


def test_incidents_survive_batch_borders_and_restarts(spark, tmp_path):
    job = replay(spark, str(tmp_path), NoiseIncidents)
    found = sorted([tuple(r) for r in job.table("incidents").collect()], key=str)
    assert found == incidents_by_hand(in_time(job))
    assert any(row[6] > 1 for row in found)


@pytest.mark.parametrize("gap, count", [(600, 1), (601, 2)])
def test_incidents_end_after_ten_quiet_minutes(spark, gap, count):
    start = dt.datetime(2025, 12, 31, 23, 55)
    rows = [(None, "a", 1.0, 2.0, "LOW", "DAY", True, start, 70.0, 1), (None, "a", 1.0, 2.0, "HIGH", "DAY", True, start, 80.0, 1),
            (None, "a", 1.0, 2.0, "LOW", "DAY", True, start + dt.timedelta(seconds=gap), 75.0, 1),
            (None, "a", 1.0, 2.0, "LOW", "DAY", None, start + dt.timedelta(seconds=300), 99.0, 1)]
    peaks = spark.createDataFrame(rows, "poi_id long, poi_name string, poi_lat double, poi_lon double, noise_level string, time_of_day string,"
                                        "exceeded boolean, ts timestamp, peak_db double, n_events long")
    found = incidents.noise_incidents(peaks).orderBy("started_at").collect()
    assert len(found) == count and sum(r["instants"] for r in found) == 2 and found[0]["max_db"] == 80.0


def test_corrected_report_equals_the_full_one(spark, tmp_path):
    job = replay(spark, str(tmp_path), ReportStream)
    records = spark.read.parquet(f"{data_root('sf0.001')}/enriched_records.parquet")
    full = R.hourly_average(R.peak_noise(W.decode_enriched(records)))
    columns = [*REPORT_KEY, "date", "hour", "avg_db", "n_peaks"]
    corrected = job.reconcile()
    assert corrected.count() > 0
    assert corrected.filter("streamed_n_peaks = n_peaks AND streamed_avg_db = avg_db").count() == 0
    assert_same(job.reconciled_hourly(), full, columns)


def test_usual_noise_counts_the_seven_dates_before(spark):
    days = [1, 2, 9, 10, 17, 25]
    rows = [(1, None, 0.0, 0.0, "LOW", "DAY", False, dt.datetime(2025, 12, d, 8, m), float(50 + d + m), 1) for d in days for m in range(d % 3 + 1)]
    peaks = spark.createDataFrame(rows, "poi_id long, poi_name string, poi_lat double, poi_lon double, noise_level string, time_of_day string,"
                                        "exceeded boolean, ts timestamp, peak_db double, n_events long")
    for r in R.hourly_against_usual(peaks).collect():
        before = [x[8] for x in rows if 0 < (r["date"] - x[7].date()).days <= 7]
        assert r["usual_peaks"] == len(before)
        assert r["usual_db"] == (pytest.approx(sum(before) / len(before)) if before else None)
