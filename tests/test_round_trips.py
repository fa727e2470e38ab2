"""Encoders undone by decoders, sinks read back exactly, idempotent rewrites."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from soundfield.operators import reports as R
from soundfield.operators import wire as W
from soundfield.plans import gateway, outputs, simulation, topic
from soundfield.plans import inputs as I
from soundfield.schemas import DAILY_REPORT
from soundfield.sources import results as S
from soundfield.sources import topic as TP
from soundfield.streaming import state as ST
from tests.conftest import data_root

UTC = dt.timezone.utc


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="soundfield-test-")


def test_encode_readings_round_trip(spark):
    root = data_root("odd")
    valid = I.valid_messages(spark, root).withColumn("exceeded", F.col("db") >= 50)
    enc = W.encode_readings(valid, ["msg_id"])
    dec = W.decode_readings(enc.select(F.lit(0).alias("kafka_partition"), F.col("msg_id").alias("kafka_offset"),
                                       F.lit(None).cast("timestamp").alias("kafka_ts"),
                                       F.col("key").alias("kafka_key"), F.col("value").alias("kafka_value")))
    joined = valid.join(dec.withColumnRenamed("kafka_offset", "msg_id"), "msg_id")
    bad = joined.filter(~(valid["lat"].eqNullSafe(dec["lat"]) & valid["lon"].eqNullSafe(dec["lon"]) &
                          valid["db"].eqNullSafe(dec["db"]) & valid["exceeded"].eqNullSafe(dec["exceeded"]) &
                          (F.unix_millis(valid["ts"]) == F.unix_millis(dec["ts"]))))
    assert joined.count() == valid.count() and bad.count() == 0


def test_encode_enriched_round_trip(spark):
    root = data_root("odd")
    enriched = topic.enrich_readings(spark, root)
    enc = W.encode_enriched(enriched)
    dec = W.decode_enriched(enc.select("kafka_partition", "kafka_offset", F.lit(None).cast("timestamp").alias("kafka_ts"),
                                       F.col("value").alias("kafka_value")))
    cols = ["lat", "lon", "db", "exceeded", "noise_level", "time_of_day", "pois"]
    left = enriched.select("kafka_partition", "kafka_offset", *cols, F.unix_millis("ts").alias("ms"))
    right = dec.select("kafka_partition", "kafka_offset", *cols, F.unix_millis("ts").alias("ms"))
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_report_csv_round_trip_is_exact_and_idempotent(spark):
    # made-up place names that stress CSV quoting: quotes, commas, line breaks, padding
    names = ['  padded  ', 'say "hi"', 'a,b', 'two\nlines', None, '', 'Ñandú Ørsted']
    rows = [(i, n, 1.5 + i, -0.25, "Loud", "Night", dt.date(2026, 1, 1), 60.0 + i / 3, i + 1)
            for i, n in enumerate(names)]
    daily = spark.createDataFrame(rows, DAILY_REPORT)
    folder = os.path.join(_scratch(), "daily")
    S.write_results(daily, folder, batch_id=3)
    S.write_results(daily, folder, batch_id=3)
    back = S.read_results(spark, folder, DAILY_REPORT)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, daily.collect()), key=str)


def test_store_peaks_rewrite_replaces_dates(spark):
    root = data_root("odd")
    peaks = topic.peaks(spark, root)
    path = os.path.join(_scratch(), "peaks")
    S.store_peaks(peaks, path)
    S.store_peaks(peaks, path)
    one_day = S.read_peaks(spark, path, "2025-12-30", "2025-12-30").drop("date")
    S.store_peaks(one_day, path)
    stored = S.read_peaks(spark, path)
    assert stored.count() == peaks.count()
    assert stored.drop("date").exceptAll(peaks).count() == 0


def test_backfill_replaces_its_dates_and_no_others(spark):
    root = data_root("odd")
    work = _scratch()
    peaks = S.read_peaks(spark, S.store_peaks(topic.peaks(spark, root), f"{work}/peaks"))
    folder, first, last = f"{work}/daily", dt.date(2025, 12, 22), dt.date(2026, 1, 4)
    outputs.backfill_daily(spark, f"{work}/peaks", folder, first, last)
    # later, one place and one whole day turn out to be wrong
    empty_day, monday = dt.date(2025, 12, 31), dt.date(2025, 12, 29)
    mended = peaks.filter((F.col("date") != F.lit(empty_day)) & (F.col("poi_id") != 0)).drop("date")
    again = S.store_peaks(mended, f"{work}/mended")
    result = outputs.backfill_daily(spark, again, folder, monday, last)

    want = R.daily_average(mended).filter(F.col("date").between(F.lit(monday), F.lit(last)))
    assert want.count() > 0 and result.exceptAll(want).isEmpty() and want.exceptAll(result).isEmpty()
    older = S.read_dates(spark, folder, DAILY_REPORT, first, monday - dt.timedelta(days=1))
    untouched = R.daily_average(peaks).filter(F.col("date") < F.lit(monday)).filter(F.col("date") >= F.lit(first))
    assert older.exceptAll(untouched).isEmpty() and untouched.exceptAll(older).isEmpty()


@pytest.mark.parametrize("written, computed", [
    (outputs.hourly_report, topic.hourly_average), (outputs.daily_report, topic.daily_average),
    (outputs.weekly_report, topic.weekly_average), (outputs.loudest_report, topic.loudest_places),
    (outputs.quiet_report, topic.longest_quiet_streak)])
def test_written_reports_hold_what_was_computed(spark, written, computed):
    got, want = written(spark, data_root("odd")), computed(spark, data_root("odd"))
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_exposure_is_published_as_readings(spark):
    root, work = data_root("odd"), _scratch()
    stored = simulation.run_exposure_feed(I.table(spark, root, "entity_positions"), I.regions(spark, root), work)
    published = TP.read_published(spark, f"{work}/readings-topic")
    decoded = W.decode_readings(published.select(
        F.col("source_partition").alias("kafka_partition"), F.col("source_offset").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"), F.col("key").alias("kafka_key"), F.col("value").alias("kafka_value")))
    got = decoded.select("kafka_partition", "kafka_offset", "kafka_key", "lat", "lon", "db", "exceeded", "ts")
    want = stored.select("entity_id", "tick", "key", "x", "y", "db", "exceeded", "ts")
    assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_write_rejects_plus_valid_equals_input(spark):
    root = data_root("odd")
    rejects = gateway.write_rejects(spark, root)
    total = I.table(spark, root, "gateway_messages").count()
    assert rejects.count() + I.valid_messages(spark, root).count() == total


def test_date_first_batches_retry_and_prune(spark):
    root = _scratch()
    rows = [(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2)), (3, dt.date(2026, 1, 2))]
    df = spark.createDataFrame(rows, "v int, date date")
    ST.write_dated(df, root, "t", 0)
    ST.write_dated(df, root, "t", 0)  # a retried batch replaces its own rows
    ST.write_dated(spark.createDataFrame([(4, dt.date(2026, 1, 3))], "v int, date date"), root, "t", 1)
    everything = ST.read_dated(spark, root, "t")
    assert sorted(r["v"] for r in everything.collect()) == [1, 2, 3, 4]
    second_day = ST.read_dated(spark, root, "t", dt.date(2026, 1, 2), dt.date(2026, 1, 2))
    assert sorted(r["v"] for r in second_day.collect()) == [2, 3]
    later = ST.read_dated(spark, root, "t", dt.date(2026, 1, 2), None, batch_id=1)
    assert [(r["v"], r["batch"]) for r in later.collect()] == [(4, 1)]
    assert ST.read_dated(spark, root, "t", dt.date(2026, 2, 1), None) is None
