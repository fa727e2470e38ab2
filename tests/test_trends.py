"""Forecasts beat a place's plain mean; shifts are found where the level changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from soundfield.operators import trends
from soundfield.plans import topic
from soundfield.schemas import PLACE
from tests.conftest import data_root

PEAK = "poi_id long, poi_name string, poi_lat double, poi_lon double, ts timestamp, peak_db double"


def _place(number, name="a"):
    return (number, name, 1.0, 2.0)


def test_forecast_beats_the_mean_of_the_past(spark):
    root = data_root("sf0.01")
    forecast = topic.forecast_place_noise(spark, root).cache()
    peaks = topic.peaks(spark, root).filter(F.col("ts") < F.lit("2026-01-05T00:00:00Z").cast("timestamp"))
    plain = peaks.groupBy(*PLACE).agg(F.avg("peak_db").alias("plain_db")).cache()
    assert forecast.count() == forecast.dropDuplicates([*PLACE, "date", "hour"]).count() == 168 * plain.count()
    assert forecast.filter("forecast_db IS NULL").isEmpty()

    def keyed(df):
        return df.withColumn("place", F.to_json(F.struct(*PLACE))).drop(*PLACE)
    measured = keyed(topic.place_hourly_average(spark, root)).join(keyed(forecast), ["place", "date", "hour"]).join(keyed(plain), "place")
    own, yardstick = measured.agg(F.avg(F.abs(F.col("avg_db") - F.col("forecast_db"))), F.avg(F.abs(F.col("avg_db") - F.col("plain_db")))).first()
    assert own < 0.95 * yardstick


def test_nothing_later_shapes_a_forecast_and_null_places_count(spark):
    utc = dt.timezone.utc
    past = [(*_place(None, None), dt.datetime(2026, 1, 4, 23, 59, tzinfo=utc), 50.0), (*_place(2), dt.datetime(2026, 1, 1, 3, tzinfo=utc), 70.0)]
    later = [(*_place(2), dt.datetime(2026, 1, 5, tzinfo=utc), 10.0), (*_place(3), dt.datetime(2026, 1, 6, tzinfo=utc), 10.0)]
    found = [sorted(map(str, trends.forecast(spark.createDataFrame(rows, PEAK), dt.date(2026, 1, 5), days=2).collect())) for rows in (past, past + later)]
    assert found[0] == found[1] and len(found[0]) == 2 * 48


def test_shifts(spark):
    first = dt.datetime(2025, 12, 1, 12, tzinfo=dt.timezone.utc)
    levels = {1: [50.0] * 9 + [60.0] * 8, 2: [55.1] * 14, 3: [50.0] * 13, 4: [50.0] * 3 + [80.0] * 12}
    rows = [(*_place(k), first + dt.timedelta(days=2 * i), db) for k, dbs in levels.items() for i, db in enumerate(dbs)]
    found = {r["poi_id"]: r for r in trends.lasting_shifts(spark.createDataFrame(rows, PEAK)).collect()}
    assert found.keys() == {1, 2, 4}
    assert found[1]["shift_date"] == dt.date(2025, 12, 19)
    assert [round(found[1][c], 9) for c in ("before_db", "after_db", "explained")] == [50, 60, 1]
    assert found[2]["shift_date"] == dt.date(2025, 12, 15) and found[2]["explained"] is None
    assert found[4]["shift_date"] == dt.date(2025, 12, 15)
