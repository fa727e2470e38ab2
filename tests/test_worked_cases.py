"""Boundary cases of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from soundfield.operators import condition as C
from soundfield.operators import enrich as E
from soundfield.operators import exposure as X
from soundfield.operators import reports as R
from soundfield.operators import wire as W
from soundfield.functions.geo import locality_key
from soundfield.functions.calendar import iso_week, iso_year

UTC = dt.timezone.utc


def test_sensor_message_outcomes(spark):
    # made-up payloads covering every Noise variant and a truncated message
    payloads = [
        '{"Node_ID":"a","Seq #":1,"Latitude":1.0,"Longitude":2.0,"Noise":55.5}',
        '{"Node_ID":"a","Seq #":2,"Latitude":1.0,"Longitude":2.0,"Noise":-1}',
        '{"Node_ID":"a","Seq #":3,"Latitude":1.0,"Longitude":2.0,"Noise":null}',
        '{"Node_ID":"a","Seq #":4,"Latitude":1.0,"Longitude":2.0}',
        '{"Node_ID":"a","Seq #":5,"Latitude":1.0,"Longitude":2.0,"Noise":""}',
        '{"Node_ID":"a","Seq #":6,"Latitude":1.0,"Longitude":2.0,"Noise":0}',
        '{"Node_ID":"a","Seq #":7,"Latitude":1.0,"Longitude":2.0,"Noise":"abc"}',
        '{"Node_ID":"a","Seq #":8,"Latitude":1.0,"Longi',
        '{"Node_ID":"a","Seq #":9,"Latitude":1.0,"Longitude":2.0,"Noise":"61.25"}',
    ]
    now = dt.datetime(2026, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(i, now, "noise/a", p) for i, p in enumerate(payloads)],
                               "msg_id bigint, received_at timestamp, mqtt_topic string, payload string")
    out = {r["msg_id"]: (r["db"], r["reject_reason"])
           for r in C.validate_readings(W.decode_sensor_messages(df)).collect()}
    assert [out[i][1] for i in range(9)] == [None, "negative", "missing", "missing", "missing", "missing",
                                             "malformed", "malformed", None]
    assert out[0][0] == 55.5 and out[8][0] == 61.25


def test_locality_key_examples(spark):
    rows = [(45.4641, 9.1919), (1.9999999, -0.004), (1.23, 14.56), (12.31, 4.56)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    keys = [r[0] for r in df.select(locality_key(F.col("lat"), F.col("lon"))).collect()]
    assert keys == ["4546919", "200-000", "1231456", "1231456"]


def _sensor(spark, lats, dbs):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(i, "s1", i, base + dt.timedelta(seconds=i), lat, 9.0, db) for i, (lat, db) in enumerate(zip(lats, dbs))]
    return spark.createDataFrame(rows, "msg_id bigint, sensor_id string, seq bigint, ts timestamp, "
                                       "lat double, lon double, db double")


def test_repair_outliers_example(spark):
    df = _sensor(spark, [45.005] + [45.0] * 10, [50.0] * 11)
    rows = C.repair_outliers(df).orderBy("seq").collect()
    assert len(rows) == 2
    assert abs(rows[0]["lat"] - 45.0005) < 1e-12 and rows[0]["repaired"]
    assert rows[1]["lat"] == 45.0 and not rows[1]["repaired"]


def test_smooth_leading_example(spark):
    df = _sensor(spark, [1.0] * 8, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 100.0, 80.0])
    rows = C.smooth_leading(df).orderBy("seq").collect()
    assert [(r["db"], r["exceeded"]) for r in rows] == [(35.0, False), (20.0, True), (30.0, True)]


def test_smooth_trailing_example(spark):
    rows = [(0, 7, t, 0.0, 0.0, float(db), 50.0) for t, db in enumerate([10, 20, 30, 40, 50, 60, 100, 80])]
    df = spark.createDataFrame(rows, "region_id bigint, entity_id bigint, tick bigint, x double, y double, "
                                     "db double, threshold double")
    out = C.smooth_trailing(df).orderBy("tick").collect()
    assert [(r["tick"], r["db"], r["exceeded"]) for r in out] == [(5, 35.0, False), (6, 50.0, False),
                                                                  (7, 80.0, True)]


def test_chunked_frames_equal_unchunked(spark):
    lats = [45.0 + (i % 7) * 0.002 for i in range(200)]
    dbs = [float((i * 37) % 90) for i in range(200)]
    df = _sensor(spark, lats, dbs).union(_sensor(spark, lats[::-1], dbs[::-1]).withColumn("sensor_id", F.lit(None)))
    whole = C.condition_sensor_readings(df)
    small = C.condition_sensor_readings(df, chunk_rows=16)
    cols = ["msg_id", "sensor_id", "lat", "lon", "db", "exceeded"]
    assert sorted(map(tuple, whole.select(cols).collect()), key=str) == \
        sorted(map(tuple, small.select(cols).collect()), key=str)
    trailing_whole = C.smooth_trailing(df.withColumnRenamed("lat", "x").withColumnRenamed("lon", "y")
                                       .withColumn("threshold", F.lit(40.0)), group_cols=["sensor_id"],
                                       order_cols=["seq", "msg_id"])
    trailing_small = C.smooth_trailing(df.withColumnRenamed("lat", "x").withColumnRenamed("lon", "y")
                                       .withColumn("threshold", F.lit(40.0)), group_cols=["sensor_id"],
                                       order_cols=["seq", "msg_id"], chunk_rows=8)
    cols = ["msg_id", "sensor_id", "x", "y", "db", "exceeded"]
    assert sorted(map(tuple, trailing_whole.select(cols).collect()), key=str) == \
        sorted(map(tuple, trailing_small.select(cols).collect()), key=str)


def _bands(spark):
    noise = spark.createDataFrame([(1, 0.0, 35.0, "Quiet"), (2, 35.0, 55.0, "Moderate"), (6, 100.0, 130.0, "Painful")],
                                  "band_id bigint, lo double, hi double, label string")
    periods = spark.createDataFrame([(1, 5, 9, "Early"), (3, 12, 15, "Midday"), (6, 23, 5, "Night")],
                                    "band_id bigint, lo int, hi int, label string")
    return noise, periods


def test_noise_bands_shared_endpoints_and_default(spark):
    noise, _ = _bands(spark)
    df = spark.createDataFrame([(v,) for v in [35.0, 130.0, 130.25, -1.0, 0.0]], "db double")
    labels = [r["noise_level"] for r in E.classify_noise(df, noise).collect()]
    assert labels == ["Moderate", "Painful", "Extremely loud", "Extremely loud", "Quiet"]


def test_time_of_day_wrap_and_strict(spark):
    _, periods = _bands(spark)
    hours = [23, 0, 4, 5, 12, 15]
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, h, 30, tzinfo=UTC),) for h in hours], "ts timestamp")
    wrap = {r["hour"]: r["time_of_day"] for r in E.classify_time_of_day(df, periods, wrap=True).collect()}
    strict = {r["hour"]: r["time_of_day"] for r in E.classify_time_of_day(df, periods, wrap=False).collect()}
    assert [wrap[h] for h in hours] == ["Night", "Night", "Night", "Early", "Midday", "None"]
    assert [strict[h] for h in hours] == ["None", "None", "None", "Early", "Midday", "Midday"]


def test_nearby_pois_equals_all_pairs(spark):
    import random
    rng = random.Random(7)
    pois = [(i + 1, 45.0 + rng.randint(0, 60) * 0.001, 9.0 + rng.randint(0, 60) * 0.001, f"p{i}")
            for i in range(40)] + [(99, 45.01, 9.01, None), (100, 45.01, 9.01, " dup ")]
    readings = [(j, 45.0 + rng.random() * 0.06, 9.0 + rng.random() * 0.06) for j in range(300)]
    readings += [(1000, 45.02, 9.02), (1001, 45.0, 9.0), (1002, 10.0, 10.0)]
    pdf = spark.createDataFrame(pois, "poi_id bigint, poi_lat double, poi_lon double, poi_name string")
    rdf = spark.createDataFrame(readings, "rid bigint, lat double, lon double")
    got = {r["rid"]: [p["id"] for p in r["pois"]] for r in E.nearby_pois(rdf, pdf).collect()}
    for rid, lat, lon in readings:
        want = sorted(p[0] for p in pois if abs(lat - p[1]) < 0.01 and abs(lon - p[2]) < 0.01) or [0]
        assert got[rid] == want, rid


def test_noise_exposure_example(spark):
    regions = spark.createDataFrame([(0, 10.0, 20.0, 4.0, 10.0, 50.0)],
                                    "region_id bigint, person_level double, vehicle_level double, "
                                    "person_radius double, vehicle_radius double, threshold double")
    positions = spark.createDataFrame(
        [(0, 0, 1, "person", 0.0, 0.0), (0, 0, 2, "person", 3.0, 0.0), (0, 0, 3, "person", 4.0, 0.0),
         (0, 0, 4, "vehicle", 10.0, 0.0), (0, 0, 4, "vehicle", 10.0, 0.0)],
        "region_id bigint, tick bigint, entity_id bigint, kind string, x double, y double")
    out = X.noise_exposure(X.attach_region(positions, regions), regions)
    assert {r["entity_id"]: r["db"] for r in out.collect()} == {1: 20.0, 2: 50.0, 3: 40.0, 4: 20.0}


def test_quiet_streak_and_iso_weeks(spark):
    def at(h, m=0):
        return dt.datetime(2026, 1, 1, h, m, tzinfo=UTC)
    peaks = spark.createDataFrame(
        [(1, "A", 0.0, 0.0, "L", "T", True, at(10), 90.0, 1), (1, "A", 0.0, 0.0, "L", "T", True, at(11, 30), 70.0, 1),
         (2, "B", 0.0, 0.0, "L", "T", True, at(11), 80.0, 1), (3, "C", 0.0, 0.0, "L", "T", False, at(9), 99.0, 1)],
        "poi_id bigint, poi_name string, poi_lat double, poi_lon double, noise_level string, "
        "time_of_day string, exceeded boolean, ts timestamp, peak_db double, n_events bigint")
    row = R.longest_quiet_streak(peaks, at(12)).collect()
    assert [(r["poi_id"], r["db"], r["quiet_seconds"]) for r in row] == [(2, 80.0, 3600)]
    days = spark.createDataFrame([(dt.date(2025, 12, 29),), (dt.date(2025, 12, 28),), (dt.date(2026, 1, 4),)], "d date")
    weeks = [(r[0], r[1]) for r in days.select(iso_year(F.col("d")), iso_week(F.col("d"))).collect()]
    assert weeks == [(2026, 1), (2025, 52), (2026, 1)]


def test_exceedance_streaks_cut_at_weeks_and_ties(spark):
    # Sunday 2026-01-04 22:00 and 23:00 UTC, then Monday 00:00 and 01:00: one
    # clock run of four hours that the ISO week boundary splits into two.
    sunday = dt.datetime(2026, 1, 4, 22, 10, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    rows = [(1, "a", sunday, True), (1, "a", sunday + hour, True),
            (1, "a", sunday + 2 * hour, True), (1, "a", sunday + 3 * hour, True),
            # two loud peaks in one hour count once; a null flag is not an exceedance
            (1, "a", sunday + 3 * hour + dt.timedelta(minutes=5), True),
            (1, "a", sunday + 4 * hour, None),
            # two equally long runs on Wednesday: the earlier one is reported
            (1, "a", sunday + 50 * hour, True), (1, "a", sunday + 52 * hour, True),
            # a place without a name is its own place
            (2, None, sunday + 10 * hour, True), (2, None, sunday + 11 * hour, False)]
    peaks = (spark.createDataFrame(rows, "poi_id bigint, poi_name string, ts timestamp, exceeded boolean")
             .withColumn("poi_lat", F.lit(1.0)).withColumn("poi_lon", F.lit(2.0))
             .withColumn("peak_db", F.lit(70.0)))
    out = {(r["poi_id"], r["iso_week"]): (r["longest_streak_hours"], r["streak_start"].astimezone(UTC),
                                          r["exceeded_hours"], r["streaks"])
           for r in R.exceedance_streaks(peaks).collect()}
    start = dt.datetime(2026, 1, 4, 22, tzinfo=UTC)
    assert out == {
        (1, 1): (2, start, 2, 1),
        (1, 2): (2, start + 2 * hour, 4, 3),
        (2, 2): (1, start + 10 * hour, 1, 1),
    }


def test_place_coverage_keeps_unobserved_places(spark):
    places = spark.createDataFrame([(1, "a", 1.0, 2.0), (2, None, 3.0, 4.0), (3, "never", 5.0, 6.0)],
                                   "poi_id bigint, poi_name string, poi_lat double, poi_lon double")
    day = dt.datetime(2026, 1, 1, 23, 30, tzinfo=UTC)
    # peaks of place 1 on two UTC days (one day twice), of the nameless place 2
    # once, and of place 9, which the place table does not hold
    peaks = spark.createDataFrame(
        [(1, "a", day), (1, "a", day + dt.timedelta(minutes=10)), (1, "a renamed", day + dt.timedelta(hours=1)),
         (2, None, day), (9, "gone", day)],
        "poi_id bigint, poi_name string, ts timestamp")
    out = {r["poi_id"]: (r["poi_name"], r["first_seen"] and r["first_seen"].astimezone(UTC),
                         r["last_seen"] and r["last_seen"].astimezone(UTC), r["days_observed"], r["n_peaks"])
           for r in R.place_coverage(peaks, places).collect()}
    assert out == {
        1: ("a", day, day + dt.timedelta(hours=1), 2, 3),
        2: (None, day, day, 1, 1),
        3: ("never", None, None, 0, 0),
    }
