"""The peak view and the standing reports derived from it.

Every report reads the *peak view*: the loudest deduplicated reading per place,
band labels, flag and instant. All reports are grouped aggregations with
map-side partial aggregation, so a hot place (the UNKNOWN fallback holds a
large share of events) is combined before the shuffle; rankings use
``orderBy().limit()``, which plans as a bounded top-k without a global sort.
Decibels are averaged arithmetically, as the source system does; this is not
an acoustic energy mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundfield.functions.calendar import as_of_literal, iso_week, iso_year, utc_date, utc_hour, utc_hour_start
from soundfield.schemas import ARRIVAL_ORDER, PEAK_KEY, PLACE, READING_IDENTITY, REPORT_KEY


def dedupe_readings(readings: DataFrame, keep_order: list[str] | None = None,
                    need_position: bool = True) -> DataFrame:
    """One row per distinct ``(lat, lon, db, ts)``; rows with a null in any of the
    four are dropped (or only those without level or time). ``copies`` counts the collapsed records. The other fields
    come from the first record in ``keep_order`` (arrival order by default), so
    the choice is deterministic and equals what a stream keeps."""
    order = [c for c in (keep_order or ARRIVAL_ORDER) if c in readings.columns]
    payload = [c for c in readings.columns if c not in READING_IDENTITY]
    needed = READING_IDENTITY if need_position else ["db", "ts"]
    clean = readings.dropna(subset=needed)
    aggs = [F.count(F.lit(1)).alias("copies")]
    if payload:
        pick = F.struct(*order) if order else F.lit(0)
        aggs.append(F.min_by(F.struct(*payload), pick).alias("_first"))
    grouped = clean.groupBy(*READING_IDENTITY).agg(*aggs)
    return grouped.select(*READING_IDENTITY, "copies", *(["_first.*"] if payload else []))


def flatten_pois(enriched: DataFrame) -> DataFrame:
    """One noise event per reading and element of its place list, with the
    1-based position ``pos``. A null or empty list yields no event."""
    keep = [c for c in enriched.columns if c != "pois"]
    return (enriched.select(*keep, F.posexplode("pois").alias("_pos", "_poi"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"),
                    F.col("_poi.id").alias("poi_id"), F.col("_poi.name").alias("poi_name"),
                    F.col("_poi.lat").alias("poi_lat"), F.col("_poi.lon").alias("poi_lon")))


def peaks_from_events(events: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Loudest level and event count per place, bands, flag and instant."""
    keys = (extra_keys or []) + PEAK_KEY
    return events.groupBy(*keys).agg(F.max("db").alias("peak_db"),
                                     F.count(F.lit(1)).alias("n_events"))


def peak_noise(enriched: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """The peak view from decoded enriched readings: drop rows without level or
    time, count each (lat, lon, db, ts) once, explode places, take the maximum.
    ``extra_keys`` (e.g. a batch id) are carried through every grouping."""
    extra = extra_keys or []
    readings = enriched.filter(F.col("db").isNotNull() & F.col("ts").isNotNull())
    if extra:
        deduped = dedupe_within(readings, extra)
    else:
        deduped = dedupe_readings(readings, need_position=False)
    events = flatten_pois(deduped.select(*extra, "lat", "lon", "db", "ts", "exceeded",
                                         "noise_level", "time_of_day", "pois"))
    return peaks_from_events(events, extra)


def dedupe_within(readings: DataFrame, extra: list[str]) -> DataFrame:
    """The first arrival of each distinct ``(lat, lon, db, ts)`` per value of the ``extra`` columns."""
    order = [c for c in ARRIVAL_ORDER if c in readings.columns]
    payload = [c for c in readings.columns if c not in READING_IDENTITY + extra]
    return (readings.groupBy(*extra, *READING_IDENTITY)
            .agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_first"))
            .select(*extra, *READING_IDENTITY, "_first.*"))


def _mean(value: str = "peak_db"):
    return [F.avg(value).alias("avg_db"), F.count(F.lit(1)).alias("n_peaks")]


def hourly_average(peaks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean peak per key, UTC date and hour (default key: place and bands)."""
    k = keys or REPORT_KEY
    return (peaks.withColumn("date", utc_date(F.col("ts"))).withColumn("hour", utc_hour(F.col("ts")))
            .groupBy(*k, "date", "hour").agg(*_mean()))


def hourly_corrections(known: DataFrame, missed: DataFrame) -> DataFrame:
    """Rows of the hourly report over ``known`` peaks that ``missed`` ones change:
    a peak is new or louder than known. ``streamed_*`` are the figures before."""
    before, after = F.col("peak_db").alias("_before"), F.col("peak_db").alias("_after")
    both = (known.select(*PEAK_KEY, before, after)
            .unionByName(missed.select(*PEAK_KEY, F.lit(None).cast("double").alias("_before"), after)))
    # the peaks of a report row are brought together once, to be compared and averaged there
    row = [*REPORT_KEY, "date", "hour"]
    both = both.withColumn("date", utc_date(F.col("ts"))).withColumn("hour", utc_hour(F.col("ts"))).repartition(*row)
    peaks = both.groupBy(*row, "exceeded", "ts").agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    changed = F.col("_before").isNull() | (F.col("_after") > F.col("_before"))
    return (peaks.groupBy(*row)
            .agg(F.avg("_before").alias("streamed_avg_db"), F.count("_before").alias("streamed_n_peaks"),
                 *_mean("_after"), F.bool_or(changed).alias("_changed"))
            .filter("_changed").drop("_changed"))


def hourly_against_usual(peaks: DataFrame, days: int = 7) -> DataFrame:
    """Each place's hourly mean beside the mean of all its peaks in the same hour
    of the ``days`` dates before. Peaks are summed per hour first, so the window
    over a place's dates holds one row per date."""
    hour = [*PLACE, "hour"]
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    sums = (peaks.withColumn("date", utc_date(F.col("ts"))).withColumn("hour", utc_hour(F.col("ts")))
            .groupBy(*hour, "date").agg(*_mean(), F.sum("peak_db").alias("_sum")))
    before = Window.partitionBy(*hour).orderBy(day).rangeBetween(-days, -1)
    return (sums.withColumn("usual_peaks", F.coalesce(F.sum("n_peaks").over(before), F.lit(0)))
            .withColumn("usual_db", F.sum("_sum").over(before) / F.sum("n_peaks").over(before))
            .select(*PLACE, "date", "hour", "avg_db", "n_peaks", "usual_db", "usual_peaks"))


def daily_average(peaks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean peak per key and UTC date, over all the day's peaks."""
    k = keys or REPORT_KEY
    return peaks.withColumn("date", utc_date(F.col("ts"))).groupBy(*k, "date").agg(*_mean())


def weekly_average(peaks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean peak per key, ISO week-year and ISO week of the UTC date."""
    k = keys or REPORT_KEY
    date = utc_date(F.col("ts"))
    return (peaks.withColumn("iso_year", iso_year(date)).withColumn("iso_week", iso_week(date))
            .groupBy(*k, "iso_year", "iso_week").agg(*_mean()))


def place_daily_average(peaks: DataFrame) -> DataFrame:
    """Mean, maximum and count of peaks per place and UTC date, all bands together."""
    return (peaks.withColumn("date", utc_date(F.col("ts"))).groupBy(*PLACE, "date")
            .agg(F.avg("peak_db").alias("avg_db"), F.max("peak_db").alias("max_db"),
                 F.count(F.lit(1)).alias("n_peaks")))


def recent(peaks: DataFrame, as_of: dt.datetime | str, lookback: str = "1 hour") -> DataFrame:
    """Peak rows with ``as_of - lookback < ts <= as_of``."""
    end = as_of_literal(as_of)
    start = end - F.expr(f"INTERVAL {lookback}")
    return peaks.filter((F.col("ts") > start) & (F.col("ts") <= end))


def exceedances(peaks: DataFrame) -> DataFrame:
    """Peak rows flagged as exceeding; false and null are dropped."""
    return peaks.filter(F.col("exceeded")).drop("exceeded")


def recent_average(peaks: DataFrame, as_of: dt.datetime | str, lookback: str = "1 hour",
                   keys: list[str] | None = None) -> DataFrame:
    """Mean peak per key over the last ``lookback`` before ``as_of``, unranked."""
    return recent(peaks, as_of, lookback).groupBy(*(keys or REPORT_KEY)).agg(*_mean())


def last_exceedance(peaks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per place, the latest exceeding instant and the largest level at it."""
    k = keys or PLACE
    latest = F.max(F.struct(F.col("ts"), F.col("peak_db")))
    return (peaks.filter(F.col("exceeded")).groupBy(*k).agg(latest.alias("_last"))
            .select(*k, F.col("_last.ts").alias("last_ts"), F.col("_last.peak_db").alias("db")))


def loudest_places(peaks: DataFrame, as_of: dt.datetime | str, lookback: str = "1 hour",
                   k: int = 10) -> DataFrame:
    """The ``k`` places with the highest mean peak over the last ``lookback``,
    ties by ``poi_id`` then ``poi_name`` (nulls first); ``rank`` is 1-based."""
    means = recent(peaks, as_of, lookback).groupBy(*PLACE).agg(*_mean())
    order = [F.col("avg_db").desc(), F.col("poi_id").asc(), F.col("poi_name").asc_nulls_first()]
    top = means.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *PLACE, "avg_db", "n_peaks")


def longest_quiet_streak(peaks: DataFrame, as_of: dt.datetime | str, k: int = 1) -> DataFrame:
    """The place whose last exceedance up to ``as_of`` is the oldest, with the
    level at that instant and the whole seconds of quiet since. Places that
    never exceeded are left out, as the source system does."""
    end = as_of_literal(as_of)
    last = last_exceedance(peaks.filter(F.col("ts") <= end), ["poi_id", "poi_name"])
    order = [F.col("last_ts").asc(), F.col("poi_id").asc(), F.col("poi_name").asc_nulls_first()]
    return (last.orderBy(*order).limit(k)
            .select("poi_id", "poi_name", "db",
                    (F.unix_seconds(end) - F.unix_seconds(F.col("last_ts"))).alias("quiet_seconds")))


def daily_exceedance_count(peaks: DataFrame) -> DataFrame:
    """Per place and UTC date: peaks, exceeding peaks, distinct exceeding hours
    and the first exceeding instant."""
    flagged = F.coalesce(F.col("exceeded"), F.lit(False))
    return (peaks.withColumn("date", utc_date(F.col("ts"))).groupBy(*PLACE, "date")
            .agg(F.count(F.lit(1)).alias("n_peaks"),
                 F.count(F.when(flagged, F.lit(1))).alias("n_exceeded"),
                 F.count_distinct(F.when(flagged, utc_hour(F.col("ts")))).cast("int").alias("exceeded_hours"),
                 F.min(F.when(flagged, F.col("ts"))).alias("first_exceeded")))


def band_distribution(readings: DataFrame) -> DataFrame:
    """Deduplicated readings per ISO week and band pair: count and mean level."""
    deduped = dedupe_readings(readings, need_position=False)
    date = utc_date(F.col("ts"))
    return (deduped.withColumn("iso_year", iso_year(date)).withColumn("iso_week", iso_week(date))
            .groupBy("iso_year", "iso_week", "time_of_day", "noise_level")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("db").alias("avg_db")))


def approx_place_percentiles(peaks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per place and UTC date: median and 90th percentile of peak level from a
    mergeable quantile sketch (rank error about ``1 / accuracy`` of the count),
    and the exact count."""
    q = F.percentile_approx("peak_db", [0.5, 0.9], accuracy)
    return (peaks.withColumn("date", utc_date(F.col("ts"))).groupBy(*PLACE, "date")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_peaks"))
            .select(*PLACE, "date", F.col("_q")[0].alias("p50_db"), F.col("_q")[1].alias("p90_db"),
                    "n_peaks"))


def feed_lag_by_partition(decoded: DataFrame) -> DataFrame:
    """Per topic partition and UTC arrival hour: records, largest delivery lag in
    whole milliseconds (floor) and records more than a minute behind."""
    lag_us = F.unix_micros(F.col("kafka_ts")) - F.unix_micros(F.col("ts"))
    return (decoded.filter(F.col("ts").isNotNull())
            .withColumn("arrival_hour", utc_hour_start(F.col("kafka_ts")))
            .groupBy("kafka_partition", "arrival_hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.floor(F.max(lag_us) / F.lit(1000)).cast("bigint").alias("max_lag_ms"),
                 F.count(F.when(lag_us > F.lit(60_000_000), F.lit(1))).alias("over_minute")))


def energy_average(value: str = "peak_db"):
    """Equivalent continuous level of decibel values: ``10 * log10`` of the mean
    of ``10 ^ (dB / 10)`` -- the acoustic energy mean, next to the arithmetic
    mean the standing reports use."""
    return F.lit(10.0) * F.log10(F.avg(F.pow(F.lit(10.0), F.col(value) / F.lit(10.0))))


def place_hourly_energy_average(peaks: DataFrame) -> DataFrame:
    """Per place, UTC date and hour: energy mean and arithmetic mean of the
    peaks, and their count."""
    return (peaks.withColumn("date", utc_date(F.col("ts"))).withColumn("hour", utc_hour(F.col("ts")))
            .groupBy(*PLACE, "date", "hour")
            .agg(energy_average().alias("leq_db"), F.avg("peak_db").alias("avg_db"),
                 F.count(F.lit(1)).alias("n_peaks")))


def weekly_lden(peaks: DataFrame) -> DataFrame:
    """Per place and ISO week: energy means of day (7-18 h UTC), evening (19-22 h)
    and night, and the day-evening-night level, in which evenings weigh 5 dB and
    nights 10 dB more. It is null where one of the three was never measured."""
    hour, date = utc_hour(F.col("ts")), utc_date(F.col("ts"))
    energy = F.pow(F.lit(10.0), F.col("peak_db") / F.lit(10.0))
    parts = {"day_db": (hour.between(7, 18), 12, 0), "evening_db": (hour.between(19, 22), 4, 5),
             "night_db": ((hour >= 23) | (hour <= 6), 8, 10)}
    means = [F.avg(F.when(holds, energy)).alias(name) for name, (holds, _, _) in parts.items()]
    weighted = sum(F.col(name) * F.lit(hours * 10 ** (extra / 10)) for name, (_, hours, extra) in parts.items())
    return (peaks.withColumn("iso_year", iso_year(date)).withColumn("iso_week", iso_week(date))
            .groupBy(*PLACE, "iso_year", "iso_week").agg(*means, F.count(F.lit(1)).alias("n_peaks"))
            .select(*PLACE, "iso_year", "iso_week", *[(10 * F.log10(name)).alias(name) for name in parts],
                    (10 * F.log10(weighted / 24)).alias("lden_db"), "n_peaks"))


def daily_noise_map(readings: DataFrame) -> DataFrame:
    """Deduplicated readings per UTC date and square of 0.01 degree. Squares are
    cut by the decimal digits of a coordinate, not by its binary value."""
    def square(degrees: str):
        return F.floor(F.col(degrees).cast("decimal(30,15)") * 100).cast("int")
    return (dedupe_readings(readings.select(*READING_IDENTITY))
            .groupBy(utc_date(F.col("ts")).alias("date"), square("lat").alias("cell_lat"), square("lon").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("db").alias("avg_db"), F.max("db").alias("max_db")))


def exceedance_streaks(peaks: DataFrame) -> DataFrame:
    """Per place and ISO week: the longest run of consecutive UTC hours in which
    the place exceeded its threshold at least once, when that run began (the
    earliest of equally long runs), the exceeding hours and the number of runs.
    Runs are cut at week boundaries.

    Peaks are first reduced to distinct ``(place, exceeding hour)`` pairs, with
    map-side combining, so a hot place contributes at most 168 rows per week to
    the run numbering, whose window is partitioned by place and week. A run is
    a group of hours whose index minus its rank within the week is constant."""
    hour_index = F.floor(F.unix_seconds(F.col("ts")) / F.lit(3600)).cast("bigint")
    hours = (peaks.filter(F.col("exceeded"))
             .select(*PLACE, hour_index.alias("_h"))
             .distinct())
    start = F.timestamp_seconds(F.col("_h") * F.lit(3600))
    date = utc_date(start)
    weekly = hours.withColumn("iso_year", iso_year(date)).withColumn("iso_week", iso_week(date))
    week = PLACE + ["iso_year", "iso_week"]
    rank = F.row_number().over(Window.partitionBy(*week).orderBy("_h"))
    runs = (weekly.withColumn("_run", F.col("_h") - rank)
            .groupBy(*week, "_run")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("_h").alias("_first")))
    best = F.max(F.struct(F.col("_len"), (-F.col("_first")).alias("_neg_first")))
    return (runs.groupBy(*week)
            .agg(best.alias("_best"), F.sum("_len").alias("exceeded_hours"),
                 F.count(F.lit(1)).alias("streaks"))
            .select(*week, F.col("_best._len").alias("longest_streak_hours"),
                    F.timestamp_seconds(-F.col("_best._neg_first") * F.lit(3600)).alias("streak_start"),
                    "exceeded_hours", "streaks"))


def place_coverage(peaks: DataFrame, places: DataFrame) -> DataFrame:
    """Per place of the lookup table (``poi_id, poi_name, poi_lat, poi_lon``):
    the first and last peak instant, the UTC days with at least one peak and the
    number of peaks. Places never observed are kept, with no instants and zero
    counts, so gaps in sensor coverage show up. Peaks are reduced map-side to
    one row per place and day and then per place, so the join meets at most one
    row per place on either side; the fallback place, absent from the table,
    drops out."""
    ts = F.col("ts")
    daily = (peaks.withColumn("date", utc_date(ts)).groupBy("poi_id", "date")
             .agg(F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last")))
    per_place = daily.groupBy("poi_id").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).alias("days_observed"), F.sum("_n").alias("n_peaks"))
    return (places.select(*PLACE).join(per_place, "poi_id", "left")
            .select(*PLACE, "first_seen", "last_seen",
                    F.coalesce(F.col("days_observed"), F.lit(0)).cast("bigint").alias("days_observed"),
                    F.coalesce(F.col("n_peaks"), F.lit(0)).cast("bigint").alias("n_peaks")))
