"""Named queries over the reading and enriched topics and the lookup tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.operators import enrich as E
from soundfield.operators import reports as R
from soundfield.operators import trends as T
from soundfield.operators import wire as W
from soundfield.plans import inputs as I
from soundfield.schemas import PLACE, REPORT_KEY

#: Reference time of the last-hour reports and of the quiet-streak report.
RECENT_AS_OF = "2026-01-11T18:00:00+00:00"
QUIET_AS_OF = "2026-01-12T00:00:00+00:00"
#: First date of the forecast week.
FORECAST_FROM = dt.date(2026, 1, 5)


# ---- lookup tables -------------------------------------------------------

def load_noise_bands(spark: SparkSession, root: str) -> DataFrame:
    return I.noise_bands(spark, root)


def load_day_periods(spark: SparkSession, root: str) -> DataFrame:
    return I.day_periods(spark, root)


def load_pois(spark: SparkSession, root: str) -> DataFrame:
    return I.pois(spark, root)


def load_regions(spark: SparkSession, root: str) -> DataFrame:
    return I.regions(spark, root)


# ---- reading topic -------------------------------------------------------

def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    return I.readings(spark, root).drop("kafka_ts")


def stamp_event_time(spark: SparkSession, root: str) -> DataFrame:
    return W.stamp_event_time(I.table(spark, root, "reading_records"))


def geo_key(spark: SparkSession, root: str) -> DataFrame:
    return W.geo_key(I.readings(spark, root)).select("kafka_partition", "kafka_offset", "lat", "lon", "key")


def _labelled(spark: SparkSession, root: str, not_null: str) -> DataFrame:
    return I.readings(spark, root).filter(~F.col("malformed") & F.col(not_null).isNotNull())


def classify_noise(spark: SparkSession, root: str) -> DataFrame:
    df = _labelled(spark, root, "db")
    return E.classify_noise(df, I.noise_bands(spark, root)).select(
        "kafka_partition", "kafka_offset", "db", "noise_level")


def classify_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    df = _labelled(spark, root, "ts")
    return E.classify_time_of_day(df, I.day_periods(spark, root), wrap=True).select(
        "kafka_partition", "kafka_offset", "hour", "time_of_day")


def classify_time_of_day_strict(spark: SparkSession, root: str) -> DataFrame:
    df = _labelled(spark, root, "ts")
    return E.classify_time_of_day(df, I.day_periods(spark, root), wrap=False).select(
        "kafka_partition", "kafka_offset", "hour", "time_of_day")


def nearby_pois(spark: SparkSession, root: str) -> DataFrame:
    df = I.readings(spark, root).filter(~F.col("malformed") & F.col("lat").isNotNull() &
                                        F.col("lon").isNotNull())
    return E.nearby_pois(df, I.pois(spark, root)).select(
        "kafka_partition", "kafka_offset", "lat", "lon", "pois")


ENRICHED_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_key", "lat", "lon", "db", "exceeded",
                    "ts", "noise_level", "time_of_day", "pois"]


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every complete reading record with its bands and nearby places."""
    enriched = E.enrich(I.complete_readings(spark, root), I.pois(spark, root),
                        I.noise_bands(spark, root), I.day_periods(spark, root))
    return enriched.select(*ENRICHED_COLUMNS)


def encode_enriched(spark: SparkSession, root: str) -> DataFrame:
    return W.encode_enriched(enrich_readings(spark, root))


# ---- enriched topic ------------------------------------------------------

def decode_enriched(spark: SparkSession, root: str) -> DataFrame:
    return I.enriched(spark, root)


def flatten_pois(spark: SparkSession, root: str) -> DataFrame:
    return R.flatten_pois(I.enriched(spark, root)).select(
        "kafka_partition", "kafka_offset", "pos", "poi_id", "poi_name", "poi_lat", "poi_lon",
        "ts", "lat", "lon", "db", "exceeded", "noise_level", "time_of_day")


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_readings(I.enriched(spark, root).select("lat", "lon", "db", "ts"))


def peaks(spark: SparkSession, root: str) -> DataFrame:
    """The peak view over the enriched topic."""
    return R.peak_noise(I.enriched(spark, root))


def peak_noise(spark: SparkSession, root: str) -> DataFrame:
    return peaks(spark, root)


def hourly_average(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_average(peaks(spark, root))


def daily_average(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_average(peaks(spark, root))


def weekly_average(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_average(peaks(spark, root))


def place_hourly_average(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_average(peaks(spark, root), PLACE)


def place_daily_average(spark: SparkSession, root: str) -> DataFrame:
    return R.place_daily_average(peaks(spark, root))


def place_weekly_average(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_average(peaks(spark, root), PLACE)


def hourly_against_usual(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_against_usual(peaks(spark, root))


def place_weekly_lden(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_lden(peaks(spark, root))


def forecast_place_noise(spark: SparkSession, root: str) -> DataFrame:
    """Each place's noise hour by hour in the week from ``FORECAST_FROM``."""
    return T.forecast(peaks(spark, root), FORECAST_FROM)


def place_noise_shifts(spark: SparkSession, root: str) -> DataFrame:
    return T.lasting_shifts(peaks(spark, root))


def daily_noise_map(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_noise_map(I.enriched(spark, root))


def recent_peaks(spark: SparkSession, root: str) -> DataFrame:
    return R.recent(peaks(spark, root), RECENT_AS_OF)


def exceedances(spark: SparkSession, root: str) -> DataFrame:
    return R.exceedances(peaks(spark, root))


def recent_average(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_average(peaks(spark, root), RECENT_AS_OF, keys=REPORT_KEY)


def last_exceedance(spark: SparkSession, root: str) -> DataFrame:
    return R.last_exceedance(peaks(spark, root))


def loudest_places(spark: SparkSession, root: str) -> DataFrame:
    return R.loudest_places(peaks(spark, root), RECENT_AS_OF)


def longest_quiet_streak(spark: SparkSession, root: str) -> DataFrame:
    return R.longest_quiet_streak(peaks(spark, root), QUIET_AS_OF)


def daily_exceedance_count(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_exceedance_count(peaks(spark, root))


def band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.band_distribution(I.enriched(spark, root))


def approx_place_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_place_percentiles(peaks(spark, root))


def feed_lag_by_partition(spark: SparkSession, root: str) -> DataFrame:
    return R.feed_lag_by_partition(I.enriched(spark, root))


def place_hourly_energy_average(spark: SparkSession, root: str) -> DataFrame:
    return R.place_hourly_energy_average(peaks(spark, root))


def place_coverage(spark: SparkSession, root: str) -> DataFrame:
    """When and how often each known place was observed, never-observed places included."""
    return R.place_coverage(peaks(spark, root), I.pois(spark, root))


def place_exceedance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per place and ISO week, the longest run of consecutive exceeding hours."""
    return R.exceedance_streaks(peaks(spark, root))


def readings_to_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship question answered from the reading topic in one batch: the
    average peak noise at each place and band pair in each UTC hour."""
    readings = I.complete_readings(spark, root)
    deduped = R.dedupe_readings(readings)
    enriched = E.enrich(deduped, I.pois(spark, root), I.noise_bands(spark, root),
                        I.day_periods(spark, root))
    events = R.flatten_pois(enriched.select("lat", "lon", "db", "ts", "exceeded", "noise_level",
                                            "time_of_day", "pois"))
    return R.hourly_average(R.peaks_from_events(events))
