"""Operational summaries of the ingestion jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundfield.functions.calendar import iso_week, iso_year, utc_date
from soundfield.functions.geo import grid_cell

REASONS = ["missing", "negative", "malformed"]
#: Values of a sensor's message counter, and how many of them are looked up together.
COUNTER_VALUES, _COUNTER_SLICE = 65_536, 64


def sensor_daily_quality(judged: DataFrame) -> DataFrame:
    """Per sensor and UTC date of arrival: messages, outcome counts (valid plus
    the three rejection reasons add up to messages) and valid level statistics."""
    valid = F.col("reject_reason").isNull()
    aggs = [F.count(F.lit(1)).alias("messages"), F.count(F.when(valid, F.lit(1))).alias("valid")]
    aggs += [F.count(F.when(F.col("reject_reason") == r, F.lit(1))).alias(r) for r in REASONS]
    aggs += [F.avg(F.when(valid, F.col("db"))).alias("avg_db"),
             F.max(F.when(valid, F.col("db"))).alias("max_db")]
    return judged.withColumn("date", utc_date(F.col("ts"))).groupBy("sensor_id", "date").agg(*aggs)


def approx_active_sensors(judged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: an estimate of distinct sensors with valid messages from a
    HyperLogLog++ sketch (relative standard deviation ``rsd``), and the exact
    count of those messages. The sketch is merged map-side, so no task ever
    holds a day's sensor set."""
    valid = judged.filter(F.col("reject_reason").isNull() & F.col("sensor_id").isNotNull())
    return (valid.withColumn("date", utc_date(F.col("ts"))).groupBy("date")
            .agg(F.approx_count_distinct("sensor_id", rsd).cast("bigint").alias("active_sensors"),
                 F.count(F.lit(1)).alias("valid_messages")))


def quarantine_counts(source: str, judged: DataFrame, reason_col: str = "reject_reason") -> DataFrame:
    """Rejected rows per reason of one ingestion source."""
    return (judged.filter(F.col(reason_col).isNotNull())
            .groupBy(F.col(reason_col).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "reason", "rows"))


def reading_reject_reason(decoded: DataFrame) -> DataFrame:
    """Why the enrichment job sets a decoded reading record aside: ``malformed``
    when unreadable, ``incomplete`` when position, level or time is missing."""
    incomplete = (F.col("lat").isNull() | F.col("lon").isNull() | F.col("db").isNull() |
                  F.col("ts").isNull())
    return decoded.withColumn("reject_reason", F.when(F.col("malformed"), F.lit("malformed"))
                              .when(incomplete, F.lit("incomplete")))


def sensor_longest_gap(valid: DataFrame) -> DataFrame:
    """Per sensor and UTC date of the later message: the longest silence
    between two consecutive valid messages (in arrival order ``ts, seq,
    msg_id``) in seconds, and how many gaps ended that day. Consecutive pairs
    come from the chunked frames of :mod:`soundfield.operators.frames`, so a
    sensor with a large share of the traffic is still split over many tasks."""
    from soundfield.operators.frames import HALO, chunked, frame_window, number_rows
    numbered = number_rows(valid.select("msg_id", "sensor_id", "seq", "ts"), ["sensor_id"],
                           ["ts", "seq", "msg_id"])
    framed = chunked(numbered, behind=1)
    before = F.first("ts").over(frame_window(["sensor_id"], -1, 0))
    size = F.count(F.lit(1)).over(frame_window(["sensor_id"], -1, 0))
    gaps = (framed.withColumn("_prev", before).withColumn("_n", size)
            .filter(~F.col(HALO) & (F.col("_n") == 2))
            .select("sensor_id", utc_date(F.col("ts")).alias("date"),
                    ((F.unix_micros("ts") - F.unix_micros("_prev")) / F.lit(1_000_000)).alias("gap_s")))
    return gaps.groupBy("sensor_id", "date").agg(F.max("gap_s").alias("longest_gap_s"),
                                                 F.count(F.lit(1)).alias("gaps"))


def sensor_neighbour_level(valid: DataFrame, half_width: float = 0.01) -> DataFrame:
    """Each sensor's weekly mean level and place beside the mean of the sensors
    around it, whose mean latitude and longitude differ by less than ``half_width``.

    Messages are reduced to one row per sensor and week before sensors meet, on
    equal weeks and grid cells. A sensor always meets itself, which keeps those
    without neighbours."""
    date = utc_date(F.col("ts"))
    weekly = (valid.dropna(subset=["sensor_id", "lat", "lon"])
              .groupBy("sensor_id", iso_year(date).alias("iso_year"), iso_week(date).alias("iso_week"))
              .agg(F.count(F.lit(1)).alias("messages"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.avg("db").alias("avg_db")))
    width = 2 * half_width  # wide enough that rounding never parts neighbours by more than one cell
    cells = [grid_cell(F.col(c), width) for c in ("lat", "lon")]
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    others = (weekly.select("iso_year", "iso_week", F.struct("sensor_id", "lat", "lon", "avg_db").alias("other"), cells[0].alias("_y"), cells[1].alias("_x"))
              .withColumn("_dy", F.explode(around)).withColumn("_dx", F.explode(around))
              .select("iso_year", "iso_week", "other", (F.col("_y") + F.col("_dy")).alias("_y"), (F.col("_x") + F.col("_dx")).alias("_x")))
    near = [F.abs(F.col(c) - F.col("other")[c]) < half_width for c in ("lat", "lon")]
    own = F.col("sensor_id") == F.col("other.sensor_id")
    sensor = ["sensor_id", "iso_year", "iso_week", "messages", "lat", "lon", "avg_db"]
    return (weekly.withColumn("_y", cells[0]).withColumn("_x", cells[1]).join(others, ["iso_year", "iso_week", "_y", "_x"])
            .filter(own | (near[0] & near[1])).groupBy(*sensor)
            .agg(F.count(F.when(~own, F.lit(1))).alias("neighbours"), F.avg(F.when(~own, F.col("other.avg_db"))).alias("neighbours_db")))


def message_loss(decoded: DataFrame, within: dt.timedelta = dt.timedelta(minutes=15), furthest: int = 60) -> DataFrame:
    """Per sensor and UTC date: messages received without repeats, and messages
    that its counter shows to be lost.

    After each message the next counter value that arrived around the same time is
    looked for, ``furthest`` values ahead at most; those skipped were lost. Mostly
    it is the next message's. Only the others are joined with the sensor's
    messages, by slices of time and of counter values, so that a busy sensor's
    messages are spread as well."""
    span = within // dt.timedelta(microseconds=1)
    read = decoded.filter(F.col("sensor_id").isNotNull() & F.col("seq").between(0, COUNTER_VALUES - 1)).select(
        "sensor_id", "msg_id", "seq", F.unix_micros("ts").alias("at"), utc_date(F.col("ts")).alias("date"))
    alike = Window.partitionBy("sensor_id", "seq").orderBy("at", "msg_id")
    # one date's messages at a time: a missed neighbour across midnight is found by the join
    daily = Window.partitionBy("sensor_id", "date").orderBy("at", "msg_id")
    followed = (F.lead("seq").over(daily) == (F.col("seq") + 1) % COUNTER_VALUES) & (F.lead("at").over(daily) - F.col("at") <= span)
    received = (read.withColumn("again", F.coalesce(F.col("at") - F.lag("at").over(alike) <= span, F.lit(False)))
                .withColumn("followed", F.coalesce(followed, F.lit(False))).filter(~F.col("again")))

    time_slice, counter_slice = F.floor(F.col("at") / span), F.floor(F.col("seq") / _COUNTER_SLICE)
    ahead = F.sequence(F.lit(0), F.lit(-(-furthest // _COUNTER_SLICE)))
    asked = (received.filter(~F.col("followed"))
             .select("sensor_id", "date", "msg_id", "seq", "at", F.explode(F.sequence(time_slice - 1, time_slice + 1)).alias("time_slice"))
             .withColumn("counter_slice", F.explode(F.transform(ahead, lambda i: (counter_slice + i) % (COUNTER_VALUES // _COUNTER_SLICE)))))
    others = read.select("sensor_id", time_slice.alias("time_slice"), counter_slice.alias("counter_slice"),
                         F.col("seq").alias("other_seq"), F.col("at").alias("other_at"))
    step = F.pmod(F.col("other_seq") - F.col("seq"), F.lit(COUNTER_VALUES))
    lost = (asked.join(others, ["sensor_id", "time_slice", "counter_slice"])
            .filter(step.between(1, furthest) & (F.abs(F.col("other_at") - F.col("at")) <= span))
            .groupBy("sensor_id", "date", "msg_id").agg((F.min(step) - 1).alias("lost")))
    return (received.select("sensor_id", "date", F.lit(1).alias("received"), F.lit(0).alias("lost"))
            .unionByName(lost.select("sensor_id", "date", F.lit(0).alias("received"), "lost"))
            .groupBy("sensor_id", "date").agg(F.sum("received").alias("received"), F.sum("lost").alias("lost")))
