"""What a place's past says about its noise: a forecast by hour and lasting shifts.

Both work on sums per place and hour or date, which are combined before the
shuffle; a place then has at most 24 rows, or one a date, however busy it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundfield.functions.calendar import as_of_literal, utc_hour
from soundfield.operators.reports import place_daily_average
from soundfield.schemas import PLACE

#: Peaks that weigh as much as the assumption that an hour is like any other.
ALL_PLACES_PRIOR = 24
#: Peaks at which a place's own hour weighs as much as that hour at all places.
OWN_HOUR_PRIOR = 100
#: Dates that a level must last on either side of a shift.
LASTING_DATES = 7
#: Differences between sums of squares that are mere rounding, relative and absolute.
_ROUNDING = 1e-9


def forecast(peaks: DataFrame, first: dt.date, days: int = 7) -> DataFrame:
    """Expected mean peak of each place for every UTC date and hour of ``days``
    dates, from the peaks before ``first``.

    A forecast is the place's mean level, plus what that hour differs by at all
    places, plus what it differs by from there at this place. Differences known
    from few peaks are drawn towards none."""
    start = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    hourly = (peaks.filter(F.col("ts") < as_of_literal(start)).groupBy(*PLACE, utc_hour(F.col("ts")).alias("hour"))
              .agg(F.sum("peak_db").alias("total"), F.count(F.lit(1)).alias("n")))
    places = hourly.groupBy(*PLACE).agg(
        (F.sum("total") / F.sum("n")).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("total", "n")))).alias("hours"))
    above = F.col("own.total") - F.col("own.n") * F.col("level")
    # one row for each hour of the day
    usual = (places.select("level", F.explode("hours").alias("hour", "own")).groupBy("hour")
             .agg((F.sum(above) / (F.sum("own.n") + ALL_PLACES_PRIOR)).alias("usual")))
    last = first + dt.timedelta(days=days - 1)
    ahead = (places.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
             .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(F.broadcast(usual), "hour", "left")
             .withColumn("own", F.try_element_at("hours", "hour")).withColumn("usual", F.coalesce("usual", F.lit(0.0))))
    own = (above - F.col("own.n") * F.col("usual")) / (F.col("own.n") + OWN_HOUR_PRIOR)
    return ahead.select(*PLACE, "date", "hour", (F.col("level") + F.col("usual") + F.coalesce(own, F.lit(0.0))).alias("forecast_db"))


def lasting_shifts(peaks: DataFrame) -> DataFrame:
    """The date that best parts each place's daily means into a level before and
    one from then on, at least ``LASTING_DATES`` dates each.

    The best date leaves the smallest sum of squares around both means, which is
    where the squares between them are greatest; of equally good ones the first
    counts. ``explained`` is the share of all squares that the shift accounts for."""
    whole = Window.partitionBy(*PLACE)
    earlier = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    off, n, k = F.col("off"), F.col("n"), F.col("k")
    splits = (place_daily_average(peaks)
              .select(*PLACE, "date", "avg_db", F.avg("avg_db").over(whole).alias("mean"), F.count(F.lit(1)).over(whole).alias("n"))
              .withColumn("off", F.col("avg_db") - F.col("mean"))
              .withColumn("squares", F.sum(off * off).over(whole))
              .withColumn("k", F.count(F.lit(1)).over(earlier)).withColumn("off", F.sum("off").over(earlier))
              .filter((k >= LASTING_DATES) & (n - k >= LASTING_DATES))
              .withColumn("between", off * off * n / (k * (n - k))))
    best = splits.withColumn("most", F.max("between").over(whole)).filter(F.col("between") >= F.col("most") - _ROUNDING * (1 + F.col("most")))
    return (best.groupBy(*PLACE).agg(F.min(F.struct(
                F.col("date").alias("shift_date"), (F.col("mean") + off / k).alias("before_db"), (F.col("mean") - off / (n - k)).alias("after_db"),
                F.when(F.col("squares") > _ROUNDING, F.col("between") / F.col("squares")).alias("explained"))).alias("shift"))
            .select(*PLACE, "shift.*"))
