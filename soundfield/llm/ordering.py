"""Places of rows within ordered groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundfield.llm.storage import store


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``position``, counted from 0 within each group by ``order`` (nulls first), and ``members``, the group's size.

    Rows are range-partitioned, so that many tasks share a large group, and even
    rows that are equal in all of ``order``: those count in the order in which
    they were read. Group columns must not be null. The result starts from a
    written table and stays the same when executors are lost.
    """
    keys = [*group, *order, "_tie"]
    placed = store(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
                   .sortWithinPartitions(*keys).drop("_tie").withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33).alias("_part")
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part, *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "_part", *group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("members"))
    return (placed.withColumn("_part", part).join(starts, ["_part", *group])
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("position"), "members"))
