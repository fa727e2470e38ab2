"""Count-based frames ("this row and the next nine") that never put a whole
group into one task.

A plain ``Window.partitionBy(sensor).orderBy(ts)`` sends all of a sensor's rows
to one task, and one sensor may carry a large share of all messages. Instead:

1. :func:`number_rows` gives every row its 0-based position within its group,
   like ``row_number``, using a range-partitioned sort (a hot group is split over
   many tasks), a tiny per-partition count table and a prefix sum over it.
2. :func:`chunked` cuts each group into chunks of ``chunk_rows`` consecutive rows
   and copies the few rows a frame needs from the neighbouring chunk ("halo").

A window partitioned by ``(group, chunk)`` and ordered by position then sees at
most ``chunk_rows`` plus the halo, whatever the skew, and gives exactly the
frames of an unsplit window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundfield.session import shared_dir

#: Rows per chunk: large enough that halo copies are negligible, small enough
#: that one window task stays well inside executor memory.
DEFAULT_CHUNK_ROWS = 1 << 20

RN = "_rn"
CHUNK = "_chunk"
HALO = "_halo"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str],
                partitions: int | None = None) -> DataFrame:
    """Add ``_rn``: the row's 0-based position within its group in ``order_cols``
    order (nulls first). The order must be total within a group."""
    sort_cols = list(group_cols) + list(order_cols)
    ordered = (df.repartitionByRange(_partitions(df, partitions), *sort_cols)
               .sortWithinPartitions(*sort_cols))
    tagged = (ordered
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # The counts and the rows must see the very same partitioning, and range
    # bounds come from sampling, so the tagged rows are materialised once in the
    # shared checkpoint folder (this also survives the loss of an executor).
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    per_part = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_pid").alias("_o_pid"), *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), "_first")
    if not group_cols:  # one row per partition, whatever the size of the table
        offsets = F.broadcast(offsets)
    cond = tagged["_pid"] == offsets["_o_pid"]
    for c in group_cols:
        cond = cond & tagged[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = tagged.join(offsets, cond, "inner")
    return (joined.withColumn(RN, F.col("_offset") + F.col("_pos") - F.col("_first"))
            .drop("_pid", "_pos", "_o_pid", "_offset", "_first", *[f"_o_{c}" for c in group_cols]))


def chunked(numbered: DataFrame, ahead: int = 0, behind: int = 0,
            chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; copy the first ``ahead`` rows of each chunk
    to the chunk before it and the last ``behind`` rows to the chunk after it,
    flagged as halo rows (they must not be emitted)."""
    if chunk_rows <= max(ahead, behind):
        raise ValueError("chunk_rows must exceed the frame size")
    own = numbered.withColumn(CHUNK, F.floor(F.col(RN) / F.lit(chunk_rows))).withColumn(HALO, F.lit(False))
    offset = F.col(RN) - F.col(CHUNK) * F.lit(chunk_rows)
    out = own
    if ahead:
        out = out.unionByName(own.filter((offset < ahead) & (F.col(CHUNK) > 0))
                              .withColumn(CHUNK, F.col(CHUNK) - 1).withColumn(HALO, F.lit(True)))
    if behind:
        out = out.unionByName(own.filter(offset >= chunk_rows - behind)
                              .withColumn(CHUNK, F.col(CHUNK) + 1).withColumn(HALO, F.lit(True)))
    return out


def frame_window(group_cols: list[str], start: int, end: int):
    """Row frame ``[start, end]`` around each row, inside its group and chunk."""
    return Window.partitionBy(*group_cols, CHUNK).orderBy(RN).rowsBetween(start, end)


def frame_mean(col: str | Column, window) -> Column:
    return F.avg(col).over(window)


def frame_size(window) -> Column:
    return F.count(F.lit(1)).over(window)


_LEAST = np.iinfo(np.int64).min


def _running_max(value: str, out: str):
    """Append the largest ``value`` of all rows before each row of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = _LEAST
        for batch in batches:
            values = batch[value]
            known = values.cast(pa.int64()).fill_null(_LEAST).to_numpy(zero_copy_only=False)
            largest = np.maximum.accumulate(np.concatenate([[most], known]))
            most, before = largest[-1], largest[:-1]
            yield batch.append_column(out, pa.array(before, mask=before == _LEAST).cast(values.type))
    return run


def max_before(df: DataFrame, order_cols: list[str], value: str, out: str,
               partitions: int | None = None, seed: Column | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` (a whole number or an instant) over all
    rows strictly before each row in the global ``order_cols`` order (and
    ``seed``, when given). Rows are sorted into ranges, one a task, which keeps a
    running maximum; the maxima of the ranges before it (one row per range) are
    joined to it. Every column of ``df`` is shuffled once and checkpointed, so
    give only those needed."""
    ordered = (df.repartitionByRange(_partitions(df, partitions), *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id()))
    # the maxima and the rows must see the very same ranges, whose bounds come from sampling
    shared_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (ordered.groupBy(F.col("_pid").alias("_p")).agg(F.max(value).alias("_max"))
              .select("_p", F.max("_max").over(earlier).alias("_pmax")))
    schema = T.StructType([*ordered.schema.fields, T.StructField(out, df.schema[value].dataType)])
    within = ordered.mapInArrow(_running_max(value, out), schema)
    joined = within.join(F.broadcast(prefix), F.col("_pid") == F.col("_p"), "left")
    parts = [F.col(out), F.col("_pmax")] + ([seed] if seed is not None else [])
    return joined.withColumn(out, F.greatest(*parts)).drop("_pid", "_p", "_pmax")
