"""Written tables between steps, and a fixed-size sieve for skipping rows early."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.session import shared_dir

SIEVE_BITS = 1 << 25


def store(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then start from files that outlive any executor.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sieve(keys: DataFrame, column: str) -> np.ndarray:
    """A bit table of 4 MB, whatever the number of keys, marking the low bits of each key.

    Rows it turns away are certainly not among the keys; an exact join must
    follow for those it lets pass. Keys should be hashes or dense ids.
    """
    slot = F.col(column).bitwiseAND(F.lit(SIEVE_BITS - 1))
    marked = (keys.where(F.col(column).isNotNull()).select(slot.alias("slot"))
              .groupBy(F.shiftright("slot", 6).alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS INT)))").alias("bits")).toArrow())
    table = np.zeros(SIEVE_BITS // 64, np.uint64)
    table[marked["word"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return table


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those the sieve was made from."""
    slot = keys.astype(np.uint64, copy=False) & np.uint64(SIEVE_BITS - 1)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
