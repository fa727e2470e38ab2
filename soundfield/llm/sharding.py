"""Shards of a dataset by weighted rendezvous hashing.

Every key draws a number for each shard, and the shard with the best draw for
its weight takes the record. A key's shard thus depends on the key and the
shards alone, never on other records or on how the table is stored. One more
shard only takes records that it now wins, about its share of the weight; all
others stay where they are.

Rows without a key share one shard, as do repeated rows. An empty table gives no
rows. A shard of weight 0 stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.ordering import numbered
from soundfield.llm.storage import read_table

SHARDS = 40


def shard_of(key: str, weights: list[float]) -> Column:
    """The shard (from 0) that wins a key among shards of these weights."""
    if not any(weight > 0 for weight in weights):
        raise ValueError("at least one shard needs a weight above 0")

    def draw(shard: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(chance) / F.get(shares, shard)).alias("time"), shard.alias("shard"))

    shares = F.lit([float(weight) for weight in weights])
    running = F.lit([shard for shard, weight in enumerate(weights) if weight > 0])
    return F.array_min(F.transform(running, draw))["shard"].cast("int")


def with_shards(rows: DataFrame, key: str, weights: list[float], order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard by ``order``, counted from 0 without gaps."""
    placed = numbered(rows.withColumn("shard", shard_of(key, weights)), ["shard"], order)
    return placed.withColumnRenamed("position", "slot").drop("members")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder of Parquet files per shard, rows in the order of their slots; a large shard is written by many tasks."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 equal shards by their id, and the shard each would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return with_shards(docs, "doc_id", [1.0] * SHARDS, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
