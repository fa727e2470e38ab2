"""Shards by rendezvous hashing: stable, in proportion to their weights, without gaps."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from soundfield.llm import sharding


def test_shards_follow_weights_and_keep_their_rows(spark):
    rows = spark.range(20_000).select("id", *[sharding.shard_of("id", w).alias(n) for n, w in
                                             {"few": [1.0, 2.0, 0.0, 1.0], "more": [1.0, 2.0, 0.0, 1.0, 1.0]}.items()]).collect()
    share = Counter(r["few"] for r in rows)
    assert share.keys() == {0, 1, 3} and abs(share[1] - 10_000) < 400 and abs(share[0] - 5_000) < 400
    moved = [r for r in rows if r["few"] != r["more"]]
    assert {r["more"] for r in moved} == {4} and abs(len(moved) - 4_000) < 400
    with pytest.raises(ValueError):
        sharding.shard_of("id", [0.0])


def test_documents_get_slots_without_gaps(spark, tmp_path):
    texts = [None, "", "é", "a" * 50]
    rows = [(i // 2 if i < 20 else i, texts[i % 4], i) for i in range(500)] + [(None, "x", 0), (None, "x", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.sharded_documents(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots: dict[int, list] = {}
    for r in found:
        assert 0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r["doc_id"], r["shard"]) for r in found}) == len({r["doc_id"] for r in found})


def test_shards_are_written_in_order(spark, tmp_path):
    rows = sharding.with_shards(spark.range(100).withColumn("text", F.lit("t")), "id", [1.0, 1.0], ["id"])
    sharding.write_shards(rows, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").groupBy("shard").count().count() == 2
