"""Groups of near-identical documents by SuperMinHash, banding, verification and union-find.

A document is the set of its distinct five-word shingles (A-Z lower-cased; a
document of fewer words is one shingle, one without words has none and is
linked with nothing). Two documents are linked when their sets' Jaccard
similarity is at least 0.75, and groups are the connected components of links.

Null texts count as empty. Repeated rows are copies of each other; other columns
are ignored and may have any name. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.components import components
from soundfield.llm.hashing import blocks, mix, shingles
from soundfield.llm.storage import passes, read_table, sieve, store

REGISTERS, BAND_ROWS = 128, 4
SIMILAR_PERCENT = 75
#: Comparisons of crowded buckets with hubs, which join most of a large group, before all that is left is compared.
HUB_TURNS = 2
#: Shingles of a block, the unit in which crowded buckets are compared in full.
BLOCK_ITEMS = 1 << 18


def super_minhash(value: np.ndarray, owner: np.ndarray, docs: int) -> np.ndarray:
    """One signature row per document; equal registers estimate the Jaccard similarity.

    Every element visits the registers in an order of its own and brings rank j
    plus a random fraction to the j-th. Ranks of one element differ in all
    registers, which lowers the variance, and once all of a document's registers
    hold less than j, later ranks cannot change them.
    """
    lowest = np.full(docs * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for rank in range(REGISTERS):
        order = (value >> np.uint64(20)) + ((value >> np.uint64(40)) | np.uint64(1)) * np.uint64(rank)
        register = owner * REGISTERS + (order % np.uint64(REGISTERS)).astype(np.int64)
        fraction = mix(value + np.uint64(rank * 0x51ED27)) >> np.uint64(8)
        np.minimum.at(lowest, register, np.uint64(rank << 56) | fraction)
        settled = lowest.reshape(docs, REGISTERS).max(1) < np.uint64((rank + 1) << 56)
        open_ = ~settled[owner]
        if not open_.any():
            break
        value, owner = value[open_], owner[open_]
    return lowest.reshape(docs, REGISTERS)


def _set_keys(value: np.ndarray, owner: np.ndarray, docs: int) -> np.ndarray:
    """A key of each document's whole shingle set, whatever the order of its words."""
    key = np.zeros(docs, np.uint64)
    np.add.at(key, owner, mix(value ^ np.uint64(0x5BF03635)))
    return mix(key).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for block in blocks(batch.column(1)):
            value, owner = shingles(block)
            signature = super_minhash(value, owner, block.docs)
            bands = np.zeros((block.docs, REGISTERS // BAND_ROWS), np.uint64)
            bands += np.arange(bands.shape[1], dtype=np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands ^ signature[:, row::BAND_ROWS])
            size = np.bincount(owner, minlength=block.docs)
            flat = pa.array(bands[size > 0].ravel().view(np.int64))
            ends = np.concatenate([[0], np.cumsum((size > 0) * bands.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.first, block.docs), batch.column(2).slice(block.first, block.docs), pa.array(size), pa.array(_set_keys(value, owner, block.docs)),
                 pa.ListArray.from_arrays(pa.array(ends), flat)], names=["doc_id", "text_key", "n_shingles", "node", "bands"])


def _sets_of(wanted):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(passes(wanted.value, ids)))
            for block in blocks(batch.column(1)):
                value, owner = shingles(block)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=block.docs))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_keys(value, owner, block.docs)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))], names=["node", "items"])
    return sets


def _links(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs (node, hub) whose full sets are similar enough."""
    both = F.size(F.array_intersect("items", "hub_items"))
    return (candidates.join(sets, "node")
            .join(sets.select(F.col("node").alias("hub"), F.col("items").alias("hub_items")), "hub")
            .where(100 * both >= SIMILAR_PERCENT * (F.size("items") + F.size("hub_items") - both))
            .select("node", F.col("hub").alias("root")))


def _candidates(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs (node, hub) to compare next, from ``placed(node, size, bucket, weight, root)``.

    Each bucket's largest group and one other group name a hub, the member of
    most weight among a random quarter. The rest of the bucket is compared with
    both; the largest group itself waits, so a few strangers cost it nothing.
    """
    drawn = F.xxhash64("node", "bucket", F.lit(turn)).bitwiseAND(3) == 0
    piles = placed.groupBy("bucket", "root").agg(
        F.count("*").alias("members"), F.max(F.struct(drawn.alias("drawn"), "weight", "node", "root", "size")).alias("hub"))
    other = F.struct(F.xxhash64("root", "bucket", F.lit(turn)).alias("order"), "hub")
    hubs = (piles.groupBy("bucket")
            .agg(F.count("*").alias("groups"), F.max(F.struct("members", "hub")).alias("top"), F.max(other).alias("other"))
            .where("groups > 1")
            .select("bucket", F.col("top.hub.root").alias("largest"), F.explode(F.array_distinct(F.array("top.hub", "other.hub"))).alias("hub")))
    return (placed.join(hubs, "bucket").where("root != largest AND root != hub.root")
            .where(100 * F.least("size", "hub.size") >= SIMILAR_PERCENT * F.greatest("size", "hub.size"))
            .select(F.least("node", "hub.node").alias("node"), F.greatest("node", "hub.node").alias("hub")).distinct())


def _piles(placed: DataFrame) -> DataFrame:
    """Deal ``placed(node, size, bucket, root)`` so that members of different groups in a bucket meet in some pile.

    A bucket is one pile of ``node, root, pile, side`` if it is small. Else its
    largest group and the rest are dealt into blocks, and each two blocks make a
    pile, but for those that hold the largest group only. Buckets of two have
    been compared, and of buckets with the same members one is enough.
    """
    groups = placed.groupBy("bucket", "root").agg(F.sum("size").alias("items"), F.count("*").alias("members"),
                                                  *[F.bit_xor(F.xxhash64("node", F.lit(name))).alias(name) for name in ("key", "mark")])
    crowds = (groups.groupBy("bucket").agg(F.count("*").alias("groups"), F.sum("members").alias("members"), F.sum("items").alias("items"),
                                           F.max(F.struct("items", "root")).alias("top"), F.bit_xor("key").alias("key"), F.bit_xor("mark").alias("mark"))
              .where("groups > 1 AND members > 2").groupBy("key", "mark", "members")
              .agg(F.min(F.struct("bucket", "items", "top")).alias("one")).select("one.*"))
    small = F.col("items") <= BLOCK_ITEMS
    crowds = crowds.select("bucket", F.when(~small, F.col("top.root")).alias("largest"),
                           F.when(small, 1).otherwise(F.ceil((F.col("items") - F.col("top.items")) / BLOCK_ITEMS)).cast("long").alias("rest"),
                           F.when(small, 0).otherwise(F.ceil(F.col("top.items") / BLOCK_ITEMS)).cast("long").alias("more"))
    drawn, top = F.xxhash64("node", F.lit("block")), F.col("root").eqNullSafe(F.col("largest"))
    block = F.when(top, F.col("rest") + F.pmod(drawn, F.greatest("more", F.lit(1)))).otherwise(F.pmod(drawn, "rest"))
    return (placed.join(crowds, "bucket").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(top, F.col("rest")).otherwise(F.col("rest") + F.col("more")) - 1)))
            .select("node", "root", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("pile"), (F.col("block") > F.col("other")).alias("side")))


def _compare_pile(node: np.ndarray, root: np.ndarray, side: np.ndarray, items: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the groups of a pile, ``items`` being the members' sets one after another.

    With two sides, only members of different sides are compared.
    """
    begin = np.cumsum(size) - size
    _, group, many = np.unique(root, return_inverse=True, return_counts=True)
    crossed, seen, code, links = side.any(), None, None, []
    waiting = np.ones(len(node), bool)
    for at in np.lexsort((group, many[group], side)):
        waiting[at] = False
        if crossed and side[at]:
            break
        near = waiting & (group != group[at]) & (100 * np.minimum(size, size[at]) >= SIMILAR_PERCENT * np.maximum(size, size[at]))
        others = np.flatnonzero(near & side if crossed else near)
        if not len(others):
            continue
        if seen is None:
            values, code = np.unique(items, return_inverse=True)
            seen = np.zeros(len(values), bool)
        own = code[begin[at]: begin[at] + size[at]]
        seen[own] = True
        if 2 * len(others) > len(node):
            both = np.add.reduceat(seen[code], begin, dtype=np.int64)[others]
        else:
            length = size[others]
            ends = np.cumsum(length)
            take = np.repeat(begin[others] - ends + length, length) + np.arange(ends[-1])
            both = np.add.reduceat(seen[code[take]], ends - length, dtype=np.int64)
        seen[own] = False
        for other in others[100 * both >= SIMILAR_PERCENT * (size[at] + size[others] - both)]:
            if group[other] != group[at]:
                links.append((int(node[at]), int(node[other])))
                group[group == group[other]] = group[at]
    return links


def _compare_piles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole piles; rows come ordered by pile."""
    def links(parts: list[pa.RecordBatch]) -> list[tuple[int, int]]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        node, root, side = (rows[name].to_numpy() for name in ("node", "root", "side"))
        items = rows["items"].combine_chunks()
        return _compare_pile(node, root, side, items.flatten().to_numpy(), items.value_lengths().to_numpy().astype(np.int64))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        pile = batch["pile"].to_numpy()
        cuts = [0, *(np.flatnonzero(pile[1:] != pile[:-1]) + 1).tolist(), len(pile)]
        found = []
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and held[-1]["pile"][-1].as_py() != pile[start]:
                found += links(held)
                held = []
            held.append(batch.slice(start, end - start))
        yield _pairs(found)
    if held:
        yield _pairs(links(held))


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["node", "root"])


def _remaining_links(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between groups that are still apart: every two members of a bucket are compared, and only links leave a task."""
    return (_piles(placed).join(sets, "node").select("pile", "node", "root", "side", "items")
            .repartition("pile").sortWithinPartitions("pile").mapInArrow(_compare_piles, "node long, root long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per document: ``doc_id, text_key, root, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id of the document's group, and ``kept``
    marks the document that carries it. Where different texts share a doc_id,
    ``text_key``, the text's xxhash64, tells them apart and ``root`` their groups.

    Copies share a node, so a group of any size costs one. Within a bucket of
    equal bands, members are first compared with two hubs rather than with each
    other, for a few turns. A hub is a member that many others share bands with:
    in a group of edited copies, that is one near the original, to which a copy
    is likelier linked than to another copy. Members that are in different groups
    after that are all compared with each other.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    signed = store(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(_signatures, "doc_id long, text_key long, n_shingles long, node long, bands array<long>"), "signed")
    banded = signed.where("n_shingles > 0").select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    members = store(banded.join(shared.select("bucket"), "bucket").distinct(), "members")

    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    wanted = spark.sparkContext.broadcast(sieve(nodes.join(members.select("node").distinct(), "node"), "first_id"))
    sets = store(texts.mapInArrow(_sets_of(wanted), "node long, items array<long>")
                 .join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "sets")

    crowds = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    weights = members.join(crowds, "bucket").groupBy("node").agg(F.sum("crowd").alias("weight"))
    members = store(members.join(weights, "node"), "members")

    placed, links = members.withColumn("root", F.col("node")), None
    for turn in range(HUB_TURNS + 1):
        found = store(_links(_candidates(placed, turn), sets) if turn < HUB_TURNS else _remaining_links(placed, sets), "links")
        if turn == 0 or not found.isEmpty():
            links = found if links is None else groups.select("node", "root").union(found)
            groups = components(links)
            placed = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))

    named = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "root").select("node", "root", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(named, "node")
            .select("doc_id", "text_key", "root", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, root, "documents")).drop("text_key", "root")
