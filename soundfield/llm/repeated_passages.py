"""Removal of every passage of 200 bytes or more that the corpus holds more than once.

Texts are taken as UTF-8 bytes. A byte goes when some 200-byte string covering
it also starts anywhere else, in the same document or another; strings never
cross documents, and all are judged on the input. Null texts count as empty,
repeated rows are repetitions like any other, texts under 200 bytes stay whole,
and an empty table gives an empty result.

Sorting all suffixes of a corpus would move each byte many times over. Instead:

1. Every 200-byte string is assigned to one anchor, the 32-byte piece of it with
   the smallest hash. Equal strings have equal anchors, so only strings whose
   anchor occurs twice can be repeated. Consecutive strings with the same anchor
   form a stretch, about one for each 85 bytes of text.
2. Stretches whose whole bytes recur are settled by counting their hashes.
3. Of the rest, one copy each is brought together by anchor. There the suffixes
   are sorted by the polynomial hash of their first 200 bytes, so that repeated
   strings become neighbours, and neighbours are verified with a second hash.
   An anchor with too many stretches for one task, such as a common line in ever
   new surroundings, has both hashes of each string counted by all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.hashing import BASES, BLOCK_BYTES, Block, Substrings, blocks
from soundfield.llm.storage import passes, read_table, sieve, store

PASSAGE, ANCHOR = 200, 32
#: Stretches of one anchor that are sorted together; of larger groups the strings are counted by their hashes.
GROUP_ROWS = 20_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    up = np.minimum.accumulate(rows, 1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(down[:count], up[width - 1: width - 1 + count])


def stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Document, start, anchor position, count of strings, anchor hash and hash of the bytes of each stretch."""
    count = len(block.data) - PASSAGE + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    text = Substrings(block.data)
    pieces = text.rolling(ANCHOR)
    low = np.uint64((1 << max(22, len(pieces).bit_length())) - 1)
    ranked = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64)
    anchor = (_least(ranked, PASSAGE - ANCHOR + 1) & low).astype(np.int64)
    doc = np.repeat(np.arange(block.docs), np.diff(block.starts))[:count]
    inside = np.arange(count) + PASSAGE <= block.starts[doc + 1]
    change = np.ones(count + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change[:-1] & inside)
    last = np.flatnonzero(change[1:] & inside)
    at = anchor[first]
    return doc[first], first - block.starts[doc[first]], at - first, last - first + 1, pieces[at], text.hash(first, last + PASSAGE)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            anchor, count = np.unique(stretches(block)[4], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(count)], names=["anchor", "n"])


def _place(start: np.ndarray, offset: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (start << 16) | (offset << 8) | count


def _repeated_stretches(anchors):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).fill_null(0).to_numpy(zero_copy_only=False) for i in (0, 1))
            for block in blocks(batch.column(2)):
                doc, start, offset, count, anchor, body = stretches(block)
                on = passes(anchors.value, anchor)
                place = _place(start, offset, count)[on]
                row = doc[on] + block.first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[row], keys[row], place, anchor[on].view(np.int64), body[on].view(np.int64))],
                    names=["doc_id", "text_key", "place", "anchor", "body"])
    return found


def _bodies(chosen):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                doc, start, offset, count, _, body = stretches(block)
                place = _place(start, offset, count)
                on = passes(chosen.value, body ^ ids[doc + block.first].view(np.uint64) ^ place.view(np.uint64))
                begin = (block.starts[doc] + start)[on]
                length = count[on] + PASSAGE - 1
                ends = np.concatenate([[0], np.cumsum(length)])
                take = np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])
                text = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(block.data[take])])
                yield pa.RecordBatch.from_arrays([pa.array(body[on].view(np.int64)), text], names=["body", "bytes"])
    return found


def _strings(chosen):
    """Both hashes of each string of the chosen stretches, with its stretch and its place there."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                doc, start, offset, count, _, body = stretches(block)
                on = passes(chosen.value, body ^ ids[doc + block.first].view(np.uint64) ^ _place(start, offset, count).view(np.uint64))
                if not on.any():
                    continue
                begin, count, body = (block.starts[doc] + start)[on], count[on], body[on]
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(begin, count) + inner
                prefix, proof = (Substrings(block.data, base).hash(at, at + PASSAGE).view(np.int64) for base in BASES)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (prefix, proof, np.repeat(body.view(np.int64), count), inner)],
                                                 names=["prefix", "proof", "body", "inner"])
    return found


def _sorted_suffixes(rows: pa.Table) -> pa.RecordBatch:
    """For each stretch, the first and last of its strings that recur in another stretch (or in a copy of it)."""
    column = {name: rows[name].to_numpy() for name in ("body", "place", "copies")}
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    count = column["place"] & 255
    length = count + PASSAGE - 1
    begin = np.cumsum(length) - length
    owner = np.repeat(np.arange(len(count)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = begin[owner] + inner
    prefix = Substrings(data).hash(start, start + PASSAGE)
    order = np.argsort(prefix, kind="stable")
    proof = Substrings(data, BASES[1]).hash(start, start + PASSAGE)[order]
    prefix = prefix[order]
    equal = (prefix[1:] == prefix[:-1]) & (proof[1:] == proof[:-1])
    again = column["copies"][owner] > 1
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    owner, inner = owner[again], inner[again]
    some, at = np.unique(owner, return_index=True)
    last = np.append(at[1:], len(owner)) - 1
    return pa.RecordBatch.from_arrays([pa.array(column["body"][some]), pa.array(inner[at]), pa.array(inner[last] if len(some) else inner)],
                                      names=["body", "low", "high"])


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort whole groups (rows come ordered by group), about a block of text at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            group = batch["group"].to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if len(held) or group[0] != group[-1] else 0
            if held and held[-1]["group"][-1].as_py() != group[0] and sum(x.nbytes for x in held) > BLOCK_BYTES:
                yield _sorted_suffixes(pa.Table.from_batches(held))
                held = []
            if cut and sum(x.nbytes for x in held) + batch.nbytes > BLOCK_BYTES:
                yield _sorted_suffixes(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
                continue
            held.append(batch)
            break
    if held:
        yield _sorted_suffixes(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, figures = [], []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
            parts, end, runs = [], 0, 0
            for span in sorted(spans or ()):
                start, stop = span >> 32, span & 0xFFFFFFFF
                if start > end or not runs:
                    parts.append(text[end:start])
                    runs += 1
                end = max(end, stop)
            rest = b"".join([*parts, text[end:]])
            kept.append(rest)
            figures.append((len(text), len(text) - len(rest), runs))
        n_bytes, removed, runs = (pa.array(x, pa.int64()) for x in zip(*figures)) if figures else (pa.array([], pa.int64()),) * 3
        yield pa.RecordBatch.from_arrays([batch["doc"], n_bytes, removed, runs, pa.array(kept, pa.binary())],
                                         names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``texts(doc_id, text_key, text)`` -> ``text_key, spans``: byte ranges that recur, as start * 2**32 + end.

    Ranges may overlap. Equal texts share a key and have equal ranges.
    """
    context = texts.sparkSession.sparkContext
    anchors = texts.select("text").mapInArrow(_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    found = store(texts.mapInArrow(_repeated_stretches(context.broadcast(sieve(anchors, "anchor"))),
                                   "doc_id long, text_key long, place long, anchor long, body long"), "stretches")

    bodies = found.groupBy("body").agg(F.count("*").alias("copies"), F.min("anchor").alias("anchor"),
                                       F.min(F.struct("doc_id", "place")).alias("at"))
    bodies = store(bodies.select("body", "copies", "anchor", "at.*"), "bodies")
    groups = bodies.groupBy("anchor").agg(F.count("*").alias("members"))
    crowded = F.col("members") > GROUP_ROWS
    settled = (bodies.join(groups.where((F.col("members") == 1) | crowded), "anchor").where("copies > 1")
               .select("body", F.lit(0).cast("long").alias("low"), (F.col("place").bitwiseAND(255) - 1).alias("high")))

    several = store(bodies.join(groups.where("members > 1"), "anchor"), "open")
    open_, crowds = several.where(~crowded), several.where(crowded)
    spot = F.col("body").bitwiseXOR(F.col("doc_id")).bitwiseXOR(F.col("place")).alias("spot")
    chosen = context.broadcast(sieve(open_.select(spot), "spot"))
    together = (texts.select("doc_id", "text").mapInArrow(_bodies(chosen), "body long, bytes binary").join(open_, "body")
                .select("body", "place", "copies", "bytes", F.xxhash64("anchor").alias("group")))
    ranges = together.repartition("group").sortWithinPartitions("group").mapInArrow(_sort_groups, "body long, low long, high long")
    if not crowds.isEmpty():
        # Strings let pass by chance do no harm: they recur only if they are equal to others.
        strings = store(texts.select("doc_id", "text").mapInArrow(_strings(context.broadcast(sieve(crowds.select(spot), "spot"))),
                                                                  "prefix long, proof long, body long, inner long"), "strings")
        again = strings.groupBy("prefix", "proof").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        ranges = ranges.union(strings.join(again, ["prefix", "proof"]).select("body", F.col("inner").alias("low"), F.col("inner").alias("high")))
    unsettled = ranges.groupBy("body").agg(F.min("low").alias("low"), F.max("high").alias("high"))

    start = F.shiftright("place", 16)
    span = F.shiftleft(start + F.col("low"), 32) + start + F.col("high") + PASSAGE
    return (found.select("text_key", "place", "body").join(settled.union(unsettled), "body")
            .groupBy("text_key").agg(F.collect_set(span).alias("spans")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> ``doc`` (a struct of the other columns), ``n_bytes, n_removed, n_spans, kept``."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    spans = repeated_spans(keyed.select("doc.doc_id", "text_key", "text"))
    schema = f"doc {keyed.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return keyed.join(spans, "text_key", "left").select("doc", "text", "spans").mapInArrow(_cut, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without repeated passages, as figures and a digest."""
    cut = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
