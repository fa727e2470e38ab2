"""Document fingerprints by one-permutation MinHash, comparable without the texts.

Each distinct five-word shingle is hashed once and falls into one of 256 bins,
which keep their smallest hash. Empty bins borrow from full ones in an order
fixed by their number and attempt (optimal densification), and the low byte of
each bin is stored, 512 hexadecimal digits in all. Equal bytes by chance are
subtracted again when two fingerprints are compared.

Texts without words have an empty fingerprint: likeness 1 to each other and 0
to anything else. Null texts count as empty; equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.hashing import blocks, mix, shingles
from soundfield.llm.storage import read_table

BINS = 256
#: Ranges of document ids that are put in order on their own.
RANGES = 512

_NONE = np.iinfo(np.uint64).max


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` bytes per text, and in a last column whether it has any words."""
    out = [np.zeros((0, BINS + 1), np.uint8)]
    for block in blocks(texts):
        value, owner = shingles(block)
        value = mix(value)
        least = np.full(block.docs * BINS, _NONE, np.uint64)
        np.minimum.at(least, owner * BINS + (value & np.uint64(BINS - 1)).astype(np.int64), value >> np.uint64(8))
        least = least.reshape(-1, BINS)
        full = least != _NONE
        worded = full.any(1)
        doc, slot = np.nonzero(~full & worded[:, None])
        attempt = 0
        while len(doc):
            attempt += 1
            donor = (mix(slot.astype(np.uint64) + np.uint64(attempt * BINS)) >> np.uint64(32)).astype(np.int64) % BINS
            given = full[doc, donor]
            least[doc[given], slot[given]] = least[doc[given], donor[given]]
            doc, slot = doc[~given], slot[~given]
        low = (least & np.uint64(255)).astype(np.uint8) * worded[:, None]
        out.append(np.hstack([low, worded[:, None]]).astype(np.uint8))
    return np.vstack(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row, corrected for chance matches of a byte."""
    chance = 1 / 256
    share = ((a[:, :-1] == b[:, :-1]).mean(1) - chance) / (1 - chance)
    worded = a[:, -1] & b[:, -1]
    return np.where(worded == 1, np.clip(share, 0, 1), (a[:, -1] == b[:, -1]).astype(float))


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row[:-1].tobytes().hex() if row[-1] else "" for row in prints], pa.string())


def _range_of(bounds: list[int], first: int = 0) -> str:
    """SQL for the number of bounds at or below ``place``, as a search tree."""
    if not bounds:
        return str(first)
    half = len(bounds) // 2
    return (f"CASE WHEN place < {bounds[half]}L THEN {_range_of(bounds[:half], first)} "
            f"ELSE {_range_of(bounds[half + 1:], first + half + 1)} END")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` -> the same rows by ascending doc_id within partitions, each range of ids in one of them.

    A range also holds, marked ``beyond``, the first document of the next one
    (of the very first after the last), so every document meets its successor
    while texts are shuffled once.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(-(1 << 62))).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / RANGES for i in range(1, RANGES)]
    bounds = rows.agg(F.percentile_approx("place", shares, 100 * RANGES)).first()[0]
    part = F.expr(_range_of(sorted(set(bounds or ()))))
    firsts = sorted(tuple(r) for r in rows.groupBy(part.alias("range")).agg(F.min("place").alias("place")).collect())
    before = {place: firsts[i - 1][0] for i, (_, place) in enumerate(firsts)} or {0: 0}
    lead = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    order = F.struct("place", F.xxhash64("text"), "text")
    heads = rows.where(F.col("place").isin([*before])).groupBy("place").agg(F.min(order).alias("head"))
    heads = heads.select(lead[F.col("place")].alias("range"), "head.place", F.nullif("head.place", F.lit(-(1 << 62))).alias("doc_id"), "head.text", F.lit(True).alias("beyond"))
    return (rows.select(part.alias("range"), "*", F.lit(False).alias("beyond")).union(heads)
            .repartition("range").sortWithinPartitions("range", "beyond", "place", F.xxhash64("text"), "text"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each document with the next; the last of a batch waits for the following batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        held = rows.slice(len(rows) - 1).to_batches()[0]
        for at in range(0, len(rows) - 1, 512):
            here = rows.slice(at, min(512, len(rows) - 1 - at) + 1)
            texts = here["text"].to_pylist()
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
            prints, others = fingerprints(here["text"].combine_chunks()), fingerprints(pa.array(edited, pa.large_string()))
            out = pa.RecordBatch.from_arrays(
                [here["doc_id"].combine_chunks()[:-1], pa.array([len(t) for t in texts[:-1]], pa.int64()), pa.array(edited, pa.string()), _hex(prints[:-1]), _hex(others),
                 pa.array(likeness(prints[:-1], others)), pa.array(likeness(prints[:-1], prints[1:]))],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            yield out.filter(pc.invert(here["beyond"].combine_chunks()[:-1]))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it and the next document, and compare them.

    The edited text ends, in place of its last half, with as many code points
    from the start of the next document (ascending doc_id, the first following
    the last).
    """
    return with_next(docs).select("doc_id", "text", "beyond").mapInArrow(
        _compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return compare_with_edits(read_table(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
