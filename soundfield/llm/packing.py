"""Packing of tokenised documents into training sequences of a fixed window.

Every document becomes its token ids and an end id. Full windows are cut off
first; the tails that remain are packed by their lengths alone. Shallow
combinations of up to three lengths that fill a window are enumerated, and
non-negative least squares finds how often to repeat each so that together they
use up the histogram of tails. The counts are rounded; what is left is packed
greedily, cutting a tail where a gap would otherwise stay open.

The histogram has at most one entry per length, so planning costs the same for
any corpus. Tails then look up their places by length and rank.

Null texts count as empty and consist of the end id. Repeated rows are packed
each on its own. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from soundfield.llm.storage import read_table, store

WINDOW, END_ID = 4096, 2
#: Unused tokens of a window that are not worth cutting a document for.
SLACK = 8
KNOWN_WORDS = 800_000
#: Seconds without a task after which a worker process forgets its words: they take up to some 200 MB.
FORGET_AFTER = 5.0

#: White space may be added between a letter or digit and the marks that end a word: tokens end there anyway.
#: Not so behind a dotted capital I, whose lower-case form ends in a combining dot that joins the mark.
_LAST_MARKS = re.compile(r"[!-&(-/:;=?@\[-`{}~](?<=[^\W_İ].)[!-&(-/:;=?@\[-`{}~]*(?=\s)")


class WordTokens:
    """Token ids of texts, remembering those of each word, since tokens never span white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit integers."""
        split = [_LAST_MARKS.sub(r" \g<0>", text).replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        new = [*set().union(*split).difference(self.known)]
        plain = [word for word in new if word.isalpha()]
        for at in range(0, len(plain), 1000):
            self._learn_together(plain[at: at + 1000])
        new = [word for word in new if word not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _learn_together(self, words: list[str]) -> None:
        """Encode words of letters in one go, if the tokenizer marks where each ends."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(words):
            raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update(zip(words, map(raw.__getitem__, map(slice, cuts, cuts[1:]))))


_new_word_tokens = lru_cache(maxsize=1)(WordTokens)
_forgetting: list[Timer] = []


@contextmanager
def word_tokens(definition: str) -> Iterator[WordTokens]:
    """A worker process keeps the words it knows from one task to the next, but not for long
    after the last one: Spark goes on using the process for other work, which needs the memory."""
    while _forgetting:
        _forgetting.pop().cancel()
    try:
        yield _new_word_tokens(definition)
    finally:
        _forgetting.append(timer := Timer(FORGET_AFTER, _new_word_tokens.cache_clear))
        timer.daemon = True
        timer.start()


def _encoder(definition, end_id: int, window: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task = TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        with word_tokens(definition.value) as words:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    ids = [x + end for x in words.encode(part.column(1).fill_null("").to_pylist())]
                    size = np.array([len(x) // 4 for x in ids])
                    tail, tail_rank, full_rank = size % window, [], []
                    for n, t in zip((size // window).tolist(), tail.tolist()):
                        full_rank.append(ranks[window])
                        ranks[window] += n
                        tail_rank.append(ranks[t])
                        ranks[t] += 1
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(ids, pa.binary()), pa.array(np.full(len(part), task)), pa.array(tail), pa.array(tail_rank, pa.int64()), pa.array(full_rank, pa.int64())],
                        names=["doc_id", "ids", "task", "tail", "tail_rank", "full_rank"])
    return encode


def combinations(stock: np.ndarray, window: int, common: int = 48) -> np.ndarray:
    """Rows of up to three lengths in stock (0: none) that fill a window but for the slack."""
    lengths = np.flatnonzero(stock)
    if not len(lengths):
        return np.zeros((0, 3), np.int64)
    below = np.zeros(window + 1, np.int64)
    below[lengths] = lengths
    below = np.maximum.accumulate(below)
    often = np.append(lengths[np.argsort(-stock[lengths], kind="stable")[:common]], 0)
    a, b = (x.ravel() for x in np.meshgrid(lengths, often, indexing="ij"))
    room = window - a - b
    a, b, room = a[room >= 0], b[room >= 0], room[room >= 0]
    rows = np.sort(np.stack([a, b, below[room]], 1), 1)
    return np.unique(rows[rows.sum(1) >= window - SLACK], axis=0)


def repeat_counts(rows: np.ndarray, stock: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats of each combination that together use up the stock."""
    used = (rows > 0).astype(float)
    x = np.zeros(len(rows))
    share = np.maximum(np.bincount(rows.ravel(), used.ravel(), minlength=len(stock)), 1)
    rate = 1 / (used * share[rows]).sum(1).clip(1)
    for _ in range(steps):
        over = np.bincount(rows.ravel(), (used * x[:, None]).ravel(), minlength=len(stock)) - stock
        x = np.maximum(0, x - rate * (over[rows] * used).sum(1))
    return x


class Plan:
    """Where the tail of each length and rank goes.

    ``uses[length]`` lists runs of ranks: first rank, first sequence, pieces a
    sequence, offset of the first of them, and, where the tails are cut, the
    length kept and the rank from which the remainders count in their own length.
    """

    def __init__(self, stock: np.ndarray, window: int = WINDOW):
        self.window, self.sequences = window, 0
        self.total, self.used = stock.astype(np.int64).copy(), np.zeros_like(stock, np.int64)
        self.uses: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        rows = combinations(stock, window)
        for times, row in sorted(zip(np.rint(repeat_counts(rows, stock)).astype(int).tolist(), rows.tolist()), reverse=True):
            self._fill([x for x in row if x], times)
        while len(left := np.flatnonzero(self.total > self.used)):
            self._greedy(left)
        self.uses = {length: np.array(runs, np.int64) for length, runs in self.uses.items()}

    def _fill(self, lengths: list[int], times: int, cut: tuple[int, int] | None = None) -> None:
        """Fill up to ``times`` sequences with these tails, then the first part of a longer one (its length, the part's)."""
        need = {length: lengths.count(length) for length in lengths}
        for length in need.keys() | ({cut[0]} if cut else set()):
            times = min(times, int(self.total[length] - self.used[length]) // (need.get(length, 0) + (cut is not None and cut[0] == length)))
        if times <= 0:
            return
        offset = 0
        for length, each in sorted(need.items(), reverse=True):
            self.uses[length].append((int(self.used[length]), self.sequences, each, offset, 0, 0))
            self.used[length] += times * each
            offset += length * each
        if cut:
            length, part = cut
            self.uses[length].append((int(self.used[length]), self.sequences, 1, offset, part, int(self.total[length - part])))
            self.used[length] += times
            self.total[length - part] += times
        self.sequences += times

    def _greedy(self, lengths: np.ndarray) -> None:
        """The longest tail with the longest others that fit, as often as the stock allows."""
        stock = (self.total - self.used)[lengths]
        room, chosen, at = self.window, [], len(lengths) - 1
        while at >= 0 and room:
            each = min(int(stock[at]), room // int(lengths[at]))
            chosen += [int(lengths[at])] * each
            stock[at] -= each
            room -= each * int(lengths[at])
            at = min(at, int(np.searchsorted(lengths, room, "right"))) - 1
        rest = lengths[(stock > 0) & (lengths > room)]
        self._fill(chosen, 1 << 60, (int(rest[0]), room) if room > SLACK and len(rest) else None)

    def find(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """Sequence, offset and length of each piece of one tail, in order."""
        while length:
            runs = self.uses[length]
            first, sequence, each, offset, part, onward = runs[np.searchsorted(runs[:, 0], rank, "right") - 1].tolist()
            step = rank - first
            yield sequence + step // each, offset + step % each * (length if not part else 0), part or length
            length, rank = (length - part, onward + step) if part else (0, 0)


def _placer(plan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window = plan.value.window
        for batch in batches:
            out = []
            for doc, ids, tail, tail_rank, full_rank in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "tail", "tail_rank", "full_rank"))):
                size = len(ids) // 4
                pieces = [(plan.value.sequences + full_rank + i, 0, window) for i in range(size // window)]
                start = 0
                for sequence, offset, length in (*pieces, *plan.value.find(tail, tail_rank)):
                    out.append((doc, start, length, ids[4 * start: 4 * (start + length)], size, sequence, offset))
                    start += length
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if i == 3 else pa.int64()) for i, x in enumerate(zip(*out))],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return place


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """``docs(doc_id, text)`` -> pieces ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds a piece's token ids as little-endian 32-bit integers.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    tokens = store(docs.select("doc_id", "text").mapInArrow(_encoder(definition, end_id, window),
                   "doc_id long, ids binary, task long, tail long, tail_rank long, full_rank long"), "tokens", compression="zstd")
    sizes = tokens.groupBy("task", "tail").agg(F.count("*").alias("n"))
    fulls = tokens.groupBy("task").agg(F.sum(F.floor(F.length("ids") / (4 * window))).alias("n"))
    before = F.sum("n").over(Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tails = sizes.withColumn("tails_before", F.coalesce(before, F.lit(0))).drop("n")
    before = F.sum("n").over(Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    fulls = fulls.withColumn("tail", F.lit(window)).withColumn("fulls_before", F.coalesce(before, F.lit(0))).drop("n", "tail")

    stock = np.zeros(window, np.int64)
    for tail, n in sizes.where("tail > 0").groupBy("tail").agg(F.sum("n")).collect():
        stock[tail] = n
    plan = context.broadcast(Plan(stock, window))
    placed = tokens.join(tails.join(fulls, "task"), ["task", "tail"])
    return placed.select("doc_id", "ids", "tail", (F.col("tail_rank") + F.col("tails_before")).alias("tail_rank"),
                         (F.col("full_rank") + F.col("fulls_before")).alias("full_rank")).mapInArrow(
        _placer(plan), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    pieces = pack(read_table(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
