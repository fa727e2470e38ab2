r"""Phrases said over and over in a row, found as the runs of a word sequence.

A run is a stretch of words with a smallest period: words that far apart are the
same, the stretch holds at least two periods, and no word before or behind it
goes on with them. Words are parted by ASCII white space and compared exactly.

The first phase of Baier's suffix sorter groups the places of a sequence by the
longest Lyndon word that begins there. Every run shows up as such a word in the
order of the alphabet or in its reverse. The words found under both are extended
to either side by their longest common extensions, which hashes answer by binary
search.

Only stretches in which each phrase of a few words comes again in the same
document can hold a run; the rest is set aside first. Null texts count as empty,
texts without words have no runs, and repeated rows are judged alike. A document
is worked on as a whole, in memory of about a hundred bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundfield.llm.hashing import Block, Substrings, blocks, mix, words

#: Words of the shortest run.
MIN_WORDS = 12
#: A run repeats this many words in a row at least, one period later.
_SEED = MIN_WORDS // 2
_FACTORS = mix(np.arange(31, 31 + _SEED, dtype=np.uint64)) | np.uint64(1)
#: Moduli and bases of the two hashes that compare stretches of words.
_HASHES = (((1 << 31) - 1, 1_103_515_245), ((1 << 31) - 19, 716_145_697))


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place.

    Groups of places with equal words are taken from the greatest to the least.
    A place taken leaves the list of open places and lends its word to the open
    place before it, which thereby moves to a new group just above its old one.
    """
    n = len(symbols)
    length, group = [1] * n, [0] * n
    before, behind = list(range(-1, n)), list(range(1, n + 2))
    rank = {symbol: i for i, symbol in enumerate(sorted(set(symbols)))}
    members: list[list[int]] = [[] for _ in rank]
    for i, symbol in enumerate(symbols):
        group[i] = rank[symbol]
        members[group[i]].append(i)
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    top = len(members) - 1
    while top >= 0:
        lent: dict[int, int] = {}
        size = 0
        for i in members[top]:
            if group[i] == top:
                j, k = before[i], behind[i]
                before[k], behind[j] = j, k
                lent[j] = lent.get(j, 0) + 1
                size = length[i]
        lent.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in lent.items():
            length[j] += times * size
            moved.setdefault((group[j], times), []).append(j)
        for old, times in sorted(moved, reverse=True):
            new, above = len(members), upper[old]
            members.append(moved[old, times])
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
            for j in members[new]:
                group[j] = new
        top = lower[top]
    return length


class _Extensions:
    """Longest common extensions of pairs of places in one sequence, by binary search over hashes."""

    def __init__(self, symbols: np.ndarray):
        self.tables = []
        for modulus, base in _HASHES:
            power = np.ones(1, np.int64)
            while len(power) <= len(symbols):
                power = np.concatenate([power, power * pow(base, len(power), modulus) % modulus])
            sums = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum((symbols + 1) * power[: len(symbols)] % modulus, out=sums[1:])
            self.tables.append((modulus, power, sums % modulus))

    def _equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(left), bool)
        for modulus, power, sums in self.tables:
            ours = (sums[left + length] - sums[left]) % modulus * power[right - left] % modulus
            same &= ours == (sums[right + length] - sums[right]) % modulus
        return same

    def longest(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``left`` and ``right`` on (or just before them) are the same, at most ``limit``."""
        least, most = np.zeros_like(limit), limit.copy()
        while (least < most).any():
            middle = (least + most + 1) // 2
            back = middle if backwards else 0
            same = self._equal(left - back, right - back, middle)
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        return least


def _stretches(word: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that can hold a run.

    Every phrase of ``_SEED`` words in a run comes again in it or lies within one
    that does. The second pass asks for that inside the stretches of the first.
    """
    n = max(0, len(word) - _SEED + 1)
    phrase = np.zeros(n, np.uint64)
    for j in range(_SEED):
        phrase += word[j: j + n] * _FACTORS[j]
    begin = end = np.zeros(0, np.int64)
    for _ in range(2):
        at = np.flatnonzero((owner[:n] == owner[len(owner) - n:]) & (owner[:n] >= 0))
        value = mix(phrase[at] ^ mix(owner[at].astype(np.uint64) + np.uint64(1 << 40)))
        order = np.argsort(value)
        twin = value[order][1:] == value[order][:-1]
        again = at[order[np.concatenate([twin, [False]]) | np.concatenate([[False], twin])]] if len(at) else at
        depth = np.zeros(len(word) + 1, np.int64)
        np.add.at(depth, again, 1)
        np.add.at(depth, again + _SEED, -1)
        inside = np.where(np.cumsum(depth)[:-1] > 0, owner, -1)
        edge = np.flatnonzero(np.diff(inside, prepend=-1, append=-1))
        begin, end = edge[:-1], edge[1:]
        kept = (inside[begin] >= 0) & (end - begin >= MIN_WORDS) if len(edge) else np.zeros(0, bool)
        begin, end = begin[kept], end[kept]
        owner = np.full(len(word), -1)
        for i, (a, b) in enumerate(zip(begin, end)):
            owner[a:b] = i
    return begin, end


def find_runs(word: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of word hashes, by start and period; none crosses from one owner to the next."""
    begin, end = _stretches(word, owner)
    if not len(begin):
        return begin, begin, begin
    size = end - begin
    first = np.cumsum(size) - size
    source = np.arange(size.sum()) + np.repeat(begin - first, size)
    symbols = np.unique(word[source], return_inverse=True)[1].astype(np.int64)
    roots = [np.concatenate([lyndon_lengths(part.tolist()) for part in np.split(order, first[1:])]) for order in (symbols, -symbols)]
    period = np.concatenate(roots)
    root = np.tile(np.arange(len(symbols)), 2)
    low, high = (np.tile(np.repeat(bound, size), 2) for bound in (first, first + size))
    extensions = _Extensions(symbols)
    after = extensions.longest(root, root + period, high - root - period)
    ahead = extensions.longest(root, root + period, root - low, backwards=True)
    length = ahead + period + after
    kept = length >= np.maximum(MIN_WORDS, 2 * period)
    start, period, length = np.unique(np.stack([source[(root - ahead)[kept]], period[kept], length[kept]]), axis=1)
    return start, length, period


def _collapsed(block: Block, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> pa.Array:
    """The words of each document joined by one space."""
    more = np.zeros(len(doc), bool)
    more[:-1] = doc[1:] == doc[:-1]
    size = end - start + more
    to = np.cumsum(size)
    text = np.append(block.data, np.uint8(0x20))[np.arange(size.sum()) + np.repeat(start - to + size, size)]
    text[to[more] - 1] = 0x20
    offsets = np.concatenate([[0], to])[np.searchsorted(doc, np.arange(block.docs + 1))].astype(np.int32)
    return pa.StringArray.from_buffers(block.docs, pa.py_buffer(offsets), pa.py_buffer(text))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            begin, end, doc = words(block)
            start, length, period = find_runs(Substrings(block.data).hash(begin, end), doc)
            said_again = np.zeros(len(doc) + 1, np.int64)
            np.add.at(said_again, start + period, 1)
            np.add.at(said_again, start + length, -1)
            kept = np.cumsum(said_again)[:-1] == 0
            first = np.searchsorted(doc, np.arange(block.docs + 1))
            local = start - first[doc[start]]
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(column, pa.int64()) for column in (local, length, period)], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, block.docs), runs, _collapsed(block, begin[kept], end[kept], doc[kept])],
                                             names=["doc_id", "runs", "collapsed"])


def phrase_runs(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, runs, collapsed``.

    ``runs`` lists start (word number from 0), length and period of each run of at
    least ``MIN_WORDS`` words. ``collapsed`` is the text with each phrase said
    once, its words joined by single spaces.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _judge, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest run (the first of equally long ones), and digests of all its runs and of its collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (phrase_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
