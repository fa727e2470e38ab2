"""Language identification by known words, backing off to ever shorter character n-grams.

A word seen in training adds its log frequency in each language. For any other
word, the longest n-grams (5 bytes down to 1) of which it has known ones are
used, and the mean of their log frequencies counts. A document's language is the
one with the largest sum; the score is its posterior probability per word-length
evidence.

Texts that are null or have no letter give ``und`` with score 0, as does every
text if there is nothing to learn from. Ties go to the alphabetically first
language. Rows are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.hashing import LOWER, Block, Substrings, blocks, words
from soundfield.llm.sampling import labelled_rows, remainder
from soundfield.llm.storage import read_table

#: Labelled rows that the model is fitted on, at most about so many.
SAMPLE_ROWS = 8_000
LEAST_COUNT = 3
GRAMS = (5, 4, 3, 2, 1)
UNKNOWN = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


@dataclass
class Frequencies:
    """Log frequency of each known string in each language, by its hash."""

    keys: np.ndarray
    logs: np.ndarray

    @classmethod
    def counted(cls, keys: np.ndarray, language: np.ndarray, n: np.ndarray, languages: int, least: int) -> Frequencies:
        """From the count ``n`` of each key in each language."""
        known, at = np.unique(keys, return_inverse=True)
        counts = np.zeros((len(known), languages))
        np.add.at(counts, (at, language), n)
        frequent = counts.sum(1) >= least
        share = (counts + 0.1) / (counts.sum(0) + 0.1 * max(1, len(known)))
        return cls(known[frequent], np.log(share[frequent]))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the rows of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, at[known]


def _grams(start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every n-gram of the words, and the word it is in."""
    count = np.maximum(end - start - size + 1, 0)
    owner = np.repeat(np.arange(len(start)), count)
    return start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count), owner


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words (size 0) and n-grams of ``text, lang`` block by block; size -1 counts documents."""
    for batch in batches:
        named = batch["lang"].dictionary_encode()
        names, label = named.dictionary, named.indices.to_numpy().astype(np.int64)
        for block in blocks(batch["text"]):
            start, end, doc = words(block, _LETTERS)
            text = Substrings(LOWER[block.data])
            of = label[block.first: block.first + block.docs]
            found = [(-1, np.zeros(block.docs, np.uint64), of), (0, text.hash(start, end), of[doc])]
            for n in GRAMS:
                at, owner = _grams(start, end, n)
                found.append((n, text.hash(at, at + n), of[doc[owner]]))
            for size, keys, language in found:
                known, at = np.unique(keys, return_inverse=True)
                pair, count = np.unique(at * len(names) + language, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pair), size, np.int32)), pa.array(known[pair // max(1, len(names))].view(np.int64)),
                     names.take(pa.array(pair % max(1, len(names)))), pa.array(count.astype(np.int64))], names=["size", "key", "lang", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    known_words: Frequencies
    grams: dict[int, Frequencies]

    @classmethod
    def fit(cls, sample: DataFrame) -> LanguageModel:
        """From ``sample(text, lang)``, whose words and n-grams are counted where the texts are."""
        counts = (sample.select("text", "lang").mapInArrow(_tallies, "size int, key long, lang string, n long")
                  .groupBy("size", "key", "lang").agg(F.sum("n").alias("n")).toArrow())
        size, key, n = (counts[name].to_numpy() for name in ("size", "key", "n"))
        named = counts["lang"].combine_chunks().dictionary_encode()
        languages = sorted(named.dictionary.to_pylist())
        place = np.array([languages.index(x) for x in named.dictionary.to_pylist()], np.int64)
        language = place[named.indices.to_numpy()]
        tables = {}
        for s in (0, *GRAMS):
            own = size == s
            tables[s] = Frequencies.counted(key[own].view(np.uint64), language[own], n[own], len(languages), LEAST_COUNT if s == 0 else 1)
        return cls(languages, tables.pop(0), tables)

    def score(self, block: Block) -> np.ndarray:
        """The posterior of each language for each document."""
        start, end, doc = words(block, _LETTERS)
        text = Substrings(LOWER[block.data])
        total = np.zeros((block.docs, len(self.languages)))

        def add(docs: np.ndarray, logs: np.ndarray) -> None:
            for k in range(total.shape[1]):
                total[:, k] += np.bincount(docs, logs[:, k], minlength=block.docs)

        known, rows = self.known_words.find(text.hash(start, end))
        add(doc[known], self.known_words.logs[rows])
        start, end, doc = start[~known], end[~known], doc[~known]
        for n in GRAMS:
            at, owner = _grams(start, end, n)
            known, rows = self.grams[n].find(text.hash(at, at + n))
            owner = owner[known]
            count = np.bincount(owner, minlength=len(start))
            add(doc[owner], self.grams[n].logs[rows] / count[owner, None])
            start, end, doc = start[count == 0], end[count == 0], doc[count == 0]
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def _predictor(model, languages: list[str]):
    names = np.array([*languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = batch["readable"].fill_null(False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(batch), len(languages)), np.zeros(len(batch))
            for block in blocks(batch["text"]) if languages else ():
                posterior = model.value.score(block)
                rows = slice(block.first, block.first + block.docs)
                best[rows], score[rows] = posterior.argmax(1), posterior.max(1)
            best[~readable], score[~readable] = len(languages), 0
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["doc", "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, keep_text: bool = False) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> ``doc`` (a struct of its columns; ``text`` only on request), ``lang_pred, score``.

    ``labelled(doc_id, lang)`` names the documents to learn from.
    """
    model = LanguageModel.fit(labelled_rows(docs, labelled, "lang", sample_rows))
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if keep_text or c != "text"])
    rows = docs.select(kept.alias("doc"), "text", F.col("text").rlike(r"\p{L}").alias("readable"))
    return rows.mapInArrow(_predictor(docs.sparkSession.sparkContext.broadcast(model), model.languages),
                           f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of the labelled ones is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", "lang"))
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
