"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every term a fixed sparse random vector, drawn from its
hash; a term's word vector is the sum of those of its neighbours over the
training texts. A document is the mean of its terms' vectors, which a two-layer
network turns into the probability of good quality. The probability's sharpness
(temperature) is fitted on texts that the network has not seen.

Words too rare for a vector of their own stand for their shape, the sequence of
character classes in them ("Aa", "a*", "9."), so that every word counts. A word equal to
the one before it stands for repetition.

Null and empty texts get the score that the network gives to no evidence. With
no labels, every score is 0.5; with one class only, the scores are near it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.hashing import LOWER, SPACE, Block, Substrings, blocks, mix, words
from soundfield.llm.sampling import labelled_sample, remainder
from soundfield.llm.storage import read_table

#: Labelled rows that the model is fitted on, at most about so many.
SAMPLE_ROWS = 8_000
WIDTH, HIDDEN, NEIGHBOURS, LEAST_COUNT = 96, 32, 2, 8
GOOD_FROM = 0.3
#: Stands for a word that only repeats the one before it.
REPETITION = np.uint64(2)

_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[128:], _CLASSES[48:58] = 65, 97, 97, 48


def terms(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, hash of its shape, and its document."""
    start, end, doc = words(block)
    shape = _CLASSES[block.data]
    turn = ~SPACE[block.data]
    turn[1:] &= shape[1:] != shape[:-1]
    turn[start] = True
    at = np.concatenate([[0], np.cumsum(turn)])
    word = Substrings(LOWER[block.data]).hash(start, end)
    shapes = Substrings(shape[turn]).hash(at[start], at[end]) ^ np.uint64(1)
    again = np.flatnonzero((word[1:] == word[:-1]) & (doc[1:] == doc[:-1])) + 1
    word[again] = shapes[again] = REPETITION
    return word, shapes, doc


def index_vectors(keys: np.ndarray) -> np.ndarray:
    """Sparse random vectors: four entries of +1 or -1 each."""
    out = np.zeros((len(keys), WIDTH), np.float32)
    for i in range(4):
        draw = mix(keys + np.uint64(i + 1))
        out[np.arange(len(keys)), (draw >> np.uint64(8)) % np.uint64(WIDTH)] += 1 - 2 * (draw & np.uint64(1)).astype(np.float32)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """One hidden layer of rectified units, then a logit divided by the temperature."""

    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        centre, scale, a, b, c, d = self.weights
        return (np.maximum((x - centre) / scale @ a + b, 0) @ c + d)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 2e-3) -> Network:
        """Train on four fifths of the rows with Adam; fit the temperature on the rest."""
        rng = np.random.default_rng(7)
        if len(y) < 10:
            share = (y.sum() + 0.5) / (len(y) + 1)
            return cls([np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.log(share / (1 - share)).reshape(1)])
        order = rng.permutation(len(y))
        seen, unseen = order[len(y) // 5:], order[: len(y) // 5]
        net = cls([x[seen].mean(0), x[seen].std(0) + 1e-3, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)])
        centre, scale, *layers = net.weights
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(seen), max(1, len(seen) // batch)):
                a, b, c, d = layers
                inputs = (x[rows] - centre) / scale
                hidden = np.maximum(inputs @ a + b, 0)
                error = (_sigmoid(hidden @ c + d) - y[rows, None]) / len(rows)
                back = error @ c.T * (hidden > 0)
                step += 1
                for w, g, (m, v) in zip(layers, (inputs.T @ back + 1e-4 * a, back.sum(0), hidden.T @ error, error.sum(0)), moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        logits, truth = net.logits(x[unseen]), y[unseen]

        def loss(t: float) -> float:
            p = np.clip(_sigmoid(logits / t), 1e-6, 1 - 1e-6)
            return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
        return net


@dataclass
class QualityModel:
    keys: np.ndarray
    vectors: np.ndarray
    network: Network | None = None

    @classmethod
    def fit(cls, sample: pa.Table) -> QualityModel:
        """Learn word vectors and the network from ``sample(text, quality)``."""
        parts = [terms(block) for chunk in sample["text"].chunks for block in blocks(chunk)]
        found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.concatenate(p[:2]) for p in parts]]), return_counts=True)
        model = cls(found[counts >= LEAST_COUNT], np.zeros((0, WIDTH), np.float32))
        own = np.vstack([index_vectors(model.keys), np.zeros((1, WIDTH), np.float32)])
        vectors = np.zeros_like(own)
        for part in parts:
            row, doc = model.rows(*part[:2]), part[2]
            near = np.zeros((len(row), WIDTH), np.float32)
            for gap in range(1, NEIGHBOURS + 1):
                same = (doc[gap:] == doc[:-gap])[:, None]
                near[gap:] += own[row[:-gap]] * same
                near[:-gap] += own[row[gap:]] * same
            order = np.argsort(row, kind="stable")
            some, first = np.unique(row[order], return_index=True)
            if len(some):
                vectors[some] += np.add.reduceat(near[order], first)
        vectors += own
        model.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
        model.vectors[-1] = 0
        if len(sample):
            pooled = np.vstack([model.pool(block) for chunk in sample["text"].chunks for block in blocks(chunk)])
            model.network = Network.fit(pooled, sample["quality"].to_numpy().astype(float))
        return model

    def rows(self, word: np.ndarray, shape: np.ndarray) -> np.ndarray:
        """The vector of each word: its own, or else its shape's, or else the last one (zero)."""
        out = np.full(len(word), len(self.keys))
        if len(self.keys):
            for keys in (shape, word):
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                known = self.keys[at] == keys
                out[known] = at[known]
        return out

    def pool(self, block: Block) -> np.ndarray:
        """The mean word vector of each document."""
        word, shape, doc = terms(block)
        out = np.zeros((block.docs, WIDTH), np.float32)
        some, first = np.unique(doc, return_index=True)
        if len(some):
            out[some] = np.add.reduceat(self.vectors[self.rows(word, shape)], first) / np.bincount(doc)[some, None]
        return out

    def score(self, block: Block) -> np.ndarray:
        """Rounded, so that equal texts score alike wherever they stand in a block."""
        return self.network.probability(self.pool(block)).round(9) if self.network else np.full(block.docs, 0.5)


def _scorer(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(block) for block in blocks(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate([np.zeros(0), *scores]))], names=["doc_id", "score"])
    return score


def score_quality(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, score``; ``labelled(doc_id, quality)`` has 1 for good and 0 for poor."""
    model = QualityModel.fit(labelled_sample(docs, labelled, "quality", sample_rows))
    return docs.select("doc_id", "text").mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the labelled ones is held out from training."""
    held_out = remainder("doc_id", 5) == 0
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~held_out).select("doc_id", "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
