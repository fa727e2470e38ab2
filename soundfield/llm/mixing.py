"""Mixing a corpus to target shares of its domains.

A classifier fitted on a labelled table gives each document its probabilities of
belonging to each domain, so a document may count for several. Rates, the
expected copies of each document, then solve a least squares problem: the words
that each domain is expected to get shall match its target, and no rate is below
zero. Projected gradient steps need only the domain totals at the current rates,
one small aggregate a step; a document's rate follows from its probabilities and
the steps so far, so rates are never stored or collected.

The mix is as large as it must be for the best-supplied domain to keep rate 1,
so documents are repeated rather than lost. Domains without a target keep their
own supply, outside the shares; only those whose target is 0 go.

Null texts count as empty: they have no words and the rates of their likeliest
domain. Repeated rows count each. With no labels, every rate is 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.hashing import blocks, words
from soundfield.llm.language import SAMPLE_ROWS, LanguageModel
from soundfield.llm.sampling import labelled_rows
from soundfield.llm.storage import read_table, store

#: Shares of words by language.
LANGUAGE_SHARES = {"en": 0.55, "fr": 0.17, "de": 0.16, "es": 0.12}
CLOSE, STEPS = 1e-3, 25


def _memberships(model):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, size = [], []
            for block in blocks(batch["text"]):
                shares.append(model.value.score(block))
                size.append(np.bincount(words(block)[2], minlength=block.docs))
            flat = np.concatenate([np.zeros(0), *[x.ravel() for x in shares]])
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(model.value.languages)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(np.concatenate([np.zeros(0, np.int64), *size])), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                             names=["doc", "words", "shares"])
    return judge


def _dot(vector: np.ndarray) -> Column:
    return sum((F.get("shares", F.lit(i)) * float(x) for i, x in enumerate(vector)), F.lit(0.0))


def fit_rates(members: DataFrame, targets: np.ndarray) -> Column:
    """The rate of a row of ``members(words, shares)`` so that domain totals are as ``targets``, in proportion.

    A domain whose target is NaN keeps its supply.
    """
    k = len(targets)
    pairs = [F.sum(F.col("words") * F.get("shares", F.lit(i)) * F.get("shares", F.lit(j))) for i in range(k) for j in range(k)]
    overlap = np.array([x or 0.0 for x in members.agg(*pairs).first()]).reshape(k, k)
    supply = overlap.sum(1)
    present = (supply > 0) & (targets > 0)
    rate = F.lit(1.0)
    wanted = np.where(present, targets, 0)
    if present.any():
        wanted *= (supply[present] / wanted[present]).max()
    wanted = np.where(np.isnan(targets), supply, wanted)
    if not wanted.any():
        return rate
    scale = np.linalg.pinv(overlap + np.eye(k) * 1e-9 * supply.sum())
    totals = supply
    for _ in range(STEPS):
        if np.abs(totals - wanted).max() <= CLOSE * wanted.sum():
            break
        rate = F.greatest(F.lit(0.0), rate - _dot(scale @ (totals - wanted)))
        totals = np.array([x or 0.0 for x in members.agg(*[F.sum(F.col("words") * F.get("shares", F.lit(i)) * rate) for i in range(k)]).first()])
    return F.round(rate, 2)


def mix(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> ``doc`` (a struct of its columns), ``words, shares, rate, copies``.

    ``labelled(doc_id, domain)`` names the documents to learn domains from.
    Whole copies are drawn by a hash of the id, so that they add up to the rates.
    """
    model = LanguageModel.fit(labelled_rows(docs, labelled.withColumnRenamed("domain", "lang"), "lang", sample_rows))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    if not model.languages:
        return rows.select("doc", F.lit(0).cast("long").alias("words"), F.array().cast("array<double>").alias("shares"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = store(rows.mapInArrow(_memberships(docs.sparkSession.sparkContext.broadcast(model)),
                                    f"doc {rows.schema['doc'].dataType.simpleString()}, words long, shares array<double>"), "members", compression="zstd")
    rate = fit_rates(members, np.array([shares.get(x, np.nan) for x in model.languages]))
    draw = F.pmod(F.xxhash64("doc.doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The rate and the copies of every document in a mix with set shares of languages."""
    docs = read_table(spark, root, "documents")
    return mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_SHARES).select("doc.doc_id", "words", "shares", "rate", "copies")
