"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, parts: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(0))


def labelled_rows(texts: DataFrame, labelled: DataFrame, label: str, limit: int) -> DataFrame:
    """About ``limit`` rows ``text, label`` of ``labelled(doc_id, label)``, spread evenly by a hash of doc_id.

    Only the ids are counted; the texts of the chosen ones are then read.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, limit / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000)).dropDuplicates(["doc_id"])
    return (texts.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", label)), "doc_id")
            .where(F.col("text").isNotNull()).select("text", label))


def labelled_sample(texts: DataFrame, labelled: DataFrame, label: str, limit: int) -> pa.Table:
    """:func:`labelled_rows` as one table."""
    return labelled_rows(texts, labelled, label, limit).toArrow().combine_chunks()
