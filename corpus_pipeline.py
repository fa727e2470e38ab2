"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before kept and is written before the next
begins, so that a lost executor costs no more than part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.language import UNKNOWN, identify_languages
from soundfield.llm.mixing import LANGUAGE_SHARES, mix
from soundfield.llm.near_duplicates import near_duplicate_groups
from soundfield.llm.packing import pack
from soundfield.llm.repeated_passages import without_repeats
from soundfield.llm.storage import read_table, store


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Name each document's language; those without any text to judge go."""
    found = identify_languages(docs, docs.select("doc_id", "lang"), keep_text=True).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col("lang_pred" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; those without an id stay.

    An id may stand for several texts, so documents are told apart by both.
    """
    key = ["doc_id", "text_key"]
    kept = near_duplicate_groups(docs).where("kept").groupBy("doc_id", "root").agg(F.min("text_key").alias("text_key")).select(key)
    found = docs.withColumn("text_key", F.xxhash64("text")).join(kept, key, "left_semi").dropDuplicates(key)
    return found.select(*[F.col(f"`{c}`") for c in docs.columns]).union(docs.where("doc_id IS NULL"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages that recur; documents of which nothing is left go."""
    cut = without_repeats(docs).where("n_removed = 0 OR n_removed < n_bytes")
    # A cut may part a character's bytes; what is left of it goes too.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col(f"doc.`{c}`") if c != "text" else text).alias(c) for c in docs.columns])


def mixed_to_shares(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that languages have their target shares of the words."""
    mixed = mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_SHARES)
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in sequences of a fixed window."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("languages", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed_to_shares),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
