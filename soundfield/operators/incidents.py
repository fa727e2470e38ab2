"""Incidents: exceedances at a place that follow each other closely.

Neighbouring exceeding instants at most ``gap`` seconds apart belong together.
Instants are first combined into pieces, one per place and stretch of ``gap``
seconds, since all instants of such a stretch lie within the gap. A busy place
thus brings at most one row per stretch to the step that orders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundfield.schemas import PLACE

GAP_SECONDS = 600


def _merged(pieces: DataFrame, keys: list) -> DataFrame:
    return pieces.groupBy(*PLACE, *keys).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("instants").alias("instants"), F.max("max_db").alias("max_db"))


def exceeding_pieces(peaks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Exceeding instants of all bands, combined per place and stretch of ``gap`` seconds."""
    instants = (peaks.filter(F.col("exceeded")).groupBy(*PLACE, "ts").agg(F.max("peak_db").alias("max_db"))
                .select(*PLACE, F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
                        F.lit(1).cast("bigint").alias("instants"), "max_db"))
    stretch = F.floor(F.unix_seconds("started_at") / F.lit(gap)).alias("_stretch")
    return _merged(instants, [stretch]).drop("_stretch")


def join_pieces(pieces: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Merge pieces, which may be unfinished incidents, wherever they follow each other within ``gap`` seconds."""
    in_order = Window.partitionBy(*PLACE).orderBy("started_at")
    quiet = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    begins = pieces.withColumn("_begins", F.coalesce(quiet > F.lit(gap * 1_000_000), F.lit(False)).cast("int"))
    return _merged(begins.withColumn("_incident", F.sum("_begins").over(in_order)), ["_incident"]).drop("_incident")


def noise_incidents(peaks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """All incidents of a finished peak view: first and last instant, their number and the loudest level."""
    return join_pieces(exceeding_pieces(peaks, gap), gap)
