"""Enriched records follow edits to the lookup tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from soundfield.operators import enrich as E
from soundfield.plans import inputs, outputs
from tests.conftest import data_root


def test_only_stale_records_are_renewed_and_then_none_is_left(spark):
    root = data_root("odd")
    tables = inputs.pois(spark, root), inputs.noise_bands(spark, root), inputs.day_periods(spark, root)
    renewed = outputs.reenrich_stale_records(spark, root)
    assert renewed.count() > 0
    assert E.renew_stale(renewed, *tables).count() == 0
    # a band is renamed: exactly the records in it become stale
    label = renewed.groupBy("noise_level").count().orderBy(F.desc("count")).first()["noise_level"]
    bands = tables[1].withColumn("label", F.when(F.col("label") == label, "RENAMED").otherwise(F.col("label")))
    again = E.renew_stale(renewed, tables[0], bands, tables[2])
    assert again.count() == renewed.filter(F.col("noise_level") == label).count()
    assert {r["noise_level"] for r in again.select("noise_level").distinct().collect()} == {"RENAMED"}
