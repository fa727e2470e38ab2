"""Exposure readings on a stream of simulation ticks.

All positions of one tick arrive in the same micro-batch, so exposure is a
stateless batch computation; the trailing 6-tick frames carry across batches
through a state table holding each entity's last five exposure rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundfield.operators import condition as C
from soundfield.operators import exposure as X
from soundfield.plans.simulation import exposure_readings, publish_exposure
from soundfield.streaming import state as S

FRAME = 6


class ExposureStream:
    """State and readings of the stream under one folder ``root``. They are published
    to ``sink``, a folder or the options of a broker; by default ``<root>/readings-topic``."""

    def __init__(self, spark: SparkSession, root: str, regions: DataFrame, sink=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.regions = regions
        self.sink = sink or f"{self.root}/readings-topic"

    def process(self, positions: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = S.last_progress(spark, self.root, batch_id)
        exposed = X.noise_exposure(X.attach_region(positions, self.regions), self.regions)
        exposed = (exposed.filter(F.col("threshold").isNotNull())
                   .select("region_id", "entity_id", "tick", "x", "y", "db", "threshold")
                   .withColumn("_carried", F.lit(False)))
        if prev is not None:
            tail = S.read_batches(spark, self.root, "tail", only=prev["batch_id"])
            if tail is not None:
                exposed = exposed.unionByName(tail.withColumn("_carried", F.lit(True)))
        S.write_batch(exposed, self.root, "frames", batch_id)
        frames = S.read_batches(spark, self.root, "frames", only=batch_id)
        smoothed = C.smooth_trailing(frames, "threshold", FRAME, ["entity_id"], ["tick"])
        readings = exposure_readings(smoothed.filter(~F.col("_carried")))
        S.write_batch(readings, self.root, "readings", batch_id)
        publish_exposure(S.read_batches(spark, self.root, "readings", only=batch_id), self.sink, batch_id)
        recent = Window.partitionBy("entity_id").orderBy(F.col("tick").desc())
        tail = (frames.withColumn("_r", F.row_number().over(recent)).filter(F.col("_r") <= FRAME - 1)
                .drop("_r", "_carried"))
        S.write_batch(tail, self.root, "tail", batch_id)
        S.commit(spark, self.root, batch_id, {})

    def readings(self) -> DataFrame:
        return S.read_batches(self.spark, self.root, "readings").drop("batch")
