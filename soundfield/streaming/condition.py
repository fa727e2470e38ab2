"""Count-window repair and smoothing of sensor messages on a stream.

A message can be emitted once the messages that complete its frames are there,
so each sensor always has a few that wait: ``repair_size + smooth_size - 2``, 14
with the defaults. They are stored with the micro-batch, and the next one runs
the batch operators over them and its own messages. A busy sensor is therefore
split over tasks as in batch, and no message is dropped, however late.

Messages of sensors that have been silent for ``idle_after`` move to ``idle/``,
so that they are not copied from batch to batch; when a sensor returns, it goes
on with them. The rows equal the batch result whatever the batch boundaries, as
long as each sensor's own messages arrive in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundfield.operators import condition as C
from soundfield.streaming import state as S

COLUMNS = ["msg_id", "sensor_id", "seq", "ts", "lat", "lon", "db"]


class ConditionStream:
    """State and conditioned readings of the stream under one folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, repair_size: int = 10, smooth_size: int = 6,
                 threshold: float = 50.0, idle_after: dt.timedelta = dt.timedelta(days=7)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.frames = {"repair_size": repair_size, "smooth_size": smooth_size, "threshold": threshold}
        self.waiting = repair_size + smooth_size - 2
        self.idle_after = idle_after

    def process(self, valid: DataFrame, batch_id: int) -> None:
        """Condition one micro-batch of valid messages and store what is complete."""
        spark, root = self.spark, self.root
        S.write_batch(self._resumed(valid.select(*COLUMNS), batch_id), root, "frames", batch_id)
        frames = S.read_batches(spark, root, "frames", only=batch_id)
        S.write_batch(C.condition_sensor_readings(frames, **self.frames).select(*COLUMNS, "exceeded"),
                      root, "readings", batch_id)

        newest_first = Window.partitionBy("sensor_id").orderBy(*[F.col(c).desc() for c in C.SENSOR_ORDER])
        tail = frames.withColumn("_r", F.row_number().over(newest_first)).filter(F.col("_r") <= self.waiting)
        newest = frames.agg(F.unix_micros(F.max("ts"))).first()[0]
        tail = tail.withColumn("_last", F.max("ts").over(Window.partitionBy("sensor_id")))
        silent_since = F.timestamp_micros(F.lit(newest).cast("long")) - F.lit(self.idle_after)
        idle = F.coalesce(F.col("_last") < silent_since, F.lit(False))
        S.write_batch(tail.filter(~idle).select(*COLUMNS), root, "waiting", batch_id)
        S.write_batch(tail.filter(idle).select(*COLUMNS), root, "idle", batch_id)
        S.commit(spark, root, batch_id, {})

    def _resumed(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The new messages together with those of earlier batches that wait for them."""
        prev = S.last_progress(self.spark, self.root, batch_id)
        if prev is None:
            return new
        waiting = S.read_batches(self.spark, self.root, "waiting", only=prev["batch_id"])
        idle = S.read_batches(self.spark, self.root, "idle", before=batch_id)
        sensors = new.select(F.col("sensor_id").alias("_s")).distinct()
        active = waiting.select(F.col("sensor_id").alias("_a")).distinct()
        returned = sensors.join(active, F.col("_s").eqNullSafe(F.col("_a")), "left_anti")
        # a sensor may have been silent more than once: its last silence counts
        latest = F.max("batch").over(Window.partitionBy("sensor_id"))
        idle = (idle.join(returned, F.col("sensor_id").eqNullSafe(F.col("_s")), "left_semi")
                .withColumn("_latest", latest).filter(F.col("batch") == F.col("_latest")))
        return new.unionByName(waiting).unionByName(idle.select(*COLUMNS))

    def readings(self, batch_id: int | None = None) -> DataFrame:
        """Conditioned readings of all batches, or of one."""
        return S.read_batches(self.spark, self.root, "readings", only=batch_id).select(*COLUMNS, "exceeded")
