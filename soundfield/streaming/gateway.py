"""The gateway job as a checkpointed stream of MQTT messages.

Per micro-batch, rejected messages are stored with their reason under
``rejects/batch=<id>``; valid ones are repaired and smoothed per sensor
(:mod:`soundfield.streaming.condition`), stored with their locality key and
published in the gateway dialect.

Everything is written under its batch id in overwrite mode, so a restart from
the checkpoint neither loses nor repeats messages. (A broker may receive the
records of an interrupted batch twice; they carry the same source identity.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.functions.geo import locality_key
from soundfield.operators import condition as C
from soundfield.operators import wire as W
from soundfield.sources import results as S
from soundfield.sources import topic as TP
from soundfield.streaming.condition import ConditionStream

RAW = ("received_at", "mqtt_topic", "payload")


def run_gateway_stream(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, sink=None) -> dict[str, str]:
    """Run the job over ``messages`` (a streaming DataFrame with ``msg_id,
    received_at, mqtt_topic, payload``) and wait for it. ``sink`` is a folder or
    the options of a broker; by default ``<out_dir>/readings-topic``."""
    topic = sink or f"{out_dir}/readings-topic"
    job = ConditionStream(spark, f"{out_dir}/frames")

    def process(df: DataFrame, batch_id: int) -> None:
        judged = C.validate_readings(W.decode_sensor_messages(df, keep=RAW)).persist()
        S.write_rejects(judged.select("msg_id", *RAW, "reject_reason"), f"{out_dir}/rejects/batch={batch_id}")
        job.process(judged.filter(F.col("reject_reason").isNull()), batch_id)
        judged.unpersist()
        path = f"{out_dir}/conditioned/batch={batch_id}"
        keyed = job.readings(batch_id).withColumn("key", locality_key(F.col("lat"), F.col("lon")))
        keyed.write.mode("overwrite").parquet(path)
        TP.write_topic(W.gateway_records(spark.read.parquet(path)), topic, batch_id)

    query = (messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return {"rejects": f"{out_dir}/rejects", "conditioned": f"{out_dir}/conditioned", "topic": topic}
