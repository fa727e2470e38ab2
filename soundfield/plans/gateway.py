"""Named queries and the batch job of the sensor gateway: decode, validate,
quarantine, repair, smooth and publish sensor messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.functions.geo import locality_key
from soundfield.operators import condition as C
from soundfield.operators import quality as Q
from soundfield.operators import wire as W
from soundfield.plans import inputs as I
from soundfield.schemas import GATEWAY_MESSAGE
from soundfield.session import new_work_dir
from soundfield.sources import results as S
from soundfield.sources import topic as TP
from soundfield.sources.tables import stream_table
from soundfield.streaming.gateway import run_gateway_stream

READING_COLUMNS = ["msg_id", "sensor_id", "seq", "ts", "lat", "lon", "db"]
#: Level at or above which a smoothed frame counts as exceeding.
GATEWAY_THRESHOLD = 50.0


def decode_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    return W.decode_sensor_messages(I.table(spark, root, "gateway_messages"))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    return I.judged_messages(spark, root).select(*READING_COLUMNS, "reject_reason")


def repair_outliers(spark: SparkSession, root: str) -> DataFrame:
    return C.repair_outliers(I.valid_messages(spark, root).select(*READING_COLUMNS)).select(
        *READING_COLUMNS, "repaired")


def conditioned(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages repaired over 10-reading frames and smoothed over 6."""
    return C.condition_sensor_readings(I.valid_messages(spark, root).select(*READING_COLUMNS),
                                       threshold=GATEWAY_THRESHOLD)


def smooth_leading(spark: SparkSession, root: str) -> DataFrame:
    return conditioned(spark, root).select(*READING_COLUMNS, "exceeded")


def gateway_readings(judged: DataFrame) -> DataFrame:
    """Conditioned readings with their locality key, from judged messages."""
    valid = judged.filter(F.col("reject_reason").isNull()).select(*READING_COLUMNS)
    smoothed = C.condition_sensor_readings(valid, threshold=GATEWAY_THRESHOLD)
    return smoothed.select(*READING_COLUMNS, "exceeded",
                           locality_key(F.col("lat"), F.col("lon")).alias("key"))


def run_gateway_ingest(messages: DataFrame, out_dir: str, batch_id: int = 0, sink=None) -> dict[str, str]:
    """The gateway job over a batch of messages. Rejects go to
    ``<out_dir>/rejects`` (partitioned by reason, raw payload kept), conditioned
    readings to the table ``<out_dir>/conditioned``, and from it the readings
    topic in the gateway dialect, keyed by locality key. ``sink`` is a folder or
    the options of a broker; by default ``<out_dir>/readings-topic``. Returns
    where everything was written."""
    spark = messages.sparkSession
    judged = C.validate_readings(
        W.decode_sensor_messages(messages, keep=("received_at", "mqtt_topic", "payload"))).persist()
    rejects = S.write_rejects(judged.select("msg_id", "received_at", "mqtt_topic", "payload", "reject_reason"),
                              f"{out_dir}/rejects")
    conditioned = f"{out_dir}/conditioned"
    gateway_readings(judged).write.mode("overwrite").parquet(conditioned)
    judged.unpersist()
    topic = sink or f"{out_dir}/readings-topic"
    TP.write_topic(W.gateway_records(spark.read.parquet(conditioned)), topic, batch_id)
    return {"rejects": rejects, "conditioned": conditioned, "topic": topic}


def gateway_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The checkpointed gateway job over the stored messages: quarantine rejects,
    store and publish keyed readings, and return the conditioned readings."""
    work = new_work_dir(spark, "gateway-ingest")
    messages = stream_table(spark, root, "gateway_messages", GATEWAY_MESSAGE)
    out = run_gateway_stream(spark, messages, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(out["conditioned"]).drop("batch")


def encode_readings(spark: SparkSession, root: str) -> DataFrame:
    valid = I.valid_messages(spark, root).withColumn("exceeded", F.col("db") >= GATEWAY_THRESHOLD)
    return W.encode_readings(valid, ["msg_id"])


def merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    gateway = I.valid_messages(spark, root).select(
        F.lit("gateway").alias("source"), "sensor_id", "seq", "ts", "lat", "lon", "db",
        F.lit(None).cast("boolean").alias("exceeded"))
    topic = I.readings(spark, root).filter(~F.col("malformed")).select(
        F.lit("topic").alias("source"), "kafka_partition", "kafka_offset", "ts", "lat", "lon", "db",
        "exceeded")
    return W.merge_feeds(gateway, topic).select(
        "source", "sensor_id", "seq", "kafka_partition", "kafka_offset", "ts", "lat", "lon", "db",
        "exceeded")


def write_rejects(spark: SparkSession, root: str) -> DataFrame:
    messages = I.table(spark, root, "gateway_messages")
    judged = C.validate_readings(
        W.decode_sensor_messages(messages, keep=("received_at", "mqtt_topic", "payload")))
    full = judged.select("msg_id", "received_at", "mqtt_topic", "payload", "reject_reason")
    folder = S.write_rejects(full, new_work_dir(spark, "rejects"))
    return S.read_rejects(spark, folder, full.schema).select("msg_id", "received_at", "mqtt_topic", "payload",
                                                "reject_reason")


def sensor_daily_quality(spark: SparkSession, root: str) -> DataFrame:
    return Q.sensor_daily_quality(I.judged_messages(spark, root))


def sensor_neighbour_level(spark: SparkSession, root: str) -> DataFrame:
    return Q.sensor_neighbour_level(I.valid_messages(spark, root))


def sensor_message_loss(spark: SparkSession, root: str) -> DataFrame:
    return Q.message_loss(I.judged_messages(spark, root))


def approx_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_active_sensors(I.judged_messages(spark, root))


def sensor_longest_gap(spark: SparkSession, root: str) -> DataFrame:
    return Q.sensor_longest_gap(I.valid_messages(spark, root))
