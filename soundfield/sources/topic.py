"""Topics: a message broker, or its replay as parquet files with the same columns.

A replay folder holds files with ``kafka_partition, kafka_offset, kafka_ts,
kafka_key, kafka_value``. With a broker (options carrying
``kafka.bootstrap.servers``) the Kafka connector is used; it must be on the
classpath of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.schemas import TOPIC_RECORD


def _is_broker(source) -> bool:
    return isinstance(source, dict) and "kafka.bootstrap.servers" in source


def _from_broker(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("kafka_key"),
                     F.col("value").cast("string").alias("kafka_value"))


def read_topic(spark: SparkSession, source, max_files_per_trigger: int | None = None,
               file_glob: str | None = None) -> DataFrame:
    """A topic as a stream of raw records, from the earliest record, with a fixed
    schema (never inferred). Progress is recorded by the checkpoint of the
    query that consumes it, so a restart resumes without loss or repeat."""
    if _is_broker(source):
        opts = {"startingOffsets": "earliest", **source}
        return _from_broker(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def read_topic_batch(spark: SparkSession, source, file_glob: str | None = None) -> DataFrame:
    """The whole topic as a batch DataFrame."""
    if _is_broker(source):
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **source}
        return _from_broker(spark.read.format("kafka").options(**opts).load())
    reader = spark.read.schema(TOPIC_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def write_topic(records: DataFrame, sink, batch_id: int = 0) -> None:
    """Publish records. To a broker the key and value are sent with the source
    identity as headers; to a replay folder each batch is written under
    ``batch=<batch_id>`` in overwrite mode, so a retried batch is written once."""
    if _is_broker(sink):
        headers = F.array(
            F.struct(F.lit("source_partition").alias("key"),
                     F.col("source_partition").cast("string").cast("binary").alias("value")),
            F.struct(F.lit("source_offset").alias("key"),
                     F.col("source_offset").cast("string").cast("binary").alias("value")))
        (records.select(F.col("key"), F.col("value"), headers.alias("headers"))
         .write.format("kafka").options(**sink).save())
        return
    records.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={int(batch_id)}")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Records published to a replay folder, all batches."""
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)
