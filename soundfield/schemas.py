"""Shapes shared by the operators: wire schemas, key columns and report schemas."""

from __future__ import annotations

from pyspark.sql import types as T

#: The reporting key: a place and the two band labels of the reading.
PLACE = ["poi_id", "poi_name", "poi_lat", "poi_lon"]
REPORT_KEY = PLACE + ["noise_level", "time_of_day"]
#: One peak row per reporting key, flag and instant.
PEAK_KEY = REPORT_KEY + ["exceeded", "ts"]
#: Identity of a reading for deduplication: position, level and instant.
READING_IDENTITY = ["lat", "lon", "db", "ts"]
#: Arrival order of topic records.
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]

POI_STRUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("name", T.StringType()),
])
POI_ARRAY = T.ArrayType(POI_STRUCT)

#: Raw topic record as replayed from a broker.
TOPIC_RECORD = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("kafka_key", T.StringType()),
    T.StructField("kafka_value", T.StringType()),
])

GATEWAY_MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("mqtt_topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

ENTITY_POSITION = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("tick", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

#: A numbered line of a sensor trace file.
TRACE_LINE = T.StructType([
    T.StructField("trace_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CORRUPT = "_corrupt_record"


def _text_fields(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names] +
                        [T.StructField(CORRUPT, T.StringType())])


#: Sensor payload fields read as text; numbers are parsed afterwards so that
#: quoted numbers and junk can be told apart without failing the record.
SENSOR_WIRE = _text_fields(["Node_ID", "Seq #", "Latitude", "Longitude", "Noise", "Def Route"])
#: The fields of a sensor message that count only as JSON numbers.
SENSOR_NUMBERS = T.StructType([T.StructField("Seq #", T.LongType()), T.StructField("Latitude", T.DoubleType()),
                               T.StructField("Longitude", T.DoubleType())])
#: Reading record of either producer dialect, fields as text.
READING_WIRE = _text_fields(["x", "y", "value", "exceeded", "timestamp"])
#: Enriched record, fields as text, those of its places too.
ENRICHED_WIRE = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("exceeded", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("pointOfInterest", T.ArrayType(T.StructType(
        [T.StructField(name, T.StringType()) for name in ("id", "lat", "lon", "name")]))),
    T.StructField("noiseLevel", T.StringType()),
    T.StructField("timeOfTheDay", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

_REPORT_HEAD = [
    T.StructField("poi_id", T.LongType()), T.StructField("poi_name", T.StringType()),
    T.StructField("poi_lat", T.DoubleType()), T.StructField("poi_lon", T.DoubleType()),
    T.StructField("noise_level", T.StringType()), T.StructField("time_of_day", T.StringType()),
]
_MEAN = [T.StructField("avg_db", T.DoubleType()), T.StructField("n_peaks", T.LongType())]

#: One row of the peak view.
PEAK_VIEW = T.StructType(_REPORT_HEAD + [
    T.StructField("exceeded", T.BooleanType()), T.StructField("ts", T.TimestampType()),
    T.StructField("peak_db", T.DoubleType()), T.StructField("n_events", T.LongType()),
])
HOURLY_REPORT = T.StructType(_REPORT_HEAD + [
    T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())] + _MEAN)
DAILY_REPORT = T.StructType(_REPORT_HEAD + [T.StructField("date", T.DateType())] + _MEAN)
WEEKLY_REPORT = T.StructType(_REPORT_HEAD + [
    T.StructField("iso_year", T.IntegerType()), T.StructField("iso_week", T.IntegerType())] + _MEAN)
LOUDEST_REPORT = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("poi_id", T.LongType()),
    T.StructField("poi_name", T.StringType()), T.StructField("poi_lat", T.DoubleType()),
    T.StructField("poi_lon", T.DoubleType())] + _MEAN)
QUIET_REPORT = T.StructType([
    T.StructField("poi_id", T.LongType()), T.StructField("poi_name", T.StringType()),
    T.StructField("db", T.DoubleType()), T.StructField("quiet_seconds", T.LongType())])
WINDOW_REPORT = T.StructType(_REPORT_HEAD + [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType())] + _MEAN)

#: Labels used when nothing matches.
DEFAULT_NOISE_LEVEL = "Extremely loud"
DEFAULT_TIME_OF_DAY = "None"
UNKNOWN_PLACE = (0, 0.0, 0.0, "UNKNOWN")
