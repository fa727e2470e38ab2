"""Decoding and encoding of the JSON carried by sensor messages and topic records.

Payloads are parsed once with a fixed schema whose fields are all text, plus a
corrupt-record column that marks input that is not a complete JSON object.
Numbers are then read from the text with built-in expressions, which accepts
quoted numbers and turns junk into nulls without failing the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundfield.functions.calendar import epoch_ms, ts_from_epoch_ms
from soundfield.functions.geo import locality_key
from soundfield.functions.numeric import parse_decimal_text, parse_flag, parse_integer_text
from soundfield.schemas import CORRUPT, ENRICHED_WIRE, READING_WIRE, SENSOR_NUMBERS, SENSOR_WIRE

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _parse(text: Column, schema) -> Column:
    """The parsed document as a column to select under one name.

    It is produced through a one-element ``explode``: filters on parsed fields
    cannot be pushed beneath a generator, so the optimizer does not copy the
    parse into a filter below the projection, and each record's JSON is
    parsed exactly once (pushed down, it was parsed twice and decoding took
    about 2.5 times as long)."""
    return F.explode(F.array(F.from_json(text, schema, _PARSE_OPTIONS)))


def _readable(parsed: Column) -> Column:
    """True when the text was a complete JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def decode_sensor_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse gateway MQTT payloads into typed sensor fields.

    Input: ``msg_id, received_at, payload``. One row out per row in. Field names
    match exactly. Sequence numbers and coordinates must be JSON numbers; ``db`` is Noise as a number or as text that reads fully as a
    number. ``malformed`` marks a payload that is not a complete JSON object, or
    a Noise that is present, not null, not empty and still not a number.
    Messages carry no time, so ``ts`` is the arrival time. Columns named in
    ``keep`` are passed through unchanged.
    """
    p = _parse(F.col("payload"), SENSOR_WIRE)
    extra = [c for c in keep if c not in ("msg_id", "received_at")]
    numbers = F.from_json("payload", SENSOR_NUMBERS, {"mode": "PERMISSIVE"})
    parsed = messages.select("msg_id", "received_at", *extra, p.alias("p"), F.explode(F.array(numbers)).alias("n"))
    noise = F.col("p")["Noise"]
    db = parse_decimal_text(noise)
    ok = _readable(F.col("p"))
    return parsed.select(
        F.col("msg_id"),
        F.col("p")["Node_ID"].alias("sensor_id"),
        F.when(ok, F.col("n")["Seq #"]).alias("seq"),
        F.col("received_at").alias("ts"),
        F.when(ok, F.col("n")["Latitude"]).alias("lat"),
        F.when(ok, F.col("n")["Longitude"]).alias("lon"),
        db.alias("db"),
        F.col("p")["Def Route"].alias("route"),
        (~F.coalesce(ok, F.lit(False)) |
         (noise.isNotNull() & (noise != F.lit("")) & db.isNull())).alias("malformed"),
        *keep,
    )


def stamp_event_time(records: DataFrame) -> DataFrame:
    """Give each readable reading record an event time.

    The record's own ``timestamp`` (epoch ms, number or decimal text) wins; when
    it is missing or out of range the arrival time ``kafka_ts`` stands in, never the wall clock,
    so replays agree. Records whose value is not a JSON object are left out.
    """
    p = _parse(F.col("kafka_value"), READING_WIRE)
    parsed = records.select("kafka_partition", "kafka_offset", "kafka_ts", p.alias("p"))
    event_ts = ts_from_epoch_ms(parse_integer_text(F.col("p")["timestamp"]))
    return (parsed.filter(_readable(F.col("p")))
            .select("kafka_partition", "kafka_offset",
                    F.coalesce(event_ts, F.col("kafka_ts")).alias("ts"),
                    F.when(event_ts.isNotNull(), F.lit("record"))
                     .otherwise(F.lit("arrival")).alias("stamped_from")))


def decode_readings(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse reading records of both producer dialects.

    Gateway dialect: compact, ``exceeded`` as text, ``timestamp`` a number.
    Simulator dialect: pretty-printed, ``exceeded`` a boolean, ``timestamp`` text.
    ``x`` is latitude, ``y`` longitude and ``value`` decibels. A value that is not
    a complete JSON object gives nulls and ``malformed = true``. Columns named in
    ``keep`` are passed through unchanged.
    """
    p = _parse(F.col("kafka_value"), READING_WIRE)
    ok = F.coalesce(_readable(F.col("p")), F.lit(False))

    def field(expr: Column) -> Column:
        return F.when(ok, expr)

    return records.select("kafka_partition", "kafka_offset", "kafka_ts", "kafka_key",
                          *keep, p.alias("p")).select(
        "kafka_partition", "kafka_offset", "kafka_key",
        field(parse_decimal_text(F.col("p")["x"])).alias("lat"),
        field(parse_decimal_text(F.col("p")["y"])).alias("lon"),
        field(parse_decimal_text(F.col("p")["value"])).alias("db"),
        field(parse_flag(F.col("p")["exceeded"])).alias("exceeded"),
        field(ts_from_epoch_ms(parse_integer_text(F.col("p")["timestamp"]))).alias("ts"),
        (~ok).alias("malformed"),
        "kafka_ts", *keep,
    )


def reading_value(lat: Column, lon: Column, db: Column, exceeded: Column, ts: Column,
                  dialect: str = "gateway") -> Column:
    """JSON text of a reading in the gateway dialect (epoch ms as a number) or the
    simulator dialect (epoch ms as text)."""
    millis = epoch_ms(ts)
    stamp = millis.cast("string") if dialect == "simulator" else millis
    return F.to_json(F.struct(lat.alias("x"), lon.alias("y"), db.alias("value"),
                              exceeded.alias("exceeded"), stamp.alias("timestamp")),
                     {"ignoreNullFields": "false"})


def encode_readings(readings: DataFrame, id_cols: list[str] | tuple[str, ...] = ("msg_id",),
                    dialect: str = "gateway") -> DataFrame:
    """Readings (``lat, lon, db, exceeded, ts``) as topic records: the locality key
    of the position and the JSON value. ``decode_readings`` undoes it."""
    return readings.select(
        *id_cols,
        locality_key(F.col("lat"), F.col("lon")).alias("key"),
        reading_value(F.col("lat"), F.col("lon"), F.col("db"), F.col("exceeded"),
                      F.col("ts"), dialect).alias("value"),
    )


def gateway_records(readings: DataFrame) -> DataFrame:
    """Keyed gateway readings as records to publish, identified by their message."""
    value = reading_value(F.col("lat"), F.col("lon"), F.col("db"), F.col("exceeded"), F.col("ts"))
    return readings.select(F.lit(None).cast("int").alias("source_partition"), F.col("msg_id").alias("source_offset"),
                           "key", value.alias("value"))


def _place(place: Column) -> Column:
    """A place read from text fields, so that quoted numbers count; a null element stays null."""
    typed = F.struct(parse_integer_text(place["id"]).alias("id"), parse_decimal_text(place["lat"]).alias("lat"),
                     parse_decimal_text(place["lon"]).alias("lon"), place["name"].alias("name"))
    return F.when(place.isNotNull(), typed)


def decode_enriched(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse enriched topic records into typed readings with their place list.

    Records whose value is null or not a complete JSON object are left out. The
    place list keeps its order; null stays null and empty stays empty. Columns
    named in ``keep`` are passed through unchanged.
    """
    p = _parse(F.col("kafka_value"), ENRICHED_WIRE)
    parsed = records.select("kafka_partition", "kafka_offset", "kafka_ts", *keep, p.alias("p"))
    return parsed.filter(_readable(F.col("p"))).select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        parse_decimal_text(F.col("p")["latitude"]).alias("lat"),
        parse_decimal_text(F.col("p")["longitude"]).alias("lon"),
        parse_decimal_text(F.col("p")["db"]).alias("db"),
        parse_flag(F.col("p")["exceeded"]).alias("exceeded"),
        ts_from_epoch_ms(parse_integer_text(F.col("p")["timestamp"])).alias("ts"),
        F.transform(F.col("p")["pointOfInterest"], _place).alias("pois"),
        F.col("p")["noiseLevel"].alias("noise_level"),
        F.col("p")["timeOfTheDay"].alias("time_of_day"),
        *keep,
    )


def enriched_value(df: DataFrame | None = None) -> Column:
    """JSON text of an enriched reading with its nested place list."""
    return F.to_json(F.struct(
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.col("db"),
        F.col("exceeded"), epoch_ms(F.col("ts")).alias("timestamp"),
        F.col("pois").alias("pointOfInterest"),
        F.col("noise_level").alias("noiseLevel"), F.col("time_of_day").alias("timeOfTheDay"),
    ), {"ignoreNullFields": "false"})


def encode_enriched(enriched: DataFrame) -> DataFrame:
    """Enriched readings as topic records, keeping the incoming key and identity."""
    return enriched.select("kafka_partition", "kafka_offset", "kafka_key",
                           enriched_value().alias("value"))


def geo_key(readings: DataFrame) -> DataFrame:
    """Add the locality key of ``lat, lon`` as ``key``; rows without a position
    are left out."""
    return (readings.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .withColumn("key", locality_key(F.col("lat"), F.col("lon"))))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of reading feeds by column name; columns one feed lacks are null.
    Every row is kept, as when two producers write to one topic."""
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed, allowMissingColumns=True)
    return merged
