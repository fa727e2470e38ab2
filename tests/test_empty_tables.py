"""Every job gives an empty result, not an error, when nothing has arrived yet."""

from __future__ import annotations

import pytest

from soundfield.plans import gateway, outputs, streams, topic
from soundfield.schemas import TOPIC_RECORD
from tests.conftest import INPUT_TABLES, data_root

QUERIES = [outputs.store_peaks, outputs.noise_reports, outputs.read_results, outputs.dashboard_feed, outputs.backfill_daily_report,
           gateway.write_rejects, topic.hourly_against_usual, topic.forecast_place_noise, topic.place_noise_shifts,
           gateway.sensor_message_loss, outputs.dashboard_all_reports, streams.stream_watermark, streams.stream_dedupe, streams.stream_peak,
           streams.stream_hourly_average, streams.stream_weekly_average, streams.stream_loudest_places, streams.stream_quiet_streak,
           streams.stream_reports, streams.stream_running_hourly_average, streams.stream_noise_incidents, streams.reconcile_hourly_report]


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in INPUT_TABLES:
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, nothing, query):
    assert query(spark, nothing).collect() == []


def test_valid_messages_leave_no_rejects(spark, tmp_path):
    payload = '{"Node_ID": "a", "Seq #": 1, "Latitude": 40.0, "Longitude": -4.0, "Noise": 50}'
    spark.sql(f"SELECT 1L msg_id, timestamp'2025-12-20 00:00:00' received_at, 'noise/a' mqtt_topic, '{payload}' payload").write.parquet(f"{tmp_path}/gateway_messages.parquet")
    assert gateway.write_rejects(spark, str(tmp_path)).collect() == []


def test_streamed_readings_without_a_position_are_dropped(spark, tmp_path):
    rows = [(0, i, None, "k", f'{{"latitude": {lat}, "longitude": -4.0, "db": 50.0, "exceeded": false, "timestamp": 1766200000000, '
             '"pointOfInterest": [{"id": 1, "lat": 40.0, "lon": -4.0, "name": "a"}], "noiseLevel": "LOW", "timeOfTheDay": "DAY"}') for i, lat in enumerate(["null", "40.0"])]
    records = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, kafka_key string, kafka_value string")
    records = records.selectExpr("kafka_partition", "kafka_offset", "timestamp'2025-12-20 04:00:00' kafka_ts", "kafka_key", "kafka_value")
    records.select(*TOPIC_RECORD.fieldNames()).coalesce(1).write.parquet(f"{tmp_path}/enriched_records.parquet")
    streamed = streams.stream_dedupe(spark, str(tmp_path)).collect()
    assert [r["kafka_offset"] for r in streamed] == [1]
    assert topic.dedupe_readings(spark, str(tmp_path)).count() == 1
