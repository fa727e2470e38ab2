"""Conditioning across micro-batches: late sensors, missing positions, long silences."""

from __future__ import annotations

import datetime as dt

import pytest

from soundfield.operators.condition import condition_sensor_readings
from soundfield.streaming.condition import ConditionStream

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
MESSAGES = "msg_id long, sensor_id string, seq long, ts timestamp, lat double, lon double, db double"


def _messages(sensor, first: int, count: int, start_hours: float = 0.0):
    """Made-up messages, one a minute; every seventh lacks its latitude."""
    return [(first + i, sensor, i, START + dt.timedelta(hours=start_hours, minutes=i),
             None if i % 7 == 3 else 45.0 + i / 1000, 9.0, 40.0 + (i * 13) % 25) for i in range(count)]


@pytest.mark.parametrize("batches", [
    [_messages("a", 0, 40, 1), _messages("b", 100, 20)],
    [_messages("a", 0, 9), _messages("a", 100, 8, 1), _messages(None, 200, 20), _messages("a", 300, 5, 2)],
    [_messages("a", 0, 12), _messages("b", 100, 3, 500), _messages("a", 200, 9, 1000), _messages("b", 300, 20, 1500),
     _messages("b", 400, 2, 1501), _messages("a", 500, 16, 2000)],
], ids=["a sensor an hour behind", "short batches", "sensors silent for weeks, twice"])
def test_batches_equal_one_run_over_all_messages(spark, tmp_path, batches):
    job = ConditionStream(spark, str(tmp_path))
    for batch_id, rows in enumerate(batches):
        job.process(spark.createDataFrame(rows, MESSAGES), batch_id)
        if batch_id == 1:
            job.process(spark.createDataFrame(rows, MESSAGES), batch_id)  # a retried batch
    every = spark.createDataFrame([row for rows in batches for row in rows], MESSAGES)
    want = condition_sensor_readings(every).select(*job.readings().columns)
    assert want.count() > 0
    assert sorted(job.readings().collect()) == sorted(want.collect())
