"""Window starts computed before reading agree with those computed from the rows."""

from __future__ import annotations

import datetime as dt

from soundfield.streaming import reports


def test_window_starts_agree(spark):
    # around midnight, a week's end and a repeated hour of local time
    instants = [dt.datetime(2026, 1, 4, 23, 59, 59, 999999, dt.timezone.utc), dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc),
                dt.datetime(2025, 10, 26, 1, 30, tzinfo=dt.timezone.utc), dt.datetime(1969, 12, 30, 5, tzinfo=dt.timezone.utc)]
    rows = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    for kind in reports.WINDOWS:
        starts = rows.select("ts", reports._window_start(kind).cast("long").alias("start")).collect()
        assert [r["start"] for r in starts] == [int(reports._window_holding(t, kind).timestamp()) for t in instants]
