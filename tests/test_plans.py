"""Plan shapes: spatial joins are equi-joins, no Python on the batch data path,
filters and column pruning reach the scans."""

from __future__ import annotations

from soundfield.plans import gateway, simulation, topic
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_joins_are_equi_joins(spark):
    root = data_root("sf0.001")
    for df in (topic.enrich_readings(spark, root), simulation.noise_exposure(spark, root)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_in_batch_reports(spark):
    root = data_root("sf0.001")
    for df in (topic.hourly_average(spark, root), topic.readings_to_hourly_report(spark, root),
               gateway.smooth_leading(spark, root), simulation.smooth_trailing(spark, root)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns(spark):
    root = data_root("sf0.001")
    plan = _plan(topic.classify_noise(spark, root))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,kafka_value:string>" in plan


def test_streak_window_is_bounded_by_week(spark):
    # the run numbering sees at most one place-week (168 hours) per window
    # partition, whatever share of the traffic one place carries
    plan = _plan(topic.place_exceedance_streaks(spark, data_root("sf0.001")))
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window ", "+- Window ", ":- Window "))]
    assert windows
    for line in windows:
        partition_spec = line.split("], [")[-2]
        assert "iso_year" in partition_spec and "iso_week" in partition_spec and "poi_id" in partition_spec
