"""Every query with reference SQL returns the same rows as the SQL, on the small
scale tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from soundfield.plans import gateway, outputs, simulation, streams, topic, traces
from soundfield.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root, duck

PLAN_MODULES = [topic, gateway, traces, simulation, outputs, streams]


def plan(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


BATCH = sorted(n for n in REFERENCE_SQL if not n.startswith("stream_"))
STREAM = sorted(n for n in REFERENCE_SQL if n.startswith("stream_"))


def _check(spark, name: str, folder: str):
    root = data_root(folder)
    df = plan(name)(spark, root)
    cols = df.columns
    got, want = spark_rows(df, cols), duck_rows(duck(root), REFERENCE_SQL[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (name, only_spark, only_sql)


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql_on_odd_tables(spark, name):
    _check(spark, name, "odd")


@pytest.mark.parametrize("name", ["hourly_average", "enrich_readings", "smooth_leading", "noise_exposure",
                                  "smooth_trailing", "geo_key", "validate_readings", "loudest_places"])
def test_batch_query_matches_sql_at_small_scale(spark, name):
    _check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", STREAM)
def test_stream_query_matches_sql(spark, name):
    _check(spark, name, "odd")
