"""Shared fixtures: one local Spark session and DuckDB views over a table folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

INPUT_TABLES = ["gateway_messages", "reading_records", "enriched_records", "poi_sites", "loudness_bands",
                "day_periods", "region_configs", "entity_positions", "trace_lines"]


def data_root(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from soundfield.session import build_session

    scratch = tempfile.mkdtemp(prefix="soundfield-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": scratch,
                                        "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
