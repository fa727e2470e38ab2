"""Lost messages counted from gaps in a sensor's message counter."""

from __future__ import annotations

import datetime as dt

from soundfield.operators.quality import message_loss
from soundfield.plans import gateway
from soundfield.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root, duck


def test_gaps_wraps_repeats_and_restarts(spark):
    noon = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    # counter value and minute of each message
    sent = {"gap": [(5, 0), (6, 1), (9, 2)], "wrap": [(65534, 0), (1, 3)], "repeat": [(7, 0), (7, 15), (8, 16)], "late": [(1, 0), (3, 1), (2, 4)],
            "restart": [(900, 0), (0, 1), (1, 2)], "silence": [(1, 0), (4, 16)], "far": [(1, 0), (61, 1), (122, 2)], "midnight": [(1, 719), (4, 721)]}
    rows = [(s, 100 * i + j, seq, noon + dt.timedelta(minutes=minute)) for i, (s, all_) in enumerate(sent.items()) for j, (seq, minute) in enumerate(all_)]
    rows += [(None, 900, 1, noon), ("gap", 901, None, noon), ("gap", 902, 65536, noon)]
    found = message_loss(spark.createDataFrame(rows, "sensor_id string, msg_id long, seq long, ts timestamp")).collect()
    counts = {(r["sensor_id"], r["date"].day): (r["received"], r["lost"]) for r in found}
    assert counts == {("gap", 1): (3, 2), ("wrap", 1): (2, 2), ("repeat", 1): (2, 0), ("late", 1): (3, 0), ("restart", 1): (3, 0),
                      ("silence", 1): (2, 0), ("far", 1): (3, 59), ("midnight", 1): (1, 2), ("midnight", 2): (1, 0)}


def test_message_loss_matches_sql(spark):
    root = data_root("sf0.001")
    found = gateway.sensor_message_loss(spark, root)
    assert diff(spark_rows(found, found.columns), duck_rows(duck(root), REFERENCE_SQL["sensor_message_loss"], found.columns)) == ([], [])
