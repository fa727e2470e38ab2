"""Hash trees with a proof for every row, against a plain computation."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from soundfield.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The last node above ``nodes``, and for each of them the nodes beside its way up."""
    beside, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % 3
            beside[i] += "".join(n for j, n in enumerate(nodes[first: first + 3], first) if j != at)
            place[i] = at // 3
        nodes = [digest("".join(nodes[i: i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """Per document its leaf, group node, root and proof."""
    leaves: dict[str | None, list] = {}
    for row in sorted(rows, key=lambda r: r[0]):
        framed = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
        leaves.setdefault(row[1], []).append((row[0], digest(framed)))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    groups = [climb([leaf for _, leaf in leaves[s]]) for s in order]
    root, above = climb([top for top, _ in groups])
    return {i: (leaf, top, root, digest(own + beside)) for s, (top, inner), beside in zip(order, groups, above) for (i, leaf), own in zip(leaves[s], inner)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 28, None: 1, "": 4, "é": 3, "b": 10}])
def test_proofs_equal_a_plain_computation(spark, sizes):
    rows, at = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            at += 1
            rows.append((at * 7 % 101, source, [None, "en"][at % 2], at if at % 5 else None, [None, "", "é\n x", f"text {at}"][at % 4], 0))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, leaf int").repartition(3)
    received = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.audit(docs.withColumn("received", received), "received").collect()
    want = expected(rows)
    assert len(found) == len(rows)
    changed = {r[0] for r in rows if r[0] % 2 == 0 and r[4] is not None}
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == want[r["doc_id"]]
        assert r["verified"] == (r["folded_root"] == r["root"]) == (r["doc_id"] not in changed)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", None, 1, "t")] * 5, "doc_id long, source string, lang string, n_chars long, text string")
    assert [r["verified"] for r in manifest.audit(docs, "text").collect()] == [True] * 5
    assert manifest.audit(docs.limit(0), "text").count() == 0
