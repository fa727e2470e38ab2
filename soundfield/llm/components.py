"""Connected components of an undirected graph of any size.

Tasks first contract their own links with union-find; what remains is joined
across tasks by star rounds, in which every node hooks onto its smallest
neighbour, so links are only ever grouped by partial aggregation and joins.
If few links remain, one more task contracts them all instead: a round has
several joins, which cost the driver more than so few links are worth.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundfield.llm.storage import store

#: Links that one task contracts at most, in some 50 MB.
FEW_LINKS = 200_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if find(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([parent[x] for x in nodes], pa.int64())],
                                     names=["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """``links(node, root)`` in any direction -> ``(node, root)``, root being the component's smallest node.

    The smallest node itself has no row.
    """
    stars = store(links.mapInArrow(_contract, "node long, root long"), "components")
    if stars.count() <= FEW_LINKS:
        return store(stars.coalesce(1).mapInArrow(_contract, "node long, root long"), "components")
    seen = None
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        # large star: neighbours above a node hook onto the node's smallest neighbour
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct()
        # small star: a node and its smaller neighbours hook onto the smallest of them
        low = large.groupBy("node").agg(F.min("root").alias("least"))
        joined = large.join(low, "node")
        stars = store(joined.select(F.col("root").alias("node"), F.col("least").alias("root"))
                      .union(low.select("node", F.col("least").alias("root")))
                      .where("node != root").distinct(), "components")
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == seen:
            return stars
        seen = state
