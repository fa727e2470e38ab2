"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of
its leaves. A query walks the tree best bin first: a priority queue holds the
branches not taken, by the inner product of their centre with the query, and
yields leaves in the order of promise. How many leaves a query visits is widened
until sample queries find the wanted share of their true neighbours.

Queries travel to the main branches of the tree, not to single leaves: one row a
branch with the leaves to visit there. A large branch is split into blocks, which
many tasks compare at once.

Null or zero vectors, and those holding null or non-finite components or of
another length than most, take no part. Of repeated ids one row counts. Ties go
to the smaller id; with few vectors, all are returned. Empty tables give nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundfield.llm.storage import read_table, store

#: Vectors that the tree is fitted on, at most about so many; every vector is indexed.
SAMPLE_ROWS = 20_000
BRANCHES, LEAF_ROWS = 8, 48
WANTED_RECALL = 0.96
#: Components of the rows of a branch, and of the queries visiting it, that one task holds at once.
BLOCK_VALUES = 1 << 21
#: Scores that a task computes before it picks the best of them.
SCORES = 1 << 22


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = _nearest(x, centres)
        count = np.bincount(near, minlength=k)
        order = np.argsort(near, kind="stable")
        some = np.flatnonzero(count)
        centres[some] = np.add.reduceat(x[order], (np.cumsum(count) - count)[some]) / count[some, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)


@dataclass
class Tree:
    """Inner nodes hold their children's centres and numbers; negative numbers are leaves (~leaf)."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    #: The main branch that each leaf hangs from.
    branches: list[int] = field(default_factory=list)

    @property
    def leaves(self) -> int:
        return len(self.branches)

    @classmethod
    def fit(cls, x: np.ndarray) -> Tree:
        tree, rng = cls(), np.random.default_rng(11)

        def grow(rows: np.ndarray, branch: int | None = None) -> int:
            near = None
            if len(rows) > LEAF_ROWS:
                centres = _k_means(x[rows].copy(), BRANCHES, rng)
                near = _nearest(x[rows], centres)
            if near is None or np.bincount(near).max() == len(rows):
                tree.branches.append(branch or 0)
                return ~(tree.leaves - 1)
            at = len(tree.centres)
            kept = np.unique(near)
            tree.centres.append(centres[kept])
            tree.children.append([])
            tree.children[at] = [grow(rows[near == k], i if branch is None else branch) for i, k in enumerate(kept)]
            return at

        grow(np.arange(len(x)))
        return tree

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        node = np.full(len(x), 0 if self.centres else -1)
        while (inner := node >= 0).any():
            for at in np.unique(node[inner]):
                rows = np.flatnonzero(node == at)
                node[rows] = np.array(self.children[at])[_nearest(x[rows], self.centres[at])]
        return ~node

    def visits(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` most promising leaves, best bin first."""
        queue, found = [(0.0, 0 if self.centres else -1)], []
        while queue and len(found) < count:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                continue
            for score, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                heapq.heappush(queue, (-score, child))
        return found

    def calibrate(self, x: np.ndarray, k: int, recall: float) -> int:
        """Leaves to visit so that vectors of the sample find this share of their k nearest in it."""
        queries = x[:: max(1, len(x) // 200)]
        leaf = self.leaf_of(x)
        turns = []
        for query, scores in zip(queries, queries @ x.T):
            turn = np.empty(self.leaves, np.int64)
            turn[self.visits(query, self.leaves)] = np.arange(1, self.leaves + 1)
            turns.append(turn[leaf[np.argsort(-scores, kind="stable")[: k + 1]]])
        return int(np.quantile(np.concatenate(turns), recall, method="higher"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _file(tree):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = tree.value.leaf_of(_matrix(batch["vector"])).astype(np.int64)
                yield batch.append_column("leaf", pa.array(leaf)).append_column("branch", pa.array(np.array(tree.value.branches)[leaf], pa.int64()))
    return file


def _visit(tree, visits: int):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches = np.array(tree.value.branches)
        for batch in batches:
            if not len(batch):
                continue
            row, branch, leaves = [], [], []
            for i, query in enumerate(_matrix(batch["vector"])):
                found = np.array(tree.value.visits(query, visits))
                for at in np.unique(branches[found]).tolist():
                    row.append(i)
                    branch.append(at)
                    leaves.append(found[branches[found] == at])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(branch, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))],
                                             names=["vec_id", "vector", "branch", "leaves"])
    return visit


def _first_copies(vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows but for those with ``count`` equal ones before them, which win every tie."""
    same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(same, kind="stable")
    turn = np.arange(len(same)) - np.searchsorted(same[order], same[order])
    return np.sort(order[turn < count])


def _best(k: int):
    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0),) * 3]
        if len(queries) and len(rows):
            rows = rows.sort_by("vec_id").combine_chunks()
            x = _matrix(rows["vector"].combine_chunks())
            kept = _first_copies(x, k + 1)
            x, ids, leaf = x[kept], rows["vec_id"].to_numpy()[kept], rows["leaf"].to_numpy()[kept]
            members = {at: np.flatnonzero(leaf == at) for at in np.unique(leaf).tolist()}
            longest = np.sqrt((x * x).sum(1).max())
            step = max(1, SCORES // len(ids))
            for at in range(0, len(queries), step):
                out.append(_best_of(queries.slice(at, step), x, ids, members, longest, k))
        return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])
    return best


def _best_of(queries: pa.Table, x: np.ndarray, ids: np.ndarray, members: dict[int, np.ndarray], longest: float, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of the leaves that each query visits; ``x`` is in the order of ``ids``."""
    own, y = queries["vec_id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
    leaves = queries["leaves"].combine_chunks()
    visitor, visited = leaves.value_parent_indices().to_numpy(), leaves.flatten().to_numpy()
    order = np.argsort(visited, kind="stable")
    visitor, visited = visitor[order], visited[order]
    scores = np.full((len(own), len(ids)), -np.inf)
    for leaf, rows in members.items():
        who = visitor[slice(*np.searchsorted(visited, [leaf, leaf + 1]))]
        scores[who[:, None], rows] = y[who] @ x[rows].T
    scores[own[:, None] == ids] = -np.inf
    bar = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
    # Matrix products round equal rows differently, so whatever is as good as the last one is summed anew.
    slack = np.nan_to_num(np.sqrt((y * y).sum(1)) * longest * 1e-12, posinf=0)
    query, row = np.nonzero((scores >= (bar - slack)[:, None]) & (scores > -np.inf))
    score = (y[query] * x[row]).sum(1)
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return own[query[kept]], ids[row[kept]], score[kept]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = WANTED_RECALL) -> DataFrame:
    """``vectors(vec_id, embedding)``, ``queries(vec_id)`` -> ``query_id, rank, vec_id, score``, by inner product.

    Queries are ids among the vectors; a query never finds itself.
    """
    context = vectors.sparkSession.sparkContext
    sound = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
             .where("vec_id IS NOT NULL AND vector IS NOT NULL")
             .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))
    common = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], empty)
    sound = store(sound.where(F.size("vector") == common["width"]).dropDuplicates(["vec_id"]), "vectors")
    share = SAMPLE_ROWS / max(1, sound.count())
    sample = sound.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, round(share * 1_000_000))).orderBy("vec_id").select("vector").toArrow()
    x = _matrix(sample["vector"].combine_chunks()) if len(sample) else np.zeros((1, common["width"]))
    fitted = Tree.fit(x)
    visits = fitted.calibrate(x, k, recall)
    tree = context.broadcast(fitted)

    filed = store(sound.mapInArrow(_file(tree), "vec_id long, vector array<double>, leaf long, branch long"), "filed")
    asked = store(sound.join(queries.select("vec_id").distinct(), "vec_id").mapInArrow(
        _visit(tree, visits), "vec_id long, vector array<double>, branch long, leaves array<long>"), "asked")
    blocks = F.ceil(F.col("n") * common["width"] / BLOCK_VALUES)
    row_blocks = filed.groupBy("branch").agg(F.count("*").alias("n")).select("branch", blocks.alias("row_blocks"))
    query_blocks = asked.groupBy("branch").agg(F.count("*").alias("n")).select("branch", blocks.alias("query_blocks"))
    sizes = row_blocks.join(query_blocks, "branch")
    number = F.xxhash64("vec_id")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own kind, met by every block of the other."""
        return (rows.join(F.broadcast(sizes), "branch").withColumn(own[:-1], F.pmod(number, F.col(own)))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    keys = ["branch", "row_block", "query_block"]
    found = (dealt(asked, "query_blocks", "row_blocks").select(*keys, "vec_id", "vector", "leaves").groupBy(*keys)
             .cogroup(dealt(filed, "row_blocks", "query_blocks").select(*keys, "vec_id", "vector", "leaf").groupBy(*keys))
             .applyInArrow(_best(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
