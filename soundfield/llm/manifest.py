"""Hash trees over a table, with a proof for every row.

Each row's digest is a leaf. The leaves of a group stand in order, and every
``FANOUT`` consecutive ones are hashed into a parent, until one node is left. The
groups' last nodes, in the order of the groups, are joined the same way up to
one root, which thus stands for the whole table. A row's proof lists the nodes
beside its own on the way up: with them, anyone who holds the root can tell
whether a single row is still what it was.

A level is built by spreading the children of each parent over ``FANOUT``
columns. All columns together give the parent, all but one the siblings of that
one. Every level is a shuffle of a third of the one before, written at once.

Rows equal in group and order stand in the order of their digests; repeated rows
are leaves of their own. Nulls come first and are told apart from empty text. A
group of one row has its leaf as its last node. An empty table has no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundfield.llm.ordering import numbered
from soundfield.llm.storage import store

FANOUT = 3
_SLOTS = [f"child{i}" for i in range(FANOUT)]


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of values framed by their byte counts, so that different rows never run into the same text."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, path: str) -> Column:
    """The root that a leaf leads to with the nodes beside its way up."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The parents of each level above ``nodes(tree, position, members, node)``, with their children in columns."""
    widest, levels = nodes.agg(F.max("members")).first()[0] or 0, []
    while widest > 1:
        slot = F.col("position") % FANOUT
        spread = nodes.where("members > 1").groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position")).agg(
            F.ceil(F.max("members") / FANOUT).alias("members"),
            *[F.first(F.when(slot == i, F.col("node")), ignorenulls=True).alias(c) for i, c in enumerate(_SLOTS)])
        whole = F.sha2(F.concat_ws("", *[F.col(c)["digest"] for c in _SLOTS]), 256)
        nodes = store(spread.withColumn("node", F.struct(whole.alias("digest"))), "hash-tree")
        levels.append(nodes)
        widest = -(-widest // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree, from the levels that hold any."""
    tops = [nodes.where("members = 1").select("tree", F.col("node")["digest"].alias("top")) for nodes in levels]
    return reduce(DataFrame.union, tops)


def _descend(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give each of ``nodes`` what ``above`` holds for its tree, with the nodes beside its own way put before ``path``."""
    given = [c for c in above.columns if c not in ("tree", "path")]
    digests = [F.col(c)["digest"] for c in _SLOTS]
    children = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(c).alias("node"),
                 F.struct(F.concat_ws("", *digests[:i]).alias("left"), F.concat_ws("", *digests[i + 1:]).alias("right")).alias("beside"))
        for i, c in enumerate(_SLOTS)])).alias("child")
    reached = None
    for parents in reversed(levels):
        own = parents.where("members = 1").join(above, "tree").select("tree", "position", *_SLOTS, "path", *given)
        if reached is not None:
            own = own.union(parents.join(reached, ["tree", "position"]).select(own.columns))
        reached = own.select("tree", "position", "path", *given, children).where("child.node IS NOT NULL").select(
            "tree", (F.col("position") * FANOUT + F.col("child.slot")).alias("position"), F.col("child.node").alias("node"),
            F.concat(F.array("child.beside"), "path").alias("path"), *given)
    out = ["node", "path", *given]
    lone = nodes.where("members = 1").join(above, "tree").select(out)
    return lone if reached is None else lone.union(reached.select(out))


def with_proofs(rows: DataFrame, group: str, order: list[str], digest: Column) -> DataFrame:
    """``rows`` -> ``row`` (a struct of their columns), ``leaf, subroot, root`` and ``path``.

    ``path`` lists, from the leaf to the root, the nodes to the left and right of
    the way as joined hexadecimal digests.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.struct(digest.alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).alias("node"))
    leaves = numbered(leaves, ["tree"], [*[f"node.row.`{c}`" for c in order], "node.digest"])
    levels = _climb(leaves)

    groups = _tops([leaves, *levels]).select(F.lit("").alias("all"), F.struct(F.col("top").alias("digest"), "tree").alias("node"))
    groups = numbered(groups, ["all"], ["node.tree"]).withColumnRenamed("all", "tree")
    upper = _climb(groups)
    root = _tops([groups, *upper]).select("tree", F.col("top").alias("root"), F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    above = store(_descend(groups, upper, root).select("node.tree", F.col("node.digest").alias("subroot"), "root", "path"), "hash-roots")
    return _descend(leaves, levels, above).select("node.row", F.col("node.digest").alias("leaf"), "subroot", "root", "path")


def audit(docs: DataFrame, received: str) -> DataFrame:
    """Prove each document by the text in column ``received``, as it came back from elsewhere.

    ``folded_root`` is where that text leads; it is the root, and ``verified``
    true, only if the text is still the one in the manifest.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "source", row_digest(*fields, "text").alias("digest"), row_digest(*fields, received).alias("received"))
    proofs = with_proofs(rows, "source", ["doc_id"], F.col("digest"))
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return (proofs.withColumn("folded_root", fold(F.col("row.received"), "path"))
            .select("row.doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
