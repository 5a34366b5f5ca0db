"""A manifest of a dataset as a hash tree, and for each row the proof that it belongs to it.

Rows are the leaves, in order within their group. Every 8 neighbours become the digest of their
digests, until one remains for the group; the groups' digests likewise become the root. A parent's
children are spread into one column a place, so its digest is that of all columns together, and
what a child needs to prove its place are the columns beside its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.relational import global_row_number
from orchard.session import materialize

FANOUT = 8
#: Consecutive rows that share a key when rows are joined to their group.
BLOCK = 1000
SLOTS = [f"slot{k}" for k in range(FANOUT)]


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row's values: each as its number of UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _joined(slots: list[str]) -> Column:
    return F.concat_ws("", *[F.col(f"{s}.digest") for s in slots])


def _parents(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes`` (group, place, size, node), with their children in slot columns."""
    slot = F.col("place") % FANOUT
    spread = [F.first(F.when(slot == k, F.col("node")), ignorenulls=True).alias(s) for k, s in enumerate(SLOTS)]
    return nodes.groupBy("group", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.ceil(F.max("size") / FANOUT).alias("size"), *spread)


def _children(parents: DataFrame) -> DataFrame:
    """The nodes below ``parents``, each with its own siblings in front of the parent's ``path``."""
    kept = [F.struct(
        (F.col("place") * FANOUT + k).alias("place"), F.col(s).alias("node"),
        F.struct(_joined(SLOTS[:k]).alias("before"), _joined(SLOTS[k + 1 :]).alias("after")).alias("beside"),
    ) for k, s in enumerate(SLOTS)]
    return parents.select("group", "top", "path", F.explode(F.array(*kept)).alias("child")).where("child.node is not null").select(
        "group", "top", "child.place", "child.node", F.concat(F.array("child.beside"), "path").alias("path"))


def hash_trees(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The ``top`` of each group's tree, and all levels of parents from the lowest.

    ``nodes`` has rows (group, place, size, node): places count from 0 in a group of ``size`` nodes,
    and node is a struct with a ``digest``. Each level is stored and has an eighth of the rows of
    the one below. A group of a single node is its own top.
    """
    top = lambda: nodes.where("size = 1").select("group", F.col("node.digest").alias("top"))
    tops, levels = top(), []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(materialize(_parents(nodes.where("size > 1"))))
        nodes = levels[-1].select("group", "place", "size", F.struct(F.sha2(_joined(SLOTS), 256).alias("digest")).alias("node"))
        tops, most = tops.union(top()), -(-most // FANOUT)
    return tops, levels


def prove_nodes(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each lowest node (group, node) with its group's ``top`` and its ``path``: the siblings of every level.

    ``above`` has the ``top`` of each group and the ``path`` that leads on from it. Paths are handed
    down level by level, so a path is joined to one parent row for eight nodes, never to each of them.
    """
    known = None
    for parents in reversed(levels):
        reached = parents.where("size = 1").join(above, "group")
        if known is not None:
            reached = reached.unionByName(parents.where("size > 1").join(known.drop("node"), ["group", "place"]))
        known = _children(reached)
    alone = nodes.where("size = 1").join(above, "group").select("group", "top", "node", "path")
    return alone if known is None else alone.unionByName(known.drop("place"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows (group, node) with their ``place`` in the group and its ``size``; no group passes through one task.

    A group's first rank and size are joined to its rows in blocks, so that no key has more rows than a block.
    """
    ranked = global_row_number(rows, [F.col("group"), *[F.col(f"node.{c}") for c in order]])
    extent = ranked.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    block = lambda rank: F.floor(rank / BLOCK)
    blocks = F.sequence(block(F.col("first")), block(F.col("first") + F.col("size") - 1))
    return ranked.withColumn("block", block(F.col("rank"))).join(materialize(extent.withColumn("block", F.explode(blocks))), ["group", "block"]).select(
        "group", (F.col("rank") - F.col("first")).alias("place"), "size", "node")


def build_manifest(leaves: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """The rows of ``leaves`` with ``subroot`` (of their group), ``root`` and ``path``.

    ``path`` lists, level by level up to the root, the digests before and after the row's own side.
    Groups are ordered by their UTF-8 bytes, null first; rows of a group by id, null first, and then
    by leaf, so that repeated ids have a fixed order too. Equal rows are leaves each. An empty table
    gives no rows. Columns of ``leaves`` stay, unless they are named like the new ones.
    """
    stored = materialize(leaves.drop("subroot", "root", "path"))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    others = F.struct(*[F.col(c) for c in stored.columns if c not in (id_col, leaf_col)])
    node = F.struct(F.col(leaf_col).alias("digest"), F.col(id_col).alias("id"), others.alias("others"))
    nodes = _numbered(stored.select(group.alias("group"), node.alias("node")), ["id", "digest"])
    tops, levels = hash_trees(nodes)
    groups = _numbered(tops.select(F.lit("").alias("group"), F.struct(F.col("top").alias("digest"), F.col("group").alias("id")).alias("node")), ["id"])
    root, upper = hash_trees(groups)
    end = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    above = materialize(prove_nodes(groups, upper, root.select("group", "top", end)).select(
        F.col("node.id").alias("group"), F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path"))
    return prove_nodes(nodes, levels, above).select(
        F.col("node.id").alias(id_col), F.col("node.digest").alias(leaf_col), "node.others.*", "top.subroot", "top.root", "path")


def verify_received(docs: DataFrame, received_col: str, text_col: str = "text", id_col: str = "doc_id", group_col: str = "lang",
                    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Check received texts against the manifest of the documents that were sent.

    One row per document: its id, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` as sent, and
    the ``folded_root`` to which the document leads with the text of ``received_col`` in place of its
    own. It is ``verified`` if that is the root. Null and empty texts have digests of their own, long
    texts are read whole, and columns that are not among ``fields`` are ignored.
    """
    as_received = [F.col(received_col if f == text_col else f) for f in fields]
    leaves = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_digest([F.col(f) for f in fields]).alias("leaf"),
        F.when(F.col(received_col).eqNullSafe(F.col(text_col)), None).otherwise(leaf_digest(as_received)).alias("received"))
    folded = folded_root(F.coalesce("received", "leaf"), F.col("path"))
    return build_manifest(leaves, "group", "id", "leaf").select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
