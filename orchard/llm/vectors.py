"""Near-duplicate vectors by a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random direction; those near a cut
go to both sides. Vectors are compared within leaves, in double precision. Of a leaf only counts
and the links that hold its groups together leave the task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.components import connected_components, local_components
from orchard.llm.sampling import bounded_sample
from orchard.session import materialize

COSINE, TREES, LEAF = 0.9, 8, 1000
#: Vectors from which each cut is learnt at least, and their bytes on the driver at most; every vector is indexed and compared.
PER_CUT, SAMPLE_BYTES = 8, 1 << 26
#: Half the width of the zone around a cut that goes to both sides, in spreads of a linked pair.
#: With 8 trees of 14 levels, about 1 in 1,000 pairs just at the least cosine never meet.
OVERLAP = 0.4
#: How much smaller each level makes a node: by half, but for the zone around its cut.
SHRINK = 1.75
#: Bytes of leaf bits that are compared at once.
BITS_AT_ONCE = 1 << 24


class Forest:
    """Cuts of complete binary trees, node by node from the root, along one random direction a level."""

    def __init__(self, sample: np.ndarray, depth: int, cosine: float, seed: int = 1):
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        self.depth = depth
        self.margin = OVERLAP * math.sqrt((2 - 2 * cosine) / width)
        self.direction = rng.standard_normal((TREES, depth, width))
        self.direction /= np.linalg.norm(self.direction, axis=2, keepdims=True)
        self.cut = np.zeros((TREES, 2**depth - 1))
        for tree in range(TREES):
            along = sample @ self.direction[tree].T
            inside = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                rows = inside.pop(node)
                x = along[rows, (node + 1).bit_length() - 1]
                self.cut[tree, node] = cut = np.median(x) if len(x) else 0.0
                inside[2 * node + 1], inside[2 * node + 2] = rows[x < cut], rows[x >= cut]

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` and the leaves they lie in, over all trees, by row and leaf."""
        rows, codes = [], []
        for tree in range(TREES):
            row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            along = x @ self.direction[tree].T
            for level in range(self.depth):
                off = along[row, level] - self.cut[tree, node]
                left, right = off < self.margin, off >= -self.margin
                row, node = np.r_[row[left], row[right]], np.r_[2 * node[left] + 1, 2 * node[right] + 2]
            rows.append(row)
            codes.append(node + tree * 2 ** (self.depth + 1))
        row, code = np.concatenate(rows), np.concatenate(codes)
        order = np.lexsort((code, row))
        return row[order], code[order]


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _rows_in_leaves(forest: Forest, parts: dict[int, int]):
    """Each vector in each of its leaves. A leaf of several parts is laid out in part x part blocks,
    with a vector at home in its own row of blocks and a guest in its own column."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = forest.leaves(_unit(batch.column("v")))
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(leaf, pa.int32()))
            ids = batch.column("id").to_numpy()
            out = []
            for r, k in zip(row.tolist(), leaf.tolist()):
                n = parts.get(k, 1)
                own = int(ids[r]) % n
                out.append((r, k, own, own, True, True))
                for other in range(n):
                    if other != own:
                        out += [(r, k, own, other, True, False), (r, k, other, own, False, True)]
            for at in range(0, len(out), 5000):
                r, *rest = zip(*out[at : at + 5000])
                take = pa.array(r)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, rest), batch.column("id").take(take), batch.column("n").take(take), batch.column("v").take(take), lists.take(take)],
                    names=["leaf", "i", "j", "home", "guest", "id", "n", "v", "leaves"])

    return spread


def _leaves_before(leaf: int, leaves: pa.ListArray) -> np.ndarray:
    """The leaves before ``leaf`` that each row lies in: a row of 64-bit words, one bit a leaf."""
    row, code = np.repeat(np.arange(len(leaves)), leaves.value_lengths()), leaves.flatten().to_numpy()
    row, code = row[code < leaf], code[code < leaf]
    known, place = np.unique(code, return_inverse=True)
    words = np.zeros((len(leaves), len(known) // 64 + 1), np.uint64)
    np.bitwise_or.at(words, (row, place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    return words


def _compare(cosine: float):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x, ids, n = _unit(table.column("v").combine_chunks()), table.column("id").to_numpy(), table.column("n").to_numpy()
        home, guest = (np.flatnonzero(table.column(c).to_numpy()) for c in ("home", "guest"))
        before = _leaves_before(table.column("leaf")[0].as_py(), table.column("leaves").combine_chunks())
        at_once = max(BITS_AT_ONCE // before[0].nbytes, 1)
        count, a, b = np.zeros(len(ids), np.int64), [], []
        for at in range(0, len(guest), 1000):
            i, j = np.nonzero(x[guest[at : at + 1000]] @ x[home].T >= cosine)
            i, j = guest[at + i], home[j]
            other = ids[i] != ids[j]
            i, j = i[other], j[other]
            a.append(i)
            b.append(j)
            for k in range(0, len(i), at_once):  # a pair counts in the first leaf where it meets
                g, h = i[k : k + at_once], j[k : k + at_once]
                new = ~(before[g] & before[h]).any(1)
                np.add.at(count, g[new], n[h[new]])
        nodes, index = np.unique(ids, return_inverse=True)
        pairs = [index[np.concatenate(k)] if k else np.empty(0, np.int64) for k in (a, b)]
        label = local_components(len(nodes), *pairs)[index]
        told = (count > 0) | (label != index)
        return pa.table({"id": ids[told], "links": count[told], "low": nodes[label[told]]})

    return links


def _linked(classes: DataFrame, cosine: float) -> DataFrame:
    """Links and components of different vectors of one length: rows (key, n_links, component_id)."""
    total, width = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    most = SAMPLE_BYTES // (8 * width)
    depth = min(max(math.ceil(math.log(total / LEAF, SHRINK)), 0), max(int(math.log2(most / PER_CUT)), 0))
    sample = bounded_sample(classes.select("id", "v"), "id", PER_CUT << depth).toArrow().column("v").combine_chunks()
    forest = Forest(_unit(sample), depth, cosine)

    def leaves_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(forest.leaves(_unit(batch.column("v")))[1])], names=["leaf"])

    full = classes.select("v").mapInArrow(leaves_of, "leaf long").groupBy("leaf").count().where(F.col("count") > 4 * LEAF)
    parts = {r["leaf"]: -(-r["count"] // (2 * LEAF)) for r in full.collect()}  # at most one for 4 * LEAF rows
    kind = classes.schema["v"].dataType.simpleString()
    placed = classes.select("id", "n", "v").mapInArrow(_rows_in_leaves(forest, parts), f"leaf long, i long, j long, home boolean, guest boolean, id long, n long, v {kind}, leaves array<int>")
    found = materialize(placed.groupBy("leaf", "i", "j").applyInArrow(_compare(cosine), "id long, links long, low long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    return classes.select("key", "id", "n").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups, F.col("id") == F.col("node"), "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def group_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Null, empty and zero vectors and those with null or non-finite components link with nothing. Only
    vectors of equal length can be compared; each length that occurs has a forest of its own. Equal
    vectors are compared once and counted each. Other columns are ignored.
    """
    v = F.col(vector_col)
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.coalesce(usable, F.lit(False)), v).alias("v"))
    keyed = materialize(rows.select("id", F.when(F.col("v").isNotNull(), F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))).alias("key"), "v"))
    classes = materialize(keyed.where("key is not null and id is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v")))
    widths = [r["width"] for r in classes.groupBy(F.size("v").alias("width")).count().where("count > 1").orderBy("width").collect()]
    alone = classes if not widths else classes.where(~F.size("v").isin(widths))
    named = alone.select("key", (F.col("n") - 1).alias("n_links"), F.col("id").alias("component_id"))
    for width in widths:
        named = named.union(_linked(classes.where(F.size("v") == width), cosine))
    component = F.coalesce("component_id", "id")
    return keyed.select("id", "key").join(named, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
