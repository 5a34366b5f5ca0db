"""Near-duplicates by SimHash: 64-bit fingerprints that differ in at most 4 bits are linked.

Two fingerprints that close differ in at most one bit of one of three blocks. In each block a
covering code is laid out: every value lies within ``RADIUS`` of an anchor, its home. A fingerprint
is sent to every anchor within ``RADIUS`` + 1, so it meets all its partners at their homes. Within
an anchor only the links that hold its groups together leave the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.components import connected_components, local_components
from orchard.session import materialize

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
#: First bit and width of each block. With 4 differing bits one of the three holds at most one.
BLOCKS = [(0, 21), (21, 21), (42, 22)]
RADIUS, CODE_BITS = 1, 15
#: Fingerprints at home in one anchor that one task compares; a fuller anchor is split.
HOME_SHARE = 20_000
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all shingle hashes; a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # ASCII letters and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    n = max(len(words) - shingle_words + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:n], ends[min(shingle_words, len(words)) - 1 :])), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) for every row; ``fp`` holds the 64 bits as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(hashed, "id long, fp long")


@lru_cache
def anchor_moves(width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ways from a block's value to the anchors near it.

    The anchors are the words of the Hamming code on the first 15 bits, with any further bits. The
    first array gives a value's syndrome; for each syndrome follow the bits to flip to reach every
    anchor within RADIUS + 1, the home first.
    """
    syndrome = np.zeros(1 << CODE_BITS, np.uint8)
    for bit in range(CODE_BITS):
        syndrome[1 << bit : 2 << bit] = syndrome[: 1 << bit] ^ (bit + 1)
    near = [0, *(1 << i for i in range(width)), *(1 << i | 1 << j for i in range(width) for j in range(i))]
    moves: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for flips in near:
        moves[syndrome[flips & ((1 << CODE_BITS) - 1)]].append(flips)
    home = [0, *(1 << i for i in range(CODE_BITS))]
    return syndrome, [np.array(sorted(m, key=lambda f, s=s: f != home[s]), np.int64) for s, m in enumerate(moves)]


def _anchored(fp: np.ndarray, homes_only: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``fp``, anchors (with the block's number) and whether each is the row's home."""
    rows, keys, homes = [], [], []
    for block, (first, width) in enumerate(BLOCKS):
        value = (fp >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        syndrome, moves = anchor_moves(width)
        kind = syndrome[value & ((1 << CODE_BITS) - 1)]
        for s, flips in enumerate(moves):
            own = np.flatnonzero(kind == s)
            flips = flips[:1] if homes_only else flips
            rows.append(np.repeat(own, len(flips)))
            keys.append((value[own, None] ^ flips).ravel() | block << 32)
            homes.append(np.tile(np.arange(len(flips)) == 0, len(own)))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, keys, _ = _anchored(batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64), homes_only=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys)], names=["anchor"])


def _spread(hot: np.ndarray, shares: np.ndarray):
    """Send each fingerprint to its anchors; ``hot`` anchors (sorted) are split into ``shares``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            row, key, home = _anchored(fp)
            share = np.zeros(len(row), np.int64)
            if len(hot):
                at = np.minimum(np.searchsorted(hot, key), len(hot) - 1)
                parts = np.where(hot[at] == key, shares[at], 1)
                row, key, home, parts = (np.repeat(x, parts) for x in (row, key, home, parts))
                first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])]) if len(row) else row
                share = np.arange(len(row)) - np.repeat(first, np.diff(np.r_[first, len(row)]))
                home = home & (fp[row] % parts.astype(np.uint64) == share.astype(np.uint64))
            for a in range(0, len(row), 100_000):
                b = slice(a, a + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (key[b] << 24 | share[b], ~home[b], fp[row[b]].view(np.int64), ids[row[b]])],
                    names=["anchor", "guest", "fp", "id"],
                )

    return rows


def _compare(max_bits: int):
    """Links of each anchor, from rows ordered by anchor with those at home first."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, t) for t in (np.int64, bool, np.uint64, np.int64)]  # at home in the last anchor so far
        for batch in batches:
            own = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            own[2] = own[2].view(np.uint64)
            anchor, guest, fp, ids = (np.concatenate(x) for x in zip(kept, own))
            if not len(anchor):
                continue
            old = len(kept[0])
            first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            size = np.diff(np.r_[first, len(anchor)])
            homes = np.repeat(np.add.reduceat(~guest, first, dtype=np.int64), size)
            start = np.repeat(first, size)
            todo = np.cumsum(np.r_[0, homes[old:]])
            at = 0
            while at < len(todo) - 1:
                to = max(at + 1, int(np.searchsorted(todo, todo[at] + PAIRS_AT_ONCE, "right")) - 1)
                n = homes[old + at : old + to]
                i = np.repeat(np.arange(old + at, old + to), n)
                j = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[old + at : old + to], n)
                near = (np.bitwise_count(fp[i] ^ fp[j]) <= max_bits) & (ids[i] != ids[j])
                i, j, at = i[near], j[near], to
                if len(i):
                    nodes, at_node = np.unique(ids[np.r_[i, j]], return_inverse=True)
                    label = local_components(len(nodes), at_node[: len(i)], at_node[len(i) :])
                    more = label != np.arange(len(nodes))
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[more]), pa.array(nodes[label[more]])], names=["a", "b"])
            last = slice(first[-1], first[-1] + int(homes[-1]))
            kept = [anchor[last], guest[last], fp[last], ids[last]]

    return linked


def link_fingerprints(found: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``found`` (id, fp) with ``component``: the smallest id reachable by links of ``max_bits`` or fewer bits.

    Equal fingerprints are compared once, under their smallest id. At most one anchor for every
    ``HOME_SHARE`` / 3 fingerprints is split, so the list of those is short.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors find fingerprints up to {MAX_BITS} bits apart")
    classes = materialize(found.groupBy("fp").agg(F.min("id").alias("id")).where("id is not null"))
    full = classes.mapInArrow(_homes, "anchor long").groupBy("anchor").count().where(F.col("count") > HOME_SHARE).orderBy("anchor").collect()
    hot = np.array([r["anchor"] for r in full], np.int64)
    shares = np.array([-(-r["count"] // HOME_SHARE) for r in full], np.int64)
    width = max(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = classes.mapInArrow(_spread(hot, shares), "anchor long, guest boolean, fp long, id long")
    links = rows.repartition(width, "anchor").sortWithinPartitions("anchor", "guest").mapInArrow(_compare(max_bits), "a long, b long")
    groups = connected_components(links)
    named = classes.join(groups, classes["id"] == groups["node"], "left").select("fp", F.coalesce("component", "id").alias("component"))
    return found.join(named, "fp", "left").select("id", "fp", "component")


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (16 hex digits) and ``component_id``.

    Null and blank texts have fingerprint 0 and are linked like any other. A row without an id
    joins the group of its fingerprint but names none. Other columns are ignored.
    """
    found = link_fingerprints(materialize(fingerprints(docs, id_col, text_col, shingle_words)), max_bits)
    return found.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each near-duplicate group, with its own columns.

    Of rows that repeat an id one stays. Rows without an id stay as they are.
    """
    found = group_near_duplicates(docs, id_col, text_col)
    keep = materialize(found.where(F.col(id_col) == F.col("component_id")).groupBy(id_col).count())
    kept = docs.join(keep.select(id_col), id_col, "left_semi")
    if keep.where("count > 1").limit(1).count():
        kept = kept.dropDuplicates([id_col])
    return kept.select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
