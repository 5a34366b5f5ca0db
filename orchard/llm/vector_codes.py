"""Short codes for vectors: each vector is cut into parts, each part named by its nearest codebook entry.

All arithmetic is in whole numbers, so codes, errors and codebooks are the same on every run and
cluster. Distances are taken between Walsh-Hadamard transforms. These put most of a difference into
the first coefficients, so most entries are ruled out after a few of them; the transform multiplies
every squared distance by the same power of two and changes no comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import materialize

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps into which a component of 1 is divided.
SCALE = 256
#: Vectors compared at once, which bounds the memory of a task.
ROWS_AT_ONCE = 4096


def _butterflies(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of the last axis, whose length is a power of two."""
    half = 1
    while half < x.shape[-1]:
        pairs = x.reshape(*x.shape[:-1], -1, 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(x.shape)
        half *= 2
    return x


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """The transform of the last axis, padded with zeros to a power of two, by rising number of sign changes."""
    width = 1 << max(x.shape[-1] - 1, 0).bit_length()
    changes = (np.diff(_butterflies(np.eye(width, dtype=np.int64)), axis=1) != 0).sum(1)
    padded = np.zeros((*x.shape[:-1], width), np.int64)
    padded[..., : x.shape[-1]] = x
    return _butterflies(padded)[..., np.argsort(changes)]


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed row the nearest transformed entry, the first of equals, and the squared distance.

    The entry nearest by the first coefficient sets a bound for its row. An entry leaves as soon as
    its sum over the coefficients so far exceeds that bound.
    """
    first = (x[:, :1] - entries[:, 0]) ** 2
    bound = ((x - entries[first.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(first <= bound[:, None])
    total = first[row, entry]
    for k in range(1, x.shape[1]):
        total = total + (x[row, k] - entries[entry, k]) ** 2
        stays = total <= bound[row]
        row, entry, total = row[stays], entry[stays], total[stays]
    starts = np.searchsorted(row, np.arange(len(x)))
    least = np.minimum.reduceat(total, starts)
    best = np.flatnonzero(total == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(x)))]
    return entry[best], least // x.shape[1]


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Rows of (part, place) in whole numbers; short vectors are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    x = np.zeros((len(column), width))
    x[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    part = width // PARTS
    bits = (part - 1).bit_length()
    most = 1 << (60 - bits - max(bits, PARTS.bit_length() - 1)) // 2  # keeps every sum of squares below 2 ** 63
    return np.clip(np.floor(x * SCALE), -most, most - 1).astype(np.int64).reshape(len(x), PARTS, part)


def _blocks(batches: Iterator[pa.RecordBatch], width: int, books: np.ndarray):
    """Batches of rows with their numbers, nearest entries and squared distances, part by part."""
    books = walsh_hadamard(books)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE)
            x = _whole(rows.column("v"), width)
            found = [nearest_entries(part, book) for part, book in zip(walsh_hadamard(x).swapaxes(0, 1), books)]
            yield rows, x, np.stack([e for e, _ in found], 1), np.stack([d for _, d in found], 1)


def _part_sums(width: int, books: np.ndarray):
    """Each task's number of parts and sum of components for every entry it used."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, x, entry, _ in _blocks(batches, width, books):
            for part in range(PARTS):
                np.add.at(count[part], entry[:, part], 1)
                np.add.at(total[part], entry[:, part], x[:, part])
        part, entry = np.nonzero(count)
        place = np.arange(books.shape[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(k, len(place))) for k in (part, entry)]
            + [pa.array(np.tile(place, len(part))), pa.array(np.repeat(count[part, entry], len(place))), pa.array(total[part, entry].ravel())],
            names=["part", "entry", "place", "n", "total"])

    return sums


def learn_codebooks(rows: DataFrame, width: int) -> np.ndarray:
    """Codebooks as (part, entry, place), learnt from all ``rows`` (id, v).

    They start with the parts of the rows with the smallest ids. Only these and the sums for each
    entry come to the driver; their number does not depend on the number of rows.
    """
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(ENTRIES).toArrow().column("v").combine_chunks()
    books = _whole(first, width).swapaxes(0, 1).copy()
    for _ in range(ROUNDS):
        sums = rows.select("v").mapInArrow(_part_sums(width, books), "part long, entry long, place long, n long, total long")
        part, entry, place, n, total = (c.to_numpy() for c in sums.groupBy("part", "entry", "place").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow().columns)
        books[part, entry, place] = total // n
    return books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Rows (id, label, ``code``, ``error``) and the codebooks they refer to.

    Vectors that are null, empty or hold null or non-finite components have no row. The code has two
    hex digits a part; the error is the squared distance, in steps, between the vector and what its
    code stands for. Repeated rows are coded each; with fewer than 64 rows the codebooks have as many
    entries. Shorter vectors count as filled up with zeros, and components so large that their
    sums of squares would not fit 64 bits (over 524,288 for 64 places) as the largest that do. Other
    columns are ignored.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), v.alias("v")).where((F.size(v) > 0) & finite)
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    width = -(-longest // PARTS) * PARTS
    books = learn_codebooks(rows, width) if width else np.zeros((PARTS, 0, 0), np.int64)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, entry, distance in _blocks(batches, width, books):
            digits = entry.astype(np.uint8).tobytes().hex()
            codes = [digits[k : k + 2 * PARTS] for k in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("label"), pa.array(codes), pa.array(distance.sum(1))], names=["id", "label", "code", "error"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = rows.mapInArrow(encoded, f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"), books


def report_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Id, code and error of each vector, the summed error of its label and a digest of the codebooks.

    Rows without a label are summed together. The sums are taken before the join, so a label of very
    many rows is one row on their side of it.
    """
    coded, books = compress_vectors(vectors, id_col, vector_col, label_col)
    coded = materialize(coded.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
