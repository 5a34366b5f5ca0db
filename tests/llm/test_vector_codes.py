"""Vector codes against exact whole-number arithmetic without transforms."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from orchard.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def expected(rows):
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    width = -(-max((len(r[1]) for r in rows), default=0) // 16) * 16
    x = np.array([[math.floor(256 * c) for c in r[1]] + [0] * (width - len(r[1])) for r in rows]).reshape(len(rows), 16, -1)
    first = sorted(range(len(rows)), key=lambda i: rows[i][:2])[:64]
    books = [x[first, part].copy() for part in range(16)]

    def assign():
        far = [((x[:, part, None] - books[part]) ** 2).sum(2) for part in range(16)]
        return np.stack([f.argmin(1) for f in far], 1), sum(f.min(1) for f in far)

    for _ in range(2):
        code, _ = assign()
        for part in range(16):
            for entry in set(code[:, part].tolist()):
                mine = x[code[:, part] == entry, part]
                books[part][entry] = mine.sum(0) // len(mine)
    code, error = assign()
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e.tolist()).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, error.tolist()):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    return sorted((r[0], bytes(c).hex(), e, by_label[r[2]], digest) for r, c, e in zip(rows, code.tolist(), error.tolist()))


@pytest.mark.parametrize("width", [48, 16])
def test_codes_errors_and_codebooks(spark, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(0, 0.2, (30, width))
    near = (centres[rng.integers(0, 30, 400)] + rng.normal(0, 0.02, (400, width))).astype(np.float32).tolist()
    rows = [(i, v, None if i % 7 == 0 else i % 3, "x", "y") for i, v in enumerate(near)]
    rows += rows[5:9] + [(900, None, 1, "", ""), (901, [0.1] * (width - 1) + [None], 1, "", ""), (902, [math.nan] * width, 1, "", ""),
                         (903, [], 1, "", ""), (904, [0.0] * width, 1, "", ""), (905, [-0.5] * (width - 3), None, "", "")]
    found = vector_codes.report_codes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i)] * 16, 1, "", "") for i in range(3)]
    found = vector_codes.report_codes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["error"] for r in found] == [0, 0, 0]
    assert vector_codes.report_codes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ties_go_to_the_first_entry():
    entries = vector_codes.walsh_hadamard(np.array([[9, 9, 9], [1, 0, 0], [-1, 0, 0], [1, 0, 0]]))
    entry, distance = vector_codes.nearest_entries(vector_codes.walsh_hadamard(np.array([[0, 0, 0], [1, 0, 0], [0, 2, 0]])), entries)
    assert entry.tolist() == [1, 1, 1] and distance.tolist() == [1, 0, 5]


def test_coefficients_are_in_order_of_their_sign_changes():
    rows = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert (np.diff(rows, axis=1) != 0).sum(1).tolist() == list(range(8))
