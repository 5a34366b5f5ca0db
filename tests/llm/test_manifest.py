"""The manifest against a plain hash tree. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orchard.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of the tree and each leaf's siblings, before and after it, level by level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = k // 8 * 8
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 8])))
        nodes, at = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in order:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0], leaf(r[:5])))
        trees[lang] = tree([leaf(r[:5]) for r in groups[lang]])
    root, upper = tree([trees[lang][0] for lang in order])
    for lang, above in zip(order, upper):
        for r, path in zip(groups[lang], trees[lang][1]):
            node = leaf((*r[:4], r[5]))
            for before, after in path + above:
                node = sha(before + node + after)
            proof = sha("".join(b + a for b, a in path + above))
            yield r[0], leaf(r[:5]), trees[lang][0], root, proof, node, node == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {"en": 130, "fr": 65, None: 3, "": 1, "é": 2}, {str(k): 2 for k in range(70)}])
def test_manifest(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for k in range(n):
            text = None if k % 11 == 3 else "" if k % 11 == 4 else f"Text é {k} " * (5000 if k == 2 else 1)
            rows.append((len(rows), "web" if k % 2 else None, lang, k, text, text if k % 3 or text is None else text.lower(), "x", "y"))
    if len(rows) > 100:
        rows += [rows[7], rows[7], (rows[8][0], *rows[9][1:]), (None, *rows[9][1:]), (None, *rows[10][1:])]
    found = manifest.verify_received(spark.createDataFrame(rows, SCHEMA).repartition(3), "received").collect()
    by_row = lambda r: [str(v) for v in r]
    assert sorted(map(tuple, found), key=by_row) == sorted(expected(rows), key=by_row)


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_received(empty, "received").count() == 0
    rows = spark.range(20).select("id", F.lit("a").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit(1).alias("place"), F.lit("x").alias("node"))
    built = manifest.build_manifest(rows, "g", "id", "leaf")
    assert built.columns == ["id", "leaf", "g", "place", "node", "subroot", "root", "path"] and built.count() == 20
