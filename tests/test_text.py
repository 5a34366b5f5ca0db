"""Text: parsing rules, segmentation, hashed term tables against a brute-force computation."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter

import pytest

from oracle import assert_matches
from orchard.operators import text as tx
from orchard.plans import text_jobs as jobs


def murmur3_bytewise(data: bytes, seed: int = 42) -> int:
    """Plain, byte-by-byte MurmurHash3 x86 32-bit, as a signed int (the textbook algorithm)."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[4 * n:]
    for i, byte in enumerate(tail):
        k |= byte << (8 * i)
    if tail:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_term_buckets_equal_a_bytewise_hash(spark):
    tokens = ["", "a", "ab", "abc", "abcd", "abcde", "汽车", "无锡", "SUV", "iPhone", "3.5", "émile", "x" * 999]
    want = [murmur3_bytewise(t.encode("utf-8")) % (1 << 18) for t in tokens]
    docs = spark.createDataFrame([(i, [t]) for i, t in enumerate(tokens)] + [(99, None)], "doc_id long, tokens array<string>")
    assert [tuple(r) for r in sorted(tx.term_frequency(docs).collect())] == [(i, b, 1.0) for i, b in enumerate(want)]
    assert want[0] == 249180 and want[6] == 106827 and want[7] == 77455


def test_parse_labeled(spark):
    # made-up labelled sentences, including a missing and a doubled separator
    df = spark.createDataFrame(
        [(1, " a  b ##@@##auto"), (2, "x y"), (3, None), (4, "##@@##it"), (5, "p##@@##q##@@##r")], "doc_id long, sentence string"
    )
    got = {r["doc_id"]: (r["tokens"], r["label"]) for r in tx.parse_labeled(df).collect()}
    assert got[1] == (["", "a", "", "b", ""], "auto")
    assert got[2] == (["x", "y"], None)
    assert got[3] == (None, None)
    assert got[4] == ([""], "it")
    assert got[5] == (["p"], "q")


def test_idf_small_case(spark):
    docs = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c"]), (3, ["d"])], "doc_id long, tokens array<string>")
    tf = tx.term_frequency(docs)
    idf = {r["bucket"]: r["idf"] for r in tx.inverse_doc_frequency(tf, 3).collect()}
    a = murmur3_bytewise(b"a") % (1 << 18)
    assert round(idf.pop(a), 6) == 0.287682
    assert set(idf.values()) == {0.0}


def test_segmentation_example(spark):
    # a made-up four-word dictionary and sentence
    words = spark.createDataFrame([("汽车",), ("咨询",), ("热线",), ("咨询热线",)], "word string")
    docs = spark.createDataFrame(
        [(1, "汽车咨询热线 a SUV"), (2, "。，！"), (3, None), (4, "")], "doc_id long, sentence string"
    )
    got = {r["doc_id"]: r["seg"] for r in tx.segment(docs, words).collect()}
    assert got == {1: ["汽车", "咨询", "咨询热线", "热线", "suv"], 2: [], 3: None, 4: []}


def test_word_count_splits_on_ascii_whitespace(spark):
    lines = spark.createDataFrame([("Vevo vevo  vevo,\tx",), ("",), (" x ",)], "value string")
    got = {r["word"]: r["count"] for r in tx.word_count(lines).collect()}
    assert got == {"Vevo": 1, "vevo": 1, "vevo,": 1, "x": 2}


def test_word_count_job_refuses_existing_folder(spark, sf_small, tmp_path):
    out = str(tmp_path / "counts")
    jobs.word_count_job(spark, sf_small, out)
    with pytest.raises(Exception):
        jobs.word_count_job(spark, sf_small, out)


def _brute_force_tf(spark, data_dir):
    docs = {}
    for r in spark.read.parquet(f"{data_dir}/news_labeled.parquet").collect():
        if r["sentence"] is not None:
            docs[r["doc_id"]] = r["sentence"].split("##@@##")[0].split(" ")
    tf = {}
    for doc_id, tokens in docs.items():
        for t, n in Counter(murmur3_bytewise(t.encode("utf-8")) % (1 << 18) for t in tokens).items():
            tf[(doc_id, t)] = float(n)
    return docs, tf


def test_term_tables_equal_brute_force(spark, sf_small):
    docs, tf = _brute_force_tf(spark, sf_small)
    got_tf = {(r["doc_id"], r["bucket"]): r["tf"] for r in jobs.news_term_frequency(spark, sf_small).collect()}
    assert got_tf == tf
    presence = jobs.news_term_presence(spark, sf_small).collect()
    assert {(r["doc_id"], r["bucket"]) for r in presence} == set(tf) and {r["value"] for r in presence} == {1.0}
    df = Counter(b for (_, b) in tf)
    n = len(docs)
    idf = {b: (math.log((n + 1) / (d + 1)) if d >= 2 else 0.0) for b, d in df.items()}
    got_idf = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in jobs.news_idf(spark, sf_small).collect()}
    assert {b: v[0] for b, v in got_idf.items()} == dict(df)
    assert all(abs(got_idf[b][1] - idf[b]) < 1e-12 for b in idf)
    want = {k: v * idf[k[1]] for k, v in tf.items() if v * idf[k[1]] != 0}
    got = {(r["doc_id"], r["bucket"]): r["tfidf"] for r in jobs.news_tfidf(spark, sf_small).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    for doc_id, tokens in docs.items():
        assert sum(v for (d, _), v in got_tf.items() if d == doc_id) == len(tokens)


@pytest.mark.parametrize(
    "name",
    ["parse_labeled_news", "news_first300", "news_train_test_split", "segment_tokens", "news_segment_job", "word_count_job", "news_keywords_job"],
)
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches(getattr(jobs, name)(spark, sf_small), sf_small, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["parse_labeled_news", "segment_tokens"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))


def test_word_count_job_keeps_words_with_line_separators(spark, tmp_path):
    from orchard.plans.text_jobs import word_count_job

    spark.createDataFrame([("a\u0085b c d c",), ("c",)], "value string").write.parquet(f"{tmp_path}/socket_lines.parquet")
    want = {"a\u0085b": 1, "c d": 1, "c": 2}
    assert {r["word"]: r["count"] for r in word_count_job(spark, str(tmp_path)).collect()} == want


def test_day_gaps_must_look_like_numbers(spark):
    from pyspark.sql import functions as F

    from orchard.functions.columns import day_gap

    rows = spark.createDataFrame([(v,) for v in ("7.0", " 15.9 ", "", "7d", "NaN", "inf", None)], "v string")
    assert [r[0] for r in rows.select(day_gap(F.col("v"))).collect()] == [7.0, 15.0, 0.0, None, None, None, None]


def _splits(run):
    """All ways to cut ``run`` into pieces, those with longer pieces first."""
    if not run:
        yield ()
    for n in range(len(run), 0, -1):
        for rest in _splits(run[n:]):
            yield (run[:n], *rest)
