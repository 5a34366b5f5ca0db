"""The corpus jobs and the pipeline over a small folder of tables made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from orchard.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the house of the old man was near to the river and it had a green door with a brass bell on it".split(),
    "fr": "la maison du vieil homme était près de la rivière et elle avait une porte verte avec une cloche".split(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(11)
    texts = [(lang, " ".join(f"{w}{k % 17}" if k % 5 == 0 else w for k, w in enumerate(rng.choice(WORDS[lang], 90)))) for lang in WORDS for _ in range(40)]
    rows = [(i, text, lang, "web", len(text)) for i, (lang, text) in enumerate(texts)]
    rows += [(200, rows[0][1], "en", None, 1), (201, None, None, None, None), (202, "", "en", "x", 0), (203, "too short", "en", "x", 9)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    return path, {r[0]: r for r in rows}


def test_languages_and_likelihood_hold_out_by_checksum(spark, folder):
    path, rows = folder
    languages = jobs.document_languages(spark, path).collect()
    scores = jobs.document_likelihood(spark, path).collect()
    assert {r["doc_id"] for r in languages} == {r["doc_id"] for r in scores} == set(rows)
    checksum = lambda i: zlib.crc32(str(i).encode())
    assert all(r["held_out"] == (checksum(r["doc_id"]) % 3 == 1) for r in languages)
    assert all(r["held_out"] == (checksum(r["doc_id"]) % 10 == 0) for r in scores)
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] for r in languages if r["doc_id"] < 200)


def test_pipeline_packs_what_every_stage_kept(spark, folder):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    path, rows = folder
    packed = corpus_pipeline.run(spark, path).collect()
    assert {r["doc_id"] for r in packed} == set(range(80))  # no copy, no short or empty text
    assert all(r["offset"] + r["length"] <= 2048 for r in packed)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
