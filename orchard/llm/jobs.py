"""The operators applied to whole tables. Every job takes the session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (
    language, licenses, likelihood, packing, personal_data, pieces, quality, secret_scan, simhash, url_filter, vector_codes, vectors,
)
from orchard.sources.tables import read_table


def _bucket(n: int):
    """A repeatable share of the documents: the checksum of the id modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    model = packing.tokenizer_file(name="piece_bpe_32k.model")
    return pieces.encode_texts(read_table(spark, data_dir, "documents"), model)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _bucket(3) == 1
    found = language.predict_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vectors.group_near_vectors(read_table(spark, data_dir, "embeddings"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licences(read_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a tenth of them is held out from learning."""
    return likelihood.score_texts(read_table(spark, data_dir, "documents"), _bucket(10) == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), packing.tokenizer_file())


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by form and place."""
    return secret_scan.summarise_secrets(secret_scan.find_secrets(read_table(spark, data_dir, "documents")))


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by form and place."""
    return personal_data.summarise_personal_data(personal_data.find_personal_data(read_table(spark, data_dir, "documents")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def vector_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with its label's error and the codebooks' digest."""
    return vector_codes.report_codes(read_table(spark, data_dir, "embeddings"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked."""
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"))
