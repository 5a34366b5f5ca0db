"""Text jobs over ``news_labeled``, ``news_raw``, ``seg_dict`` and ``socket_lines``: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import join_long_tokens
from orchard.operators import text as tx
from orchard.operators.best_split import split_words
from orchard.operators.relational import smallest_distinct
from orchard.session import run_folder
from orchard.sources.sinks import read_text_lines, write_text_lines
from orchard.sources.tables import read_table


def labeled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled articles with ``text``, ``label`` and ``tokens`` columns."""
    return tx.parse_labeled(tx.distinct_docs(read_table(spark, data_dir, "news_labeled", ["doc_id", "sentence"])))


def _featurised_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_docs(spark, data_dir).where(F.col("sentence").isNotNull())


def parse_labeled_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token array and label of every labelled article."""
    return labeled_docs(spark, data_dir).select("doc_id", "tokens", "label")


def news_first300(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300 labelled articles with the smallest ids (a distributed top-n)."""
    return smallest_distinct(read_table(spark, data_dir, "news_labeled", ["doc_id", "sentence"]), "doc_id", 300)


def news_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by id: ``doc_id % 5 = 4`` is held out, so a document never changes side."""
    docs = read_table(spark, data_dir, "news_labeled", ["doc_id"]).distinct()
    return docs.select("doc_id", (F.pmod("doc_id", F.lit(5)) == 4).alias("is_test"))


def news_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts per article, long form."""
    return tx.term_frequency(_featurised_docs(spark, data_dir))


def news_term_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term presence per article, long form."""
    return tx.term_presence(tx.term_frequency(_featurised_docs(spark, data_dir)))


def _tf_and_idf(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = _featurised_docs(spark, data_dir)
    tf = tx.term_frequency(docs)
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return tf, tx.inverse_doc_frequency(tf, n_docs)


def news_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of every hashed bucket over all labelled articles."""
    return _tf_and_idf(spark, data_dir)[1]


def news_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF per article and bucket, long form."""
    tf, idf = _tf_and_idf(spark, data_dir)
    return tx.tf_idf(tf, idf)


def segmented_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw articles with their dictionary tokens ``seg``."""
    docs = tx.distinct_docs(read_table(spark, data_dir, "news_raw", ["doc_id", "sentence"]))
    return tx.segment(docs, read_table(spark, data_dir, "seg_dict", ["word"]))


def segment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered dictionary tokens of every raw article."""
    return segmented_news(spark, data_dir).select(
        "doc_id", "seg", F.coalesce(F.size("seg"), F.lit(0)).cast("int").alias("n_tokens")
    )


def news_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmentation job: each raw article with its tokens joined by ``'/'``."""
    return segmented_news(spark, data_dir).select("doc_id", "sentence", join_long_tokens("seg", "/").alias("seg"))


def news_best_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw article cut into its most likely words, and the longer ones joined by ``'/'``."""
    docs = tx.distinct_docs(read_table(spark, data_dir, "news_raw", ["doc_id", "sentence"]))
    split = split_words(docs, read_table(spark, data_dir, "seg_dict", ["word", "freq"]))
    return split.select("doc_id", "words", join_long_tokens("words", "/").alias("seg"), "log_prob")


def news_keywords_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that describe each labelled article best, by TF-IDF over the words themselves."""
    docs = tx.distinct_docs(read_table(spark, data_dir, "news_labeled", ["doc_id", "sentence"])).where("sentence is not null")
    return tx.keywords(tx.parse_labeled(docs).select("doc_id", "tokens"), k)


def word_count_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count white-space separated words of all lines and write ``(word,count)`` lines.

    The output folder must not exist (the write fails otherwise); by default it is a new folder
    under the session's checkpoint root. Returns the counts as read back from the written text.
    """
    out = output_dir or f"{run_folder(spark, 'word_count')}/counts"
    lines = read_table(spark, data_dir, "socket_lines", ["value"])
    counts = tx.word_count(lines)
    write_text_lines(F.format_string("(%s,%d)", F.col("word"), F.col("count")), counts, out)
    back = read_text_lines(spark, out).select(
        F.regexp_extract("value", "(?s)^\\((.*),(\\d+)\\)$", 1).alias("word"),
        F.regexp_extract("value", "(?s)^\\((.*),(\\d+)\\)$", 2).cast("long").alias("count"),
    )
    return back


# Expected-result SQL (DuckDB dialect). Hashed outputs have none: DuckDB has no MurmurHash3.
LABELED_CTE = """
d AS (SELECT DISTINCT doc_id, sentence FROM news_labeled),
p AS (SELECT doc_id, sentence, split_part(sentence, '##@@##', 1) AS text,
             CASE WHEN strpos(sentence, '##@@##') > 0 THEN split_part(sentence, '##@@##', 2) END AS label
      FROM d)
"""
PARSE_LABELED_NEWS_SQL = f"""WITH {LABELED_CTE}
SELECT doc_id, CASE WHEN sentence IS NOT NULL THEN string_split(text, ' ') END AS tokens, label FROM p"""
NEWS_FIRST300_SQL = "SELECT DISTINCT doc_id, sentence FROM news_labeled ORDER BY doc_id LIMIT 300"
NEWS_TRAIN_TEST_SPLIT_SQL = "SELECT DISTINCT doc_id, doc_id % 5 = 4 AS is_test FROM news_labeled"
NEWS_KEYWORDS_JOB_SQL = f"""WITH {LABELED_CTE},
t AS (SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM p WHERE sentence IS NOT NULL),
tf AS (SELECT doc_id, word, count(*) AS tf FROM t WHERE length(word) >= 2 GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
w AS (SELECT doc_id, word, tf, tf * ln(((SELECT count(*) FROM p WHERE sentence IS NOT NULL) + 1) / (df + 1)) AS weight
      FROM tf JOIN df USING (word) WHERE df >= 2)
SELECT doc_id, word, tf, weight, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, word) AS rank
FROM w WHERE weight > 0 QUALIFY rank <= 10"""
SEGMENT_CTE = """
d AS (SELECT DISTINCT doc_id, sentence FROM news_raw),
w AS (SELECT DISTINCT lower(word) AS token FROM seg_dict WHERE length(word) >= 2),
r AS (SELECT doc_id, unnest(regexp_extract_all(lower(sentence), '(\\p{Han}+|(?:[^\\p{Han}\\PL]|\\pN)+)')) AS run,
             generate_subscripts(regexp_extract_all(lower(sentence), '(\\p{Han}+|(?:[^\\p{Han}\\PL]|\\pN)+)'), 1) AS idx
      FROM d),
starts AS (SELECT doc_id, idx, run, unnest(range(0, length(run) - 1)) AS s
           FROM r WHERE regexp_matches(run, '^\\p{Han}') AND length(run) >= 2),
spans AS (SELECT doc_id, idx, s, unnest(range(2, least((SELECT max(length(token)) FROM w), length(run) - s) + 1)) AS len, run
          FROM starts),
toks AS (SELECT doc_id, idx, s, len, substr(run, s + 1, len) AS token FROM spans
         WHERE substr(run, s + 1, len) IN (SELECT token FROM w)
         UNION ALL
         SELECT doc_id, idx, 0, length(run), run FROM r WHERE NOT regexp_matches(run, '^\\p{Han}') AND length(run) >= 2),
seg AS (SELECT doc_id, list(token ORDER BY idx, s, len) AS seg FROM toks GROUP BY doc_id)
"""
SEGMENT_TOKENS_SQL = f"""WITH {SEGMENT_CTE}
SELECT d.doc_id, CASE WHEN d.sentence IS NULL THEN NULL ELSE coalesce(seg.seg, []) END AS seg,
       CAST(CASE WHEN d.sentence IS NULL THEN 0 ELSE coalesce(len(seg.seg), 0) END AS INT) AS n_tokens
FROM d LEFT JOIN seg USING (doc_id)"""
NEWS_SEGMENT_JOB_SQL = f"""WITH {SEGMENT_CTE}
SELECT d.doc_id, d.sentence, CASE WHEN d.sentence IS NULL THEN NULL ELSE array_to_string(coalesce(seg.seg, []), '/') END AS seg
FROM d LEFT JOIN seg USING (doc_id)"""
WORD_COUNT_JOB_SQL = """SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \\t\\r\\n\\x0B\\x0C]+')) AS word FROM socket_lines)
WHERE word <> '' GROUP BY word"""
