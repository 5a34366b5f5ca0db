"""Text: labelled-article parsing, word counts, dictionary segmentation and hashed TF / IDF.

Long-form outputs (``doc_id, bucket, value``) are the checked, joinable form of the sparse
vectors that ``pyspark.ml`` builds for the models; the bucket numbers are the same.

Scale notes. Documents are de-duplicated by ``doc_id`` once (one shuffle of the text);
tokenising and hashing are narrow, so per-document aggregates reuse the ``doc_id`` partitioning
instead of shuffling again. How the dictionary is joined is left to Spark, which broadcasts it
while it is small and splits common words otherwise. Per-term document frequencies
are partial aggregates; the IDF table has at most ``num_features`` rows, which bounds its
broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import split_keep_empty, split_words
from orchard.operators.relational import top_k_per_group

LABEL_SEPARATOR = "##@@##"
MIN_DOC_FREQ = 2
#: Buckets that tokens are hashed into.
NUM_FEATURES = 1 << 18
# Letters and digits that are not Han characters.
OTHER_LETTER = "[\\p{L}\\p{N}&&[^\\p{IsHan}]]"


def distinct_docs(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document id (exported copies are identical)."""
    return docs.dropDuplicates([id_col])


def parse_labeled(docs: DataFrame, text_col: str = "sentence", sep: str = LABEL_SEPARATOR) -> DataFrame:
    """Add ``text`` (before the first separator), ``label`` (up to the next one, NULL if absent)
    and ``tokens`` (text split at every single space, empty pieces kept)."""
    parts = F.split(F.col(text_col), sep.replace("$", "\\$"), -1)
    return (
        docs.withColumn("text", F.get(parts, 0))
        .withColumn("label", F.get(parts, 1))
        .withColumn("tokens", split_keep_empty("text", " "))
    )


def word_count(lines: DataFrame, text_col: str = "value", pattern: str | None = None) -> DataFrame:
    """``(word, count)`` over all lines, splitting at runs of ASCII white space (or ``pattern``).

    Words compare exactly. A hot word is pre-aggregated in every task before the shuffle.
    """
    words = split_words(text_col) if pattern is None else split_words(text_col, pattern)
    return lines.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_frequency(docs: DataFrame, tokens_col: str = "tokens", num_features: int = NUM_FEATURES) -> DataFrame:
    """Hashed token counts in long form: ``(doc_id, bucket, tf)``, one row per non-empty bucket."""
    tokens = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))
    hashed = HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="terms").transform(docs.select("doc_id", tokens.alias("tokens")))
    terms = F.unwrap_udt("terms")
    cells = F.arrays_zip(terms["indices"].alias("bucket"), terms["values"].alias("tf"))
    return hashed.select("doc_id", F.explode(cells).alias("cell")).select("doc_id", "cell.bucket", "cell.tf")


def term_presence(tf: DataFrame) -> DataFrame:
    """Binary form of ``term_frequency``: ``value`` is 1.0 for every bucket present."""
    return tf.select("doc_id", "bucket", F.lit(1.0).alias("value"))


def inverse_doc_frequency(tf: DataFrame, n_docs, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``(bucket, doc_freq, idf)`` with ``idf = ln((N+1)/(df+1))``, or 0 when ``df < min_doc_freq``.

    ``n_docs`` is the document count N, a number or a scalar Column.
    """
    n = n_docs if not isinstance(n_docs, (int, float)) else F.lit(n_docs)
    per_bucket = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = F.when(
        F.col("doc_freq") >= min_doc_freq, F.log((n.cast("double") + 1.0) / (F.col("doc_freq") + 1.0))
    ).otherwise(F.lit(0.0))
    return per_bucket.select("bucket", "doc_freq", idf.alias("idf"))


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(doc_id, bucket, tfidf)`` for buckets whose weight is non-zero (no length normalisation).

    The IDF side has at most one row per bucket, so broadcasting it is bounded by the bucket count.
    """
    return (
        tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
        .select("doc_id", "bucket", (F.col("tf") * F.col("idf")).alias("tfidf"))
        .where(F.col("tfidf") != 0.0)
    )


def keywords(docs: DataFrame, k: int) -> DataFrame:
    """``(doc_id, word, tf, weight, rank)``: the ``k`` words of each document with the largest TF-IDF above 0.

    ``docs`` has one row per document with its ``tokens``. Words of one character and those of a single
    document do not count. Words are counted in each task before they are shuffled, and only a document's
    best ones are ranked.
    """
    n_docs = docs.count()
    tf = docs.select("doc_id", F.explode("tokens").alias("word")).where(F.length("word") >= 2).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= MIN_DOC_FREQ)
    weight = F.col("tf") * F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1))
    weighed = tf.join(df, "word").select("doc_id", "word", "tf", weight.alias("weight")).where("weight > 0")
    ranked = top_k_per_group(weighed, ["doc_id"], [F.round("weight", 9).desc(), F.col("word").asc()], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def segment(
    docs: DataFrame,
    dictionary: DataFrame,
    text_col: str = "sentence",
    word_col: str = "word",
) -> DataFrame:
    """Dictionary segmentation: adds ``seg: array<string>`` to ``docs`` (one row per doc_id).

    The text is lower-cased and cut into maximal runs of Han characters and of other letters or
    digits. In a Han run every substring of two or more characters that is a dictionary word is a
    token (each occurrence); another run is one token. One-character tokens are dropped; tokens are
    ordered by start, then length. No token gives an empty array; a NULL text gives NULL.

    One pass over the text cuts out, at every Han character, the characters that a dictionary word
    could cover, and every other run at its start; only lengths found in the dictionary are tried.
    """
    words = dictionary.select(F.lower(F.col(word_col)).alias("token")).where(F.length("token") >= 2).distinct()
    lengths = words.agg(F.array_sort(F.collect_set(F.length("token")))).first()[0] or [2]

    piece = f"(?=(\\p{{IsHan}}{{2,{max(lengths)}}}|(?<!{OTHER_LETTER}){OTHER_LETTER}{{2,}}+))"
    pieces = docs.select(
        "doc_id", F.posexplode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(piece), 1)).alias("start", "piece")
    )
    is_han = F.col("piece").rlike("^\\p{IsHan}")
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("piece"))
    candidates = pieces.where(is_han).select("doc_id", "start", "piece", F.explode(fitting).alias("len")).select(
        "doc_id", "start", "len", F.left(F.col("piece"), F.col("len")).alias("token")
    )
    whole_runs = pieces.where(~is_han).select("doc_id", "start", F.length("piece").alias("len"), F.col("piece").alias("token"))
    tokens = candidates.join(words, "token").select("doc_id", "start", "len", "token").unionByName(whole_runs)
    per_doc = tokens.groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("start", "len", "token"))), lambda t: t["token"]).alias("_seg")
    )
    seg = F.when(F.col(text_col).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_seg"), F.array().cast("array<string>"))
    )
    return docs.join(per_doc, "doc_id", "left").withColumn("seg", seg).drop("_seg")
