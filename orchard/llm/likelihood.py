"""Log-likelihood of whole documents under a word-count model and a gated recurrent model.

Words are counted over all training documents. The counts go back to the documents in blocks of
neighbouring ids, so a block gets each of its words once, and no task needs the whole vocabulary.
The recurrent model starts from a few texts. Every task then goes on with all of its training texts,
and the weights they reach are averaged.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.recurrent import GatedModel
from orchard.llm.sampling import bounded_sample
from orchard.session import materialize, run_folder

#: The end of a text. It holds a blank, so no word equals it.
END = b"\n end"
#: Neighbouring ids in a block, and bytes of text from which on a block is dealt out.
BLOCK_IDS, BLOCK_BYTES = 4096, 64 << 20
SMOOTHING = 0.1
#: Words that the recurrent model tells apart, and texts that give the weights from which all tasks start.
MODEL_WORDS, START_TEXTS = 1024, 1000
#: Tokens that a task trains on at once, its step size, and the parts in which weights are averaged.
PORTION, RATE, PARTS = 1 << 20, 0.01, 64


def tokens_of(text: str | None) -> list[bytes]:
    """Words in ASCII small letters, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with their number in training texts (0 for held-out texts only)."""
    for batch in batches:
        blocks, training = batch.column("block").to_numpy(zero_copy_only=False), batch.column("training").to_numpy(zero_copy_only=False)
        texts = batch.column("text")
        for block in np.unique(blocks):
            counts: Counter = Counter()
            for i in np.flatnonzero(blocks == block):
                words = tokens_of(texts[int(i)].as_py())
                if training[i]:
                    counts.update(words)
                else:
                    for w in words:
                        counts.setdefault(w, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), block)), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                names=["block", "word", "n"])


def _word_ids(text: str | None, rank: dict[bytes, int], rare: int) -> np.ndarray:
    return np.array([rank.get(w, rare) for w in tokens_of(text)], np.int32)


def fit_on_all(model: GatedModel, rank: dict[bytes, int], texts: DataFrame) -> int:
    """Train ``model`` on every row of ``texts`` (one column) and return the number of tokens.

    Each task goes on from the same weights; its result counts by its tokens.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model, rank))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, rank = shared.value
        own, held, size, n = copy.deepcopy(start), [], 0, 0
        for batch in batches:
            for text in batch.column(0):
                held.append(_word_ids(text.as_py(), rank, own.rare))
                size += len(held[-1])
                if size >= PORTION:
                    own.fit(held, passes=1, rate=RATE)
                    held, size, n = [], 0, n + size
        if held:
            own.fit(held, passes=1, rate=RATE)
            n += size
        if n:
            parts = np.array_split(own.flat(), PARTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()), pa.array([n] * PARTS, pa.int64()), pa.array(parts, pa.list_(pa.float32()))],
                names=["part", "n", "w"])

    def average(table: pa.Table) -> pa.Table:
        n = table.column("n").to_numpy()
        w = table.column("w").combine_chunks().flatten().to_numpy().reshape(len(n), -1)
        mean = (n / n.sum()) @ w.astype(np.float64)
        return pa.table({"part": table.column("part")[:1], "n": pa.array([n.sum()], pa.int64()), "w": pa.array([mean], pa.list_(pa.float64()))})

    reached = texts.mapInArrow(train, "part int, n long, w array<float>")
    rows = sorted(reached.groupBy("part").applyInArrow(average, "part int, n long, w array<double>").collect())
    if not rows:
        return 0
    model.set_flat(np.concatenate([r["w"] for r in rows]))
    return rows[0]["n"]


def split_full_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with every ``block`` of far more than ``BLOCK_IDS`` rows, or over ``BLOCK_BYTES`` of text, dealt out to several.

    Rows of such blocks are stored with their new block, so each later read finds them in the same.
    The new ones are meant to be half full, as chance fills them unevenly.
    """
    sizes = rows.groupBy("block").agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size"))
    full = sizes.where((F.col("n") > 4 * BLOCK_IDS) | (F.col("size") > BLOCK_BYTES))
    parts = {r["block"]: max(-(-r["n"] // BLOCK_IDS), -(-2 * r["size"] // BLOCK_BYTES)) for r in full.collect()}
    if not parts:
        return rows
    listed = F.broadcast(rows.sparkSession.createDataFrame(list(parts.items()), "block long, parts long"))
    dealt = rows.join(listed, "block").withColumn("block", F.xxhash64("block", F.floor(F.rand() * F.col("parts"))))
    return rows.join(listed, "block", "left_anti").select(*rows.columns).unionByName(materialize(dealt.select(*rows.columns)))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, token counts, ``base_score`` and ``score`` (log10 probabilities).

    Null text counts as empty: its one token is the end. Rows without an id and
    those that share one are dealt out to blocks of bounded size. Other columns are ignored. The counts and the recurrent model both cover all training texts.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("training"),
        F.coalesce(F.floor(F.col(id_col) / BLOCK_IDS), F.lit(-(1 << 40))).cast("long").alias("block"),
    )
    rows = split_full_blocks(rows)
    by_word = Window.partitionBy("word")
    counted = rows.select("block", "text", "training").mapInArrow(_count_words, "block long, word binary, n long")
    path = run_folder(spark, "word-counts")
    counted.select(
        "block", "word", F.sum("n").over(by_word).alias("count"), (F.row_number().over(by_word.orderBy("block")) == 1).alias("first")
    ).write.parquet(path)
    counts = spark.read.schema("block long, word binary, count long, first boolean").parquet(path)
    types = counts.where("first and count > 0")
    n, v = types.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = [(bytes(r["word"]), r["count"]) for r in types.orderBy(F.desc("count"), "word").limit(MODEL_WORDS).collect()]
    rank = {w: i for i, (w, _) in enumerate(top)}
    rare_mass = n - sum(c for _, c in top) + SMOOTHING * (v - len(top) + 1)
    model = GatedModel([c for _, c in top] or [1], rare_mass)
    sample = bounded_sample(rows.where("training").select("id", "text"), "id", START_TEXTS).collect()
    if sample:
        model.fit([_word_ids(r["text"], rank, model.rare) for r in sample])
        fit_on_all(model, rank, rows.where("training").select("text"))
    shared = spark.sparkContext.broadcast((model, rank))
    total = math.log10(n + SMOOTHING * (v + 1))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        model, rank = shared.value
        words = right.column("word").to_pylist()
        place = dict(zip(words, range(len(words))))
        count = right.column("count").to_numpy().astype(float)
        plain = np.log10(count + SMOOTHING)
        known = count > 0
        ids = np.fromiter((rank.get(w, model.rare) for w in words), np.int32, len(words))
        rare = np.where(ids == model.rare, plain - math.log10(rare_mass), 0.0)
        found, docs = [], []
        for text in left.column("text"):
            at = np.fromiter(map(place.__getitem__, tokens_of(text.as_py())), np.int64)
            docs.append(ids[at])
            found.append((len(at), int(known[at].sum()), float(plain[at].sum()) - len(at) * total, float(rare[at].sum())))
        size, seen, base, rest = map(np.array, zip(*found)) if found else [np.empty(0)] * 4
        scores = model.score(docs) / math.log(10) + rest
        return pa.table({
            "id": left.column("id"), "held_out": pa.array(~left.column("training").to_numpy()), "n_tokens": pa.array(size, pa.int64()),
            "n_known": pa.array(seen, pa.int64()), "train_tokens": pa.array(np.full(len(size), n), pa.int64()),
            "base_score": pa.array(base, pa.float64()), "score": pa.array(scores, pa.float64()),
        })

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(counts.select("block", "word", "count").groupBy("block")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
