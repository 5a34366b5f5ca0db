"""Language of texts that may switch between languages, by a linear-chain conditional random field.

Every word is labelled: letter pairs and triples (with the word's edges, so also its affixes) and a
lexicon score it for each language, and learned transitions carry the evidence along the text. A
text's language is the one that holds most of its words' probability.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

#: Texts of each language that the model is fitted on at most.
TEXTS_PER_LANGUAGE = 150
CHAIN, BLOCK = 32, 8
BUCKETS = 1 << 16
SLICE_CHARS = 300_000
UNKNOWN = "und"
#: Least share of a text's words in its main language for the text to be kept in a corpus.
LEAST_SHARE = 0.35


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


class Words:
    """The words (runs of letters) of texts, as arrays of hashed features."""

    def __init__(self, texts: list[str]):
        lowered = [t.lower() for t in texts]
        codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "replace"), np.uint32)
        is_letter = letters()[codes]
        at = np.flatnonzero(is_letter)
        codes = codes * is_letter
        here = codes[at]
        first = ~is_letter[at - 1]
        self.start = np.flatnonzero(first)
        self.n = len(self.start)
        self.size = np.diff(np.r_[self.start, len(at)])
        pair = here * np.uint32(0x9E3779B1) + codes[at + 1] * np.uint32(0x85EBCA77)
        self.pairs = (pair >> np.uint32(16)).astype(np.int32)
        self.triples = ((pair * np.uint32(0xC2B2AE3D) + codes[at - 1] * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.int32)
        if self.n:
            place = np.arange(len(at), dtype=np.uint32) - np.repeat(self.start.astype(np.uint32), self.size)
            mixed = (here + np.uint64(7)) * (place * np.uint64(0xD6E8FEB86659FD93) + np.uint64(0xA0761D6478BD642F))
            self.hash = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), self.start)
        else:
            self.hash = np.empty(0, np.uint64)
        ends = np.cumsum([len(t) + 1 for t in lowered])
        self.counts = np.diff(np.r_[0, np.searchsorted(at[self.start], ends + 1)])  # words of each text


class Tagger:
    """Weights of the field and inference over chains of words."""

    def __init__(self, languages: list[str], lexicon: np.ndarray):
        k = len(languages)
        self.languages, self.lexicon = languages, lexicon
        self.pairs, self.triples = np.zeros((BUCKETS, k), np.float32), np.zeros((BUCKETS, k), np.float32)
        self.entries = np.zeros((len(lexicon) + 1, k), np.float32)
        self.moves = np.where(np.eye(k, dtype=bool), 2.0, -1.0).astype(np.float32)

    def entry(self, words: Words) -> np.ndarray:
        """Row of each word in the lexicon; the last row is for unlisted words."""
        if not len(self.lexicon):
            return np.zeros(words.n, np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, words.hash), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words.hash, at, len(self.lexicon))

    def scores(self, words: Words) -> np.ndarray:
        letters_sum = np.add.reduceat(self.pairs[words.pairs] + self.triples[words.triples], words.start, axis=0)
        return letters_sum + self.entries[self.entry(words)]

    def marginals(self, scores: np.ndarray, held: np.ndarray, pair_sums: bool = False):
        """Forward-backward over chains: ``scores`` (chain, place, language), ``held`` marks real words."""
        e = np.exp(scores - scores.max(-1, keepdims=True))
        a = np.exp(self.moves)
        forward, back = np.empty_like(e), np.ones_like(e)
        state = e[:, 0]
        for t in range(e.shape[1]):
            state = state if t == 0 else (state @ a) * e[:, t]
            state = state / state.sum(-1, keepdims=True)
            forward[:, t] = state
        for t in range(e.shape[1] - 2, -1, -1):
            b = (e[:, t + 1] * back[:, t + 1]) @ a.T
            back[:, t] = np.where(held[:, t + 1, None], b / b.sum(-1, keepdims=True), 1.0)
        p = forward * back
        p /= p.sum(-1, keepdims=True)
        p *= held[:, :, None]
        if not pair_sums:
            return p
        both = np.zeros_like(a)
        for t in range(e.shape[1] - 1):
            right = e[:, t + 1] * back[:, t + 1]
            z = np.einsum("si,ij,sj->s", forward[:, t], a, right)
            both += np.einsum("si,sj,s->ij", forward[:, t], right, held[:, t + 1] / z) * a
        return p, both

    def tag(self, texts: list[str]) -> np.ndarray:
        """Probability mass of each language over the words of each text."""
        words, k = Words(texts), len(self.languages)
        chains = -(-words.counts // CHAIN)
        first_chain = np.cumsum(chains) - chains
        slot = np.arange(words.n) + np.repeat(first_chain * CHAIN - (np.cumsum(words.counts) - words.counts), words.counts)
        mass = np.zeros((len(texts), k))
        if words.n:
            scores = np.zeros((chains.sum() * CHAIN, k), np.float32)
            held = np.zeros(len(scores), bool)
            scores[slot], held[slot] = self.scores(words), True
            p = self.marginals(scores.reshape(-1, CHAIN, k), held.reshape(-1, CHAIN)).sum(1, dtype=np.float64)
            some = chains > 0
            mass[some] = np.add.reduceat(p, first_chain[some], axis=0)
        return mass


def fit(texts: list[tuple[str, str]], passes: int = 8, seed: int = 1) -> Tagger | None:
    """Fit on (text, language) pairs by stochastic gradient steps; None if no text has a word.

    In half of the training chains a later part comes from other texts, so that the transitions
    learn how texts switch language.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in texts})
    words = Words([t for t, _ in texts])
    if not words.n:
        return None
    gold = np.repeat([languages.index(lang) for _, lang in texts], words.counts)
    listed, seen = np.unique(words.hash, return_counts=True)
    model = Tagger(languages, listed[seen >= 5])
    entry = model.entry(words)
    blocks = np.resize(np.arange(words.n), -(-words.n // CHAIN) * CHAIN).reshape(-1, CHAIN // BLOCK, BLOCK)
    late = (np.arange(CHAIN // BLOCK) >= rng.integers(1, CHAIN // BLOCK + 1, len(blocks))[:, None]) & (rng.random(len(blocks)) < 0.5)[:, None]
    chains = blocks.copy()
    chains[late] = blocks[rng.integers(0, len(blocks), late.sum()), rng.integers(0, CHAIN // BLOCK, late.sum())]
    parts = []
    for w in np.array_split(rng.permutation(chains.reshape(-1, CHAIN)), len(chains) // 400 + 1):
        size = words.size[w.ravel()]
        start = np.cumsum(size) - size
        chars = np.arange(size.sum()) + np.repeat(words.start[w.ravel()] - start, size)
        parts.append((words.pairs[chars], words.triples[chars], entry[w.ravel()], start, size, gold[w]))
    weights = (model.pairs, model.triples, model.entries, model.moves)
    gained = [np.full(w.shape, 1e-3, np.float32) for w in weights]
    total = lambda index, rows, n: np.stack([np.bincount(index, rows[:, k], n) for k in range(rows.shape[1])], 1)
    for _ in range(passes):
        for pairs, triples, listed, start, size, y in parts:
            scores = np.add.reduceat(model.pairs[pairs] + model.triples[triples], start, axis=0) + model.entries[listed]
            p, both = model.marginals(scores.reshape(*y.shape, -1), np.ones(y.shape, bool), pair_sums=True)
            error = (np.eye(len(languages), dtype=np.float32)[y] - p).reshape(-1, len(languages))
            by_char = np.repeat(error, size, axis=0)
            true_moves = np.zeros_like(both)
            np.add.at(true_moves, (y[:, :-1], y[:, 1:]), 1)
            slopes = (total(pairs, by_char, BUCKETS), total(triples, by_char, BUCKETS), total(listed, error, len(model.entries)), true_moves - both)
            for weight, g, slope in zip(weights, gained, slopes):
                g += slope.astype(np.float32) ** 2
                weight += (0.1 * slope / np.sqrt(g)).astype(np.float32)
    return model


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list[tuple[str, str]]:
    """At most ``TEXTS_PER_LANGUAGE`` texts of each language, by the order of a hash of their ids.

    Of rows that repeat an id and language only one is sent, however many there are.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), key.alias("key"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key", "id"))
    chosen = rows.withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE).select("id").distinct()
    found = docs.join(F.broadcast(chosen), docs[id_col] == chosen["id"], "left_semi").groupBy(id_col, lang_col).agg(F.min(text_col).alias("text")).select("text", lang_col)
    return sorted((t, lang) for t, lang in found.collect() if t is not None and lang is not None)


def predict_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score`` (that language's share of the words).

    The model is fitted on a bounded sample of ``labelled`` and sees nothing of ``docs`` but whole
    texts. A null text or one without a letter is ``und`` with score 0, as is every text if there
    is nothing to learn from.
    """
    return tag_rows(docs.select(F.col(id_col), F.col(text_col)), fit(labelled_sample(labelled, id_col, text_col, lang_col)), text_col).drop(text_col)


def _slices(text: str) -> Iterator[str]:
    """The text in parts that end at white space, each little longer than ``SLICE_CHARS``."""
    at = 0
    while at < len(text):
        to = at + SLICE_CHARS
        while to < len(text) and not text[to].isspace():
            to += 1
        yield text[at:to]
        at = to


def _portions(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and their texts or parts of texts, about ``SLICE_CHARS`` characters at a time."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for part in _slices(text.as_py() or ""):
            owners.append(i)
            parts.append(part)
            size += len(part)
            if size >= SLICE_CHARS:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def tag_rows(docs: DataFrame, model: Tagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            mass = np.zeros((batch.num_rows, len(model.languages) if model else 1))
            for owners, parts in _portions(batch.column(text_col)) if model else ():
                np.add.at(mass, owners, model.tag(parts))
            total, best = mass.sum(1), mass.argmax(1)
            names = [model.languages[k] if t else UNKNOWN for k, t in zip(best, total)]
            scores = np.divide(mass.max(1), total, out=np.zeros(len(total)), where=total > 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    kind = StructType([*docs.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.mapInArrow(tagged, kind)


def keep_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a main language, with their own columns.

    A missing language is filled in. With nothing to learn from, all rows stay.
    """
    model = fit(labelled_sample(docs, id_col, text_col, lang_col))
    if model is None:
        return docs
    packed = docs.select(F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    kept = tag_rows(packed, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    own = [F.coalesce(f"row.{c}", "lang_pred").alias(c) if c == lang_col else F.col(f"row.{c}").alias(c) for c in docs.columns]
    return kept.select(*own)
