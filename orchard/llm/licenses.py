"""Licence scans: find licence notices by the relative positions of their rare words.

A text is reduced once to its licence words and their positions. Each notice is indexed by its
rarest words; where one occurs, the notice is laid over the text at that place and scored by the
weight of its words that stand where they should. Its key phrase must stand in full, word for word.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.native import let
from orchard.session import materialize

#: What lies between words: ASCII that is neither a small letter nor a digit.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence by themselves, with their labels.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]
#: Notices of public licences: label, wording, and the phrase in it that must stand in full.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted"),
    ("mit", "released under the mit license", "mit license"),
    ("apache", "licensed under the apache license version", "apache license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("gpl", "licensed under the gnu general public license", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("mpl", "source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", "names of its contributors"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "modify and or distribute this software"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("cc0", "the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work", "waived all copyright"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "commons attribution 4 0 international"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
#: Words of the notices that are too frequent in any text to be indexed.
FREQUENT = set("a and any are by code following for form in into is it of or person provided that the this to use with without".split())
INDEXED, LEAST_SCORE = 3, 0.7
HIT = "struct<at:int,word:string>"


def _placed(phrase: str) -> list[tuple[int, str]]:
    return [(i, w) for i, w in enumerate(phrase.split()) if w not in FREQUENT]


VOCABULARY = sorted({w for _, text, _ in NOTICES for _, w in _placed(text)} | {w for p, _ in PHRASES for w in p.split()})
#: Frequent words that key phrases need. They are kept only beside a word of the vocabulary.
LINKS = sorted({w for _, _, key in NOTICES for w in key.split()} - set(VOCABULARY))


def licence_words(text: Column) -> Column:
    """Struct of the number of words and the licence words among them with their positions."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(lowered, BETWEEN), "")

    def hits(w: Column) -> Column:
        beside = lambda i: F.coalesce(F.get(w, i - 1).isin(VOCABULARY), F.lit(False)) | F.coalesce(F.get(w, i + 1).isin(VOCABULARY), F.lit(False))
        kept = lambda x, i: F.when(x.isin(VOCABULARY) | (x.isin(LINKS) & beside(i)), F.struct(i.alias("at"), x.alias("word")))
        return F.filter(F.transform(w, kept), F.isnotnull)

    return let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), hits(w).cast(f"array<{HIT}>").alias("hits")))


def phrase_starts(hits: Column, phrase: str) -> Column:
    """Positions where all words of a phrase stand in a row.

    Positions rise from hit to hit, so the words of a place without gaps are the next hits.
    """
    first, *rest = phrase.split()

    def whole(h: Column, i: Column) -> Column:
        stands = h["word"] == first
        for k, w in enumerate(rest, 1):
            stands = stands & F.coalesce((F.get(hits, i + k)["word"] == w) & (F.get(hits, i + k)["at"] == h["at"] + k), F.lit(False))
        return stands

    return F.transform(F.filter(hits, whole), lambda h: h["at"])


def notice_score(hits: Column, wording: str, key: str, weight: dict[str, float]) -> Column:
    """The largest share of a notice's weight found at one place that holds its key phrase, else 0.

    A word that stands ``i`` words into the notice has at most ``i`` hits of the notice before it, so
    only as many hits as the notice has words are looked at for each place.
    """
    wording_words = wording.split()
    placed = _placed(wording)
    total = sum(weight[w] for _, w in placed)
    rare = sorted(placed, key=lambda p: (-weight[p[1]], p))[:INDEXED]
    key_words = range(offset := len(wording[: wording.index(key)].split()), offset + len(key.split()))
    worth = F.array(*[F.lit(weight[w] if (i, w) in placed else 0.0) for i, w in enumerate(wording_words)])
    needed = F.array(*[F.lit(int(i in key_words)) for i in range(len(wording_words))])
    spelt = F.array(*map(F.lit, wording_words))

    def at_place(word: str, distance: int):
        def score(h: Column, i: Column) -> Column:
            near = F.slice(hits, F.greatest(i - distance, F.lit(0)) + 1, len(wording_words))
            start = h["at"] - distance

            def add(s: Column, x: Column) -> Column:
                place = x["at"] - start
                return F.when(F.coalesce(F.get(spelt, place) == x["word"], F.lit(False)), F.struct(
                    (s["weight"] + F.get(worth, place)).alias("weight"), (s["key"] + F.get(needed, place)).alias("key"))).otherwise(s)

            none = F.struct(F.lit(0.0).alias("weight"), F.lit(0).alias("key"))
            share = lambda s: F.when(s["key"] == len(key_words), F.least(s["weight"] / total, F.lit(1.0))).otherwise(0.0)
            return F.when(h["word"] == word, F.aggregate(near, none, add, share))

        return F.array_max(F.transform(hits, score))

    return F.coalesce(F.greatest(*[at_place(w, i) for i, w in rare]), F.lit(0.0))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, word count, places of the known phrases, labels and score.

    A word's weight is its inverse document frequency over all of ``docs``. Null text counts as
    empty; other columns are ignored. The texts are read once: all else works on the stored hits.
    """
    hits = materialize(docs.select(F.col(id_col).alias("id"), licence_words(F.col(text_col)).alias("x")).select("id", "x.*"))
    seen = hits.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word")).where(F.col("word").isin(VOCABULARY)).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in seen.collect()}  # at most one row per listed word
    n = hits.count()
    weight = {w: math.log((n + 1) / (counts.get(w, 0) + 1)) + 0.1 for w in VOCABULARY}
    h = F.col("hits")
    starts = [phrase_starts(h, p).alias(f"p{i}") for i, (p, _) in enumerate(PHRASES)]
    scores = [notice_score(h, text, key, weight).alias(f"s{i}") for i, (_, text, key) in enumerate(NOTICES)]
    none = F.array().cast("array<int>")
    empty = F.struct(*[none.alias(f"p{i}") for i in range(len(PHRASES))], *[F.lit(0.0).alias(f"s{i}") for i in range(len(NOTICES))])
    found = hits.select("id", "n_words", F.when(F.size("hits") > 0, F.struct(*starts, *scores)).otherwise(empty).alias("f"))
    places = F.concat(*[F.col(f"f.p{i}") for i in range(len(PHRASES))])
    labels = lambda pairs: F.filter(F.array(*pairs), F.isnotnull)
    base = labels([F.when(F.size(f"f.p{i}") > 0, label) for i, (_, label) in enumerate(PHRASES)])
    more = labels([F.when(F.col(f"f.s{i}") >= LEAST_SCORE, label) for i, (label, _, _) in enumerate(NOTICES)])
    text_of = lambda xs: F.array_join(F.sort_array(F.array_distinct(xs)), ",")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        text_of(base).alias("base_labels"), text_of(F.concat(base, more)).alias("labels"),
        F.greatest(*[F.col(f"f.s{i}") for i in range(len(NOTICES))]).alias("score"),
    )
