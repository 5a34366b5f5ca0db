"""Quality rules: word and line repetition, and how far a text's character classes and common
words lie from those of ordinary text in the same languages.

Everything is a column expression, so a table is judged in one scan without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.native import SPACE, let, words_of
from orchard.session import materialize

#: Common short words of four languages.
COMMON_WORDS = {
    "en": "the of and to in is that for it was on are as with be by at this from or an have not",
    "fr": "le les des et un une du que qui dans pour sur au pas par il elle ce ne est avec",
    "de": "der die das und den von zu mit sich des auf ist im dem nicht ein eine als auch es",
    "es": "el los las y en del se por con una su para lo como más al o este sí pero",
}
#: Each has its own place in the histogram of words.
LISTED_WORDS = sorted({w for listed in COMMON_WORDS.values() for w in listed.split()})
#: Character classes of the histogram beside small letters: capitals, digits, sentence marks, symbols.
CHAR_CLASSES = [r"[\p{Lu}\p{Lt}]", r"\p{Nd}", r"[.,;:!?'\"()-]", r"[#*$%&|<>]"]
SYMBOLS = 4
MIN_WORDS, MAX_REPEATED = 50, 0.5
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.23, 0.25
HISTOGRAM_MIN_WORDS = 100


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more."""
    windows = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
    )
    repeats = lambda r: F.array_distinct(F.filter(r, lambda x, k: F.get(r, k - 1) == x))

    def starts(h: Column, found: Column) -> Column:
        """Places of the repeated windows: by lookup if they are few kinds, else by sorting."""
        looked_up = F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(found, x), i)), F.isnotnull)
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        by_order = let(ranked, lambda r: F.sort_array(F.transform(
            F.filter(r, lambda x, k: (F.get(r, k - 1)["h"] == x["h"]) | (F.get(r, k + 1)["h"] == x["h"])),
            lambda x: x["i"],
        )))
        return F.when(F.size(found) <= 64, looked_up).otherwise(by_order)

    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
        F.lit(0), lambda a, x: a + x,
    )
    return let(words, lambda w: let(windows(w), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        let(let(F.sort_array(h), repeats), lambda found: let(starts(h, found), covered)),
    ).otherwise(0)))


def char_counts(text: Column) -> Column:
    """Characters of each class: small letters, capitals, digits, sentence marks, symbols, the rest.

    Small letters, most of any text, are taken out once; the other classes are counted in what stays.
    """
    count = lambda rest, p: F.regexp_count(rest, F.lit(p)).cast("double")
    return let(F.regexp_replace(text, r"[\p{Ll}\p{Lo}]+", ""), lambda rest: let(
        F.array((F.length(text) - F.length(rest)).cast("double"), *[count(rest, p) for p in CHAR_CLASSES]),
        lambda c: F.concat(c, F.array(F.length(F.regexp_replace(rest, r"\s+", "")) + c[0] - _total(c))),
    ))


def word_counts(words: Column) -> Column:
    """How often each of ``LISTED_WORDS`` occurs, in their order, then the number of all other words."""
    return let(F.filter(words, lambda x: x.isin(LISTED_WORDS)), lambda c: F.concat(
        F.transform(F.array(*map(F.lit, LISTED_WORDS)), lambda x: (F.size(c) - F.size(F.array_remove(c, x))).cast("double")),
        F.array((F.size(words) - F.size(c)).cast("double"))))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def shares(counts: Column) -> Column:
    """Counts over their sum, or zeros."""
    return let(_total(counts), lambda n: F.transform(counts, lambda x: F.when(n > 0, x / n).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: term(x, (x + y) / 2) + term(y, (x + y) / 2))
    return F.sqrt(F.greatest(_total(parts) / 2, F.lit(0.0)))


def measured(text: Column) -> Column:
    """One struct with all counts of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return let(words_of(text), lambda w: let(char_counts(text), lambda c: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        c[SYMBOLS].cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        shares(c).alias("char_shares"),
        let(F.split(F.lower(text), SPACE + "+"), lambda x: shares(word_counts(x))).alias("word_shares"),
    )))


def language_references(counts: DataFrame) -> list[dict]:
    """Histograms of each language over texts of ``HISTOGRAM_MIN_WORDS`` words or more.

    ``counts`` has ``lang``, ``n_words`` and the histograms of ``measured``. Character classes take their medians,
    which junk texts do not move; words, most of them too rare for a median, take their means. One
    row per language comes to the driver. Without such texts the list is empty, and no text is
    rejected for its histograms.
    """
    each = lambda name, n, f: F.array(*[f(F.col(name)[i]) for i in range(n)]).alias(name)
    rows = counts.where(F.col("lang").isNotNull() & (F.col("n_words") >= HISTOGRAM_MIN_WORDS)).groupBy("lang").agg(
        each("char_shares", len(CHAR_CLASSES) + 2, lambda x: F.percentile_approx(x, 0.5, 1000)),
        each("word_shares", len(LISTED_WORDS) + 1, F.avg)).collect()
    unit = lambda xs: [x / (sum(xs) or 1.0) for x in xs]
    return [{"lang": r["lang"]} | {k: unit(r[k]) for k in ("char_shares", "word_shares")} for r in sorted(rows, key=lambda r: r["lang"])]


def verdict(m: Column | None, lang: Column, references: list[dict]) -> tuple[Column, Column]:
    """(base_failed, kept) from the columns of ``measured``, or from a struct ``m`` of them.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or with over half of them in
    repeated windows. From ``HISTOGRAM_MIN_WORDS`` words on, it is also rejected if a histogram
    lies too far from the reference of its language, or from all of them if that is null or has none.
    Few words fill a histogram by chance, so ``MAX_WORD_DISTANCE`` is widened by one over the root of their number.
    """
    at = (lambda k: F.col(k)) if m is None else (lambda k: m[k])
    failed = (at("n_words") < MIN_WORDS) | (at("n_repeat_words") > MAX_REPEATED * at("n_words"))
    if not references:
        return failed, ~failed
    unknown = ~F.coalesce(lang.isin([r["lang"] for r in references]), F.lit(False))
    most = {"char_shares": F.lit(MAX_CHAR_DISTANCE), "word_shares": MAX_WORD_DISTANCE + 1 / F.sqrt(F.greatest(at("n_words"), F.lit(1)))}
    near = lambda name: reduce(lambda a, b: a | b, [
        (unknown | (lang == r["lang"])) & (jensen_shannon(at(name), F.array(*map(F.lit, r[name]))) <= most[name]) for r in references])
    return failed, ~failed & ((at("n_words") < HISTOGRAM_MIN_WORDS) | (near("char_shares") & near("word_shares")))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its id, the counts, ``base_failed`` and ``kept``.

    Other columns of ``docs`` are ignored. The counts are stored once, so texts are read once.
    """
    counts = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), measured(F.col(text_col)).alias("m")
    ).select("id", "lang", "m.*"))
    failed, kept = verdict(None, F.col("lang"), language_references(counts))
    return counts.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), kept.alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.split(F.lower(text), SPACE + "+").alias("w"), shares(char_counts(text)).alias("char_shares")
    ).select("lang", F.size("w").alias("n_words"), "char_shares", shares(word_counts(F.col("w"))).alias("word_shares"))
    references = language_references(counts)
    return docs.where(let(measured(F.col(text_col)), lambda m: verdict(m, F.col(lang_col), references)[1]))
