"""Secret scans: known forms of credentials, and strings too random to be prose.

A string of mixed letters and digits is random if some window of it has a high Shannon entropy.
The window slides over the string and keeps character counts up to date as it moves. All work is
done by column expressions in one scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.native import joined, let, redacted, spans_of, touching

#: kind and pattern, in rank order.
FORMS = [
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]{16,}"),
    ("hex", r"[0-9a-f]{24,}"),
]
#: Unbroken strings of 20 or more characters with a digit; the look-behind starts only at their start.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
#: Strings that look random but are not secret: placeholders, UUIDs, runs of the alphabet.
ALLOWED = (
    r"(?i)example|sample|placeholder|dummy|x{6}|0{8}|12345678|abcdefgh"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
)
WINDOW = 20
#: Least entropy in bits of a window, by the narrowest class that holds the whole string.
CLASS_ENTROPY = [("^[0-9+/_=-]+$", 9.0), ("^[0-9A-Fa-f]+$", 2.9), ("^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.3), ("", 3.6)]


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy of ``window`` characters in a row (0 for a shorter string).

    The state holds the count of each character in the window and the sum of c * log2(c); each step
    counts one character in and one out.
    """
    weight = lambda c: F.when(c > 0, c * F.log2(c)).otherwise(0.0)
    codes = F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(127)))
    return let(codes, lambda c: _peak_of_codes(c, F.length(value), window, weight))


def _peak_of_codes(codes: Column, length: Column, window: int, weight: Callable[[Column], Column]) -> Column:
    code = lambda i: F.get(codes, i - 1)

    def step(s: Column, i: Column) -> Column:
        def moved(x: Column) -> Column:
            new, old = x["new"], x["old"]
            entering = s["counts"][new]
            leaving = F.when(old >= 0, F.get(s["counts"], old) + F.when(old == new, 1).otherwise(0)).otherwise(0)
            total = s["total"] + weight(entering + 1) - weight(entering) + weight(leaving - 1) - weight(leaving)
            return let(total, lambda t: F.struct(
                F.transform(s["counts"], lambda c, k: c + F.when(k == new, 1).otherwise(0) - F.when(k == old, 1).otherwise(0)).alias("counts"),
                t.alias("total"),
                F.when(i >= window, F.greatest(s["best"], F.log2(F.lit(float(window))) - t / window)).otherwise(s["best"]).alias("best"),
            ))

        old = F.when(i > window, code(i - window)).otherwise(-1)
        return let(F.struct(code(i).alias("new"), old.alias("old")), moved)

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), length), start, step, lambda s: s["best"])


def is_random(value: Column) -> Column:
    """Whether a candidate's peak entropy reaches the limit of its character class."""
    limit = F.lit(CLASS_ENTROPY[-1][1])
    for pattern, least in reversed(CLASS_ENTROPY[:-1]):
        limit = F.when(value.rlike(pattern), least).otherwise(limit)
    return value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED) & (peak_entropy(value) >= limit)


def secret_spans(text: Column) -> tuple[Column, Column]:
    """Spans of the known forms, and of random strings that none of those touches."""
    enough = lambda v: F.length(F.regexp_extract(v, FORMS[0][1], 1)) >= 6
    known = F.concat(*[
        spans_of(text, pattern, kind, rank, enough if kind == "assign" else None)
        for rank, (kind, pattern) in enumerate(FORMS)
    ])
    return known, spans_of(text, CANDIDATE, "entropy", len(FORMS), is_random)


def _apart(spans: Column, known: Column) -> Column:
    return let(touching(spans, known), lambda t: F.filter(spans, lambda s, i: ~F.get(t, i)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``known`` and ``random`` spans (null text: none)."""
    known, random = secret_spans(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.col(id_col), F.struct(known.alias("known"), random.alias("random")).alias("s")).select(
        id_col, F.col("s.known").alias("known"), _apart(F.col("s.random"), F.col("s.known")).alias("random"))


def mask_secrets(text: Column) -> Column:
    """The text with every secret replaced by ``<SECRET>``; null stays null."""
    known, random = secret_spans(text)
    return redacted(text, F.concat(known, random), lambda kind: F.lit("<SECRET>"))


def summarise_secrets(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by known form, a digest of the known spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        id_col, *[count(kind) for kind, _ in FORMS],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.concat("known", "random")).alias("spans"),
    )
