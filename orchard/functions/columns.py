"""Column expressions for text-typed numbers, percentages, composite keys and token splits.

All are built-in Spark expressions (code-generated, no Python at run time). Spark 4 runs with
ANSI mode on, where a bad cast throws; these use ``try_cast`` / ``try_divide`` so dirty input
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What counts as a number in text; a cast alone would also take ``NaN``, ``inf`` and ``7d``.
DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
ASCII_WHITESPACE = "[ \\t\\r\\n\\u000B\\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_zero_double(c: str | Column) -> Column:
    """Text number to double: ``''`` gives 0.0; NULL or non-numeric text gives NULL.

    Surrounding white space is ignored when reading the number (``' 15.0 '`` gives 15.0).
    """
    c = _col(c)
    number = F.when(F.trim(c).rlike(DECIMAL), F.trim(c).try_cast("double"))
    return F.when(c == F.lit(""), F.lit(0.0)).otherwise(number)


def truncate_toward_zero(c: str | Column) -> Column:
    """Drop the fraction of a double, toward zero, keeping the double type (no overflow)."""
    c = _col(c)
    return c - (c % F.lit(1.0))


def day_gap(c: str | Column) -> Column:
    """A day gap as a whole number of days: ``''`` counts as 0, decimals are truncated."""
    return truncate_toward_zero(blank_as_zero_double(c))


def percent_string(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 * a / b`` rounded half up to a whole number, written ``'13.0%'``; NULL if b is 0."""
    ratio = F.try_divide(_col(numerator) * F.lit(100.0), _col(denominator))
    return F.concat(F.round(ratio, 0).cast("string"), F.lit("%"))


def composite_key(*parts: str | Column, sep: str = "_") -> Column:
    """Join id columns as decimal text with ``sep`` (``'12_345'``)."""
    return F.concat_ws(sep, *[_col(p).cast("string") for p in parts])


def key_part(key: str | Column, index: int, sep: str = "_") -> Column:
    """Part ``index`` (1-based) of a composite key."""
    return F.split_part(_col(key), F.lit(sep), F.lit(index))


def split_keep_empty(text: str | Column, pattern: str = " ") -> Column:
    """Split at every match of ``pattern`` keeping empty pieces (``' a  b '`` → ``['', 'a', '', 'b', '']``)."""
    return F.split(_col(text), pattern, -1)


def split_words(text: str | Column, pattern: str = ASCII_WHITESPACE) -> Column:
    """Split at runs of ``pattern`` and drop empty pieces."""
    return F.filter(F.split(_col(text), pattern, -1), lambda t: F.length(t) > 0)


def join_long_tokens(tokens: str | Column, sep: str = "/") -> Column:
    """Keep tokens longer than one character and join them with ``sep`` (``['ab', 'c']`` → ``'ab'``)."""
    return F.array_join(F.filter(_col(tokens), lambda t: F.length(t) > 1), sep)
