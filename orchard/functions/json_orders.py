"""Decoding of order messages: JSON text to seven text fields, with bad messages kept.

Fields are declared as strings, so numbers keep their JSON spelling (``2``, ``0.0``) and a
quoted number gives its content (``"3"`` and ``3`` both give ``'3'``). A message is valid when it
is one JSON object; ``''``, ``null``, arrays, truncated text and SQL NULL are invalid and keep
their raw text instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FIELDS = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "hour", "day"]
ORDER_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ORDER_FIELDS]))
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Stands on both sides of a number that was made a string; this code point never stands in text.
MARK = "\ufdd0"
#: A whole number value outside strings, after whatever stands between it and the last one; strings are skipped whole.
BARE_NUMBER = (
    r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?![0-9.eE:+-]|\s++:)"
)


def parse_order_json(value: Column) -> Column:
    """The text's one JSON object with text fields, numbers as they are spelt; NULL if it is anything else.

    The text is read as the first element of an array whose second is made from the text's hash. Only if
    the array has these two elements was the text read to its end as one value.
    """
    spelt = F.regexp_replace(value, BARE_NUMBER, f'$1"{MARK}$2{MARK}"')
    end = F.xxhash64(value).cast("string")
    array = F.from_json(F.concat(F.lit("["), spelt, F.lit(f',{{"{ORDER_FIELDS[0]}":"'), end, F.lit('"}]')), ORDER_SCHEMA, STRICT)
    whole = (F.size(array) == 2) & (F.get(array, F.lit(1))[ORDER_FIELDS[0]] == end) & value.rlike(r"^\s*\{")
    return F.when(whole, F.get(array, F.lit(0)))


def _as_spelt(field: Column) -> Column:
    """The field without the marks around numbers, at the top or inside a nested value."""
    return F.regexp_replace(field, f'"?{MARK}"?', "")


def decode_orders(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add the seven order fields, ``is_valid`` and ``raw`` (the text of invalid messages).

    Valid means that the text is exactly one JSON object. A field that holds an object or array gives
    its JSON text. Invalid rows get NULL fields.
    """
    keep = keep if keep is not None else [c for c in messages.columns if c != value_col]
    value = F.col(value_col)
    out = messages.select(*keep, value.alias("_value"), parse_order_json(value).alias("_o"))
    fields = [_as_spelt(F.col(f"_o.{name}")).alias(name) for name in ORDER_FIELDS]
    valid = F.col("_o").isNotNull()
    return out.select(*keep, *fields, valid.alias("is_valid"), F.when(~valid, F.col("_value")).alias("raw"))
