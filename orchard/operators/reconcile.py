"""Comparison of the order message log with the orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Message fields and the orders column that each must agree with; ``eval_set`` compares as text.
COMPARED = {
    "user_id": "user_id",
    "eval_set": "eval_set",
    "order_number": "order_number",
    "order_dow": "order_dow",
    "hour": "order_hour_of_day",
}
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
NUMBER_TYPE = "decimal(38,12)"


def _number(text: Column) -> Column:
    """The value of a text that is a number, however it is spelled; else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(NUMBER_TYPE))


def _differs(field: str) -> Column:
    """Whether a message holds a value for ``field`` that is not the table's."""
    ours, theirs = F.col(field), F.col(f"table_{field}")
    same = ours == theirs if field == "eval_set" else _number(ours) == theirs.cast(NUMBER_TYPE)
    return F.col("in_table") & ours.isNotNull() & ~F.coalesce(same, F.lit(False))


def reconcile_orders(decoded: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order found in the messages or in the table: ``(order_id, n_messages, in_table, wrong_fields)``.

    ``decoded`` has one row per message with text fields, ``orders`` one row per order. Messages
    without a whole number as order id are left out. Messages that say the same are counted before
    they are joined, so an order sent very often costs no more than any other.
    """
    number = _number(F.col("order_id"))
    found = decoded.where("is_valid").where(number == F.floor(number)).withColumn("order_id", number.try_cast("long"))
    said = found.where(F.col("order_id").isNotNull()).groupBy("order_id", *COMPARED).agg(F.count(F.lit(1)).alias("n"))
    table = orders.select(
        "order_id", F.lit(True).alias("in_table"), *[F.col(column).alias(f"table_{field}") for field, column in COMPARED.items()]
    )
    both = said.join(table, "order_id", "full_outer").withColumn("in_table", F.coalesce("in_table", F.lit(False)))
    wrong = F.array(*[F.when(F.max(_differs(field)), F.lit(field)) for field in COMPARED])
    return both.groupBy("order_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_messages"),
        F.max("in_table").alias("in_table"),
        F.array_compact(wrong).alias("wrong_fields"),
    )
