"""Products that are often bought together, and how surely some of them predict another."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import materialize

#: Orders that must hold a set for it to be frequent, as a number and as a share of all orders.
LEAST_ORDERS, LEAST_PERCENT = 10, 1


def basket_rules(lines: DataFrame) -> DataFrame:
    """``(if_bought, product_id, n_orders, confidence, lift)`` for each frequent set and product in it.

    ``lines`` has one row per ``(order_id, product_id)``. Frequent sets are grown from the products' conditional
    trees, each in one task, so sets of any size are found without building all combinations. A rule finds the
    orders that hold its condition by joining the frequent sets with each other, as every part of one is frequent.
    """
    baskets = materialize(lines.groupBy("order_id").agg(F.collect_list("product_id").alias("items")).select("items"))
    n = baskets.count()
    least = max(LEAST_ORDERS, -(-n * LEAST_PERCENT // 100))
    # Halfway below the limit, so that rounding cannot move it to another whole number.
    support = min((least - 0.5) / n, 1.0) if n else 1.0
    key = F.array_join(F.array_sort("items").cast("array<string>"), ",")
    sets = materialize(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= least).select("items", key.alias("key"), "freq"))
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("product_id")).select(
        F.array_join(F.array_sort(F.array_remove("items", F.col("product_id"))).cast("array<string>"), ",").alias("if_bought"), "product_id", F.col("freq").alias("n_orders"))
    conditions = sets.select(F.col("key").alias("if_bought"), F.col("freq").alias("condition"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product_id"), F.col("freq").alias("alone"))
    confidence = F.col("n_orders") / F.col("condition")
    return rules.join(conditions, "if_bought").join(single, "product_id").select(
        "if_bought", "product_id", "n_orders", confidence.alias("confidence"), (confidence / (F.col("alone") / F.lit(float(n)))).alias("lift"))
