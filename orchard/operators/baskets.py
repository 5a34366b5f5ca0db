"""Order-history features for reorder prediction.

Inputs are an orders table (``order_id, user_id, eval_set, order_number, order_dow,
order_hour_of_day, days_since_prior_order``) and order-line tables (``order_id, product_id,
add_to_cart_order, reordered``). Orders are unique per ``order_id`` and lines per
``(order_id, product_id)``; exported copies of a row are identical, so de-duplication keeps any.

Scale notes. Lines are de-duplicated *after* the join with orders: both the join and the
``(order_id, product_id)`` de-duplication are clustered on ``order_id``, so one shuffle of the
line table serves both. Orders, lines and a user's products rarely repeat, so they are dealt out to as
many tasks as their number asks for before they are grouped (see ``deal_out``). Per-product aggregates
are hash aggregates with a map-side partial step, so a product that appears in most orders is reduced before it is shuffled. Arg-max
is ``max(struct(...))``, not a sort of whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import blank_as_zero_double, composite_key, day_gap, percent_string
from orchard.operators.relational import deal_out, global_row_number

ORDER_KEYS = ["order_id"]
LINE_KEYS = ["order_id", "product_id"]

# The reorder model's inputs, in formula order.
REORDER_FEATURES = [
    "u_avg_day_gap",
    "u_ord_cnt",
    "u_prod_size",
    "u_prod_uni_size",
    "u_avg_ord_prods",
    "prod_sum_rod",
    "prod_rod_rate",
    "prod_cnt",
]


def distinct_orders(orders: DataFrame) -> DataFrame:
    return deal_out(orders, "order_id", orders.count()).dropDuplicates(ORDER_KEYS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    return deal_out(lines, "order_id", lines.count()).dropDuplicates(LINE_KEYS)


def lines_with_orders(orders: DataFrame, lines: DataFrame, how: str = "inner") -> DataFrame:
    """Lines joined to their order, one row per ``(order_id, product_id)``.

    With ``how="left"`` lines without an order stay, and have no user.

    Columns: order_id, product_id, user_id, order_number, order_dow, order_hour_of_day,
    add_to_cart_order, reordered (NULL kept).
    """
    o = orders.select("order_id", "user_id", "order_number", "order_dow", "order_hour_of_day")
    line = lines.select("order_id", "product_id", "add_to_cart_order", "reordered")
    return (
        deal_out(line, "order_id", lines.count())
        .join(o, "order_id", how)
        .dropDuplicates(LINE_KEYS)
        .select(
            "order_id", "product_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
            "add_to_cart_order", "reordered",
        )
    )


def orders_gap_clean(orders: DataFrame) -> DataFrame:
    """Orders with ``days_since_prior_order`` read as a number ``dspo`` ('' → 0.0, junk → NULL)."""
    return distinct_orders(orders).select(
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        blank_as_zero_double("days_since_prior_order").alias("dspo"),
    )


def product_features(lines: DataFrame) -> DataFrame:
    """Per product: ``prod_sum_rod`` (reorders), ``prod_cnt`` (lines), ``prod_rod_rate`` (mean reordered)."""
    return product_totals(distinct_lines(lines.select(*LINE_KEYS, "reordered")))


def product_totals(lines: DataFrame) -> DataFrame:
    """``product_features`` of lines without copies."""
    return (
        lines.groupBy("product_id")
        .agg(
            F.coalesce(F.sum("reordered"), F.lit(0)).cast("long").alias("prod_sum_rod"),
            F.count(F.lit(1)).alias("prod_cnt"),
            F.avg("reordered").alias("prod_rod_rate"),
        )
        .select("product_id", "prod_sum_rod", "prod_cnt", "prod_rod_rate")
    )


def products_by_reorders(lines: DataFrame) -> DataFrame:
    """Products ranked 1..n by reorders, most first, ties by product id."""
    per_product = product_features(lines).select("product_id", "prod_sum_rod")
    return global_row_number(per_product, [F.col("prod_sum_rod").desc(), F.col("product_id").asc()]).select(
        "product_id", "prod_sum_rod", "rank"
    )


def user_order_gap(orders: DataFrame) -> DataFrame:
    """Per user: mean whole-day gap (first orders count as 0, junk skipped) and order count."""
    return (
        distinct_orders(orders.select("order_id", "user_id", "days_since_prior_order"))
        .groupBy("user_id")
        .agg(F.avg(day_gap("days_since_prior_order")).alias("u_avg_day_gap"), F.count(F.lit(1)).alias("u_ord_cnt"))
    )


def user_product_sets(joined: DataFrame) -> DataFrame:
    """Per user: sorted distinct products, their number and the number of lines."""
    return joined.groupBy("user_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("u_prod_records"),
        F.count(F.lit(1)).alias("u_prod_size"),
    ).select(
        "user_id",
        "u_prod_records",
        F.size("u_prod_records").cast("long").alias("u_prod_uni_size"),
        "u_prod_size",
    )


def user_product_records(joined: DataFrame) -> DataFrame:
    """The saved record table: distinct products as ``'1,5,9'`` text, their number and line count."""
    sets = user_product_sets(joined)
    return sets.select(
        "user_id",
        F.col("u_prod_uni_size").alias("prod_uni_size"),
        F.array_join(F.transform("u_prod_records", lambda p: p.cast("string")), ",").alias("prod_records"),
        F.col("u_prod_size").alias("prod_size"),
    )


def user_basket_size(joined: DataFrame) -> DataFrame:
    """Per user: mean lines per order, over orders that have lines."""
    per_order = joined.groupBy("user_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("user_id").agg(F.avg("n").alias("u_avg_ord_prods"))


def user_features(orders: DataFrame, joined: DataFrame) -> DataFrame:
    """Six user features; users without joined lines drop out (inner joins)."""
    sets = user_product_sets(joined).drop("u_prod_records")
    return (
        user_order_gap(orders)
        .join(sets, "user_id")
        .join(user_basket_size(joined), "user_id")
        .select("user_id", "u_avg_day_gap", "u_ord_cnt", "u_prod_size", "u_prod_uni_size", "u_avg_ord_prods")
    )


def reorder_rate_by_time(joined: DataFrame) -> DataFrame:
    """Prior lines and their reorder rate per (order weekday, hour of day).

    ``joined`` must carry ``order_dow`` and ``order_hour_of_day``; a hash aggregate over at most
    7 x 24 groups, reduced in every task before the shuffle.
    """
    return joined.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("reordered"), F.lit(0)).cast("long").alias("n_reordered"),
        F.avg("reordered").alias("reorder_rate"),
    )


def user_product_features(joined: DataFrame) -> DataFrame:
    """Per (user, product): line count, mean cart position and the latest order holding it.

    The latest order is the largest ``(order_number, order_id)``; one aggregate computes all.
    """
    last = F.max(F.struct("order_number", "order_id", "order_hour_of_day")).alias("_last")
    return joined.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders_cnt"),
        F.avg("add_to_cart_order").alias("avg_pos_in_cart"),
        last,
    ).select(
        "user_id",
        "product_id",
        "orders_cnt",
        "avg_pos_in_cart",
        F.col("_last.order_number").alias("max_ord_num"),
        F.col("_last.order_id").alias("last_order_id"),
        F.col("_last.order_hour_of_day").alias("last_order_hour"),
    )


def user_product_rate(features: DataFrame) -> DataFrame:
    """``orders_cnt / max_ord_num`` as a whole percentage string (``'67.0%'``)."""
    return features.select("user_id", "product_id", percent_string("orders_cnt", "max_ord_num").alias("user_prod_rate"))


def label_pairs(prior: DataFrame, train: DataFrame, rows: int) -> DataFrame:
    """Every (user, product) of either side, about ``rows`` lines; ``label`` is 1 if it is in ``train``.

    One union and one aggregate replace two DISTINCTs and a full outer join.
    """
    keys = ["user_id", "product_id"]
    lines = prior.select(*keys, F.lit(0).alias("label")).unionByName(train.select(*keys, F.lit(1).alias("label")))
    return deal_out(lines, "user_id", rows).groupBy(*keys).agg(F.max("label").cast("int").alias("label"))


def reorder_labels(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Every (user, product) in prior or train orders; ``label`` 1 if in a train order."""
    users = orders.select("order_id", "user_id")
    rows = prior_lines.count() + train_lines.count()
    return label_pairs(prior_lines.join(users, "order_id"), train_lines.join(users, "order_id"), rows)


def reorder_training_set(labels: DataFrame, users: DataFrame, products: DataFrame, rows: int = 0) -> DataFrame:
    """Labels, about ``rows``, with user and product features; pairs without either drop out.

    A product has one label for each user at most, so labels are dealt out by product as well. So are the
    products, or the join would take their fewer tasks.
    """
    with_users, products = (deal_out(df, "product_id", rows) for df in (labels.join(users, "user_id"), products))
    return with_users.join(products, "product_id").select(
        "user_id",
        "product_id",
        "label",
        "u_avg_day_gap",
        "u_ord_cnt",
        "u_prod_size",
        "u_prod_uni_size",
        "u_avg_ord_prods",
        "prod_sum_rod",
        "prod_cnt",
        "prod_rod_rate",
    )


def feature_vectors(training: DataFrame, features: list[str] = REORDER_FEATURES) -> DataFrame:
    """Rows with all features present: ``features`` as an array of doubles and ``label`` as double."""
    complete = training.dropna(subset=features)
    return complete.select(
        "user_id",
        "product_id",
        F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
        F.col("label").cast("double").alias("label"),
    )


def user_key_lines(joined: DataFrame, user_id: int) -> DataFrame:
    """One user's lines under a ``'user_product'`` key, numbered newest order first.

    The prefix test on the composite key is ``user_id = u`` in disguise; it is written as both
    so the equality reaches the scan and the key test states the intent.
    """
    keyed = joined.where(F.col("user_id") == F.lit(user_id)).select(
        composite_key("user_id", "product_id").alias("user_prod"),
        "order_id",
        "order_number",
        "order_hour_of_day",
        "add_to_cart_order",
    )
    keyed = keyed.where(F.col("user_prod").startswith(F.lit(f"{user_id}_")))
    return global_row_number(keyed, [F.col("order_id").desc(), F.col("add_to_cart_order").asc(), F.col("user_prod")])
