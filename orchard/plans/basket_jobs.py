"""Order-history jobs over ``basket_orders``, ``prior_lines`` and ``train_lines``: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from orchard.operators import baskets as b
from orchard.operators.relational import deal_out, smallest_distinct
from orchard.operators.rules import basket_rules
from orchard.session import materialize, run_folder
from orchard.sources.sinks import replace_table
from orchard.sources.tables import read_table

ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_orders", ORDER_COLUMNS)


def _priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_lines", LINE_COLUMNS)


def _trains(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_lines", LINE_COLUMNS)


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.lines_with_orders(_orders(spark, data_dir), _priors(spark, data_dir))


def _joined_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines with their orders, each user's in one task."""
    return deal_out(_joined(spark, data_dir), "user_id", _priors(spark, data_dir).count())


def orders_gap_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the day gap as a number."""
    return b.orders_gap_clean(_orders(spark, data_dir))


def orders_preview_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 distinct orders with the smallest ids (a distributed top-n, not a sort of the table)."""
    return smallest_distinct(_orders(spark, data_dir), "order_id", 20)


def prior_lines_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines with their order's user, number and hour."""
    return _joined(spark, data_dir).select(
        "order_id", "product_id", "user_id", "order_number", "order_hour_of_day", "add_to_cart_order", "reordered"
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorders, sales and reorder rate per product."""
    return b.product_features(_priors(spark, data_dir))


def products_by_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by reorders."""
    return b.products_by_reorders(_priors(spark, data_dir))


def user_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day gap and order count per user."""
    return b.user_order_gap(_orders(spark, data_dir))


def user_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products, their number and line count per user."""
    return b.user_product_sets(_joined_by_user(spark, data_dir))


def user_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lines per order per user."""
    return b.user_basket_size(_joined_by_user(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six user features in one row."""
    return b.user_features(_orders(spark, data_dir), _joined_by_user(spark, data_dir))


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products often bought together, and how surely the others of a set predict each of them."""
    return basket_rules(read_table(spark, data_dir, "prior_lines", ["order_id", "product_id"]).distinct())


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and mean cart position per user and product."""
    return b.user_product_features(_joined_by_user(spark, data_dir)).select(
        "user_id", "product_id", "orders_cnt", "avg_pos_in_cart"
    )


def user_product_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, id and hour of the latest order holding each user's product."""
    return b.user_product_features(_joined_by_user(spark, data_dir)).select(
        "user_id", "product_id", "max_ord_num", "last_order_id", "last_order_hour"
    )


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both of the above in one aggregate."""
    return b.user_product_features(_joined_by_user(spark, data_dir))


def user_product_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count over the latest order number, as a percentage string."""
    return b.user_product_rate(b.user_product_features(_joined_by_user(spark, data_dir)))


def user_prod_key_lines(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's lines under a composite key, newest order first (the user filter reaches the scan)."""
    orders = _orders(spark, data_dir).where(F.col("user_id") == F.lit(user_id))
    return b.user_key_lines(b.lines_with_orders(orders, _priors(spark, data_dir)), user_id)


def product_reorder_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines and reorder rate by the order's weekday and hour of day."""
    return b.reorder_rate_by_time(_joined(spark, data_dir))


def reorder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior and train pairs labelled 1 when bought in the train order."""
    return b.reorder_labels(b.distinct_orders(_orders(spark, data_dir)), _priors(spark, data_dir), _trains(spark, data_dir))


class OrderHistory:
    """Pairs and features of the reorder model, drawn from one stored copy of the prior lines.

    The copy keeps lines without an order, as products count them too.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.orders = _orders(spark, data_dir)
        priors = _priors(spark, data_dir)
        self.rows = priors.count() + _trains(spark, data_dir).count()
        lines = materialize(b.lines_with_orders(self.orders, priors, how="left"))
        self.joined = lines.where(F.col("user_id").isNotNull())
        self.train = _trains(spark, data_dir).join(b.distinct_orders(self.orders).select("order_id", "user_id"), "order_id")
        self.users = b.user_features(self.orders, deal_out(self.joined, "user_id", self.rows))
        self.products = b.product_totals(lines)

    def labelled_pairs(self) -> DataFrame:
        """Prior and train pairs with their label."""
        return b.label_pairs(self.joined, self.train, self.rows)

    def with_features(self, pairs: DataFrame) -> DataFrame:
        """Labelled pairs joined to user and product features."""
        return b.reorder_training_set(pairs, self.users, self.products, self.rows)


def reorder_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels joined to user and product features."""
    history = OrderHistory(spark, data_dir)
    return history.with_features(history.labelled_pairs())


def reorder_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and eight-feature array per training pair."""
    return b.feature_vectors(reorder_training_set(spark, data_dir))


def basket_feature_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole feature job: save product features, user features and the user record table.

    Tables ``product_features``, ``user_features`` and ``user_pro_records`` are replaced (not
    appended), so a rerun leaves the same tables. Their files go under ``output_dir``, by
    default a new folder under the session's checkpoint root. Returns ``user_pro_records``.
    """
    out = output_dir or run_folder(spark, "basket_features")
    orders = _orders(spark, data_dir)
    priors = _priors(spark, data_dir)
    joined = _joined_by_user(spark, data_dir)
    replace_table(b.product_features(priors), "product_features", f"{out}/product_features")
    replace_table(b.user_features(orders, joined), "user_features", f"{out}/user_features")
    return replace_table(b.user_product_records(joined), "user_pro_records", f"{out}/user_pro_records")


# Expected-result SQL (DuckDB dialect) for the jobs above, over the same tables as views.
BASKET_CTE = """
o AS (SELECT DISTINCT * FROM basket_orders),
l AS (SELECT DISTINCT * FROM prior_lines),
t AS (SELECT DISTINCT * FROM train_lines),
j AS (SELECT l.order_id, l.product_id, o.user_id, o.order_number, o.order_hour_of_day,
             l.add_to_cart_order, l.reordered FROM l JOIN o USING (order_id)),
gap AS (SELECT user_id, AVG(trunc(CASE WHEN days_since_prior_order = '' THEN 0.0
                  ELSE TRY_CAST(trim(days_since_prior_order) AS DOUBLE) END)) AS u_avg_day_gap,
               COUNT(*) AS u_ord_cnt FROM o GROUP BY user_id),
sets AS (SELECT user_id, list(DISTINCT product_id ORDER BY product_id) AS u_prod_records,
                COUNT(DISTINCT product_id) AS u_prod_uni_size, COUNT(*) AS u_prod_size FROM j GROUP BY user_id),
bsize AS (SELECT user_id, AVG(n) AS u_avg_ord_prods FROM (
            SELECT user_id, order_id, COUNT(*) AS n FROM j GROUP BY 1, 2) GROUP BY user_id),
uf AS (SELECT user_id, u_avg_day_gap, u_ord_cnt, u_prod_size, u_prod_uni_size, u_avg_ord_prods
       FROM gap JOIN sets USING (user_id) JOIN bsize USING (user_id)),
pf AS (SELECT product_id, CAST(COALESCE(SUM(reordered), 0) AS BIGINT) AS prod_sum_rod, COUNT(*) AS prod_cnt,
              AVG(reordered) AS prod_rod_rate FROM l GROUP BY product_id),
upf AS (SELECT user_id, product_id, COUNT(*) AS orders_cnt, AVG(add_to_cart_order) AS avg_pos_in_cart,
               arg_max(order_number, (order_number, order_id)) AS max_ord_num,
               arg_max(order_id, (order_number, order_id)) AS last_order_id,
               arg_max(order_hour_of_day, (order_number, order_id)) AS last_order_hour
        FROM j GROUP BY 1, 2),
labels AS (SELECT user_id, product_id, CAST(MAX(label) AS INT) AS label FROM (
             SELECT user_id, product_id, 0 AS label FROM l JOIN o USING (order_id)
             UNION ALL SELECT user_id, product_id, 1 FROM t JOIN o USING (order_id)) GROUP BY 1, 2),
ts AS (SELECT user_id, product_id, label, u_avg_day_gap, u_ord_cnt, u_prod_size, u_prod_uni_size,
              u_avg_ord_prods, prod_sum_rod, prod_cnt, prod_rod_rate
       FROM labels JOIN uf USING (user_id) JOIN pf USING (product_id))
"""

PRODUCT_REORDER_BY_HOUR_SQL = """WITH o AS (SELECT DISTINCT * FROM basket_orders), l AS (SELECT DISTINCT * FROM prior_lines)
SELECT order_dow, order_hour_of_day, COUNT(*) AS n_lines, CAST(COALESCE(SUM(reordered), 0) AS BIGINT) AS n_reordered,
       AVG(reordered) AS reorder_rate
FROM l JOIN o USING (order_id) GROUP BY order_dow, order_hour_of_day"""
ORDERS_GAP_CLEAN_SQL = """SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
  CASE WHEN days_since_prior_order = '' THEN 0.0 ELSE TRY_CAST(trim(days_since_prior_order) AS DOUBLE) END AS dspo
FROM (SELECT DISTINCT * FROM basket_orders)"""
ORDERS_PREVIEW_20_SQL = "SELECT DISTINCT * FROM basket_orders ORDER BY order_id LIMIT 20"
PRIOR_LINES_WITH_ORDERS_SQL = f"WITH {BASKET_CTE} SELECT * FROM j"
PRODUCT_FEATURES_SQL = f"WITH {BASKET_CTE} SELECT product_id, prod_sum_rod, prod_cnt, prod_rod_rate FROM pf"
PRODUCTS_BY_REORDERS_SQL = f"""WITH {BASKET_CTE} SELECT product_id, prod_sum_rod,
  row_number() OVER (ORDER BY prod_sum_rod DESC, product_id) AS rank FROM pf"""
USER_ORDER_GAP_SQL = f"WITH {BASKET_CTE} SELECT * FROM gap"
USER_PRODUCT_SETS_SQL = f"WITH {BASKET_CTE} SELECT user_id, u_prod_records, u_prod_uni_size, u_prod_size FROM sets"
USER_BASKET_SIZE_SQL = f"WITH {BASKET_CTE} SELECT * FROM bsize"
USER_FEATURES_SQL = f"WITH {BASKET_CTE} SELECT * FROM uf"
USER_PRODUCT_STATS_SQL = f"WITH {BASKET_CTE} SELECT user_id, product_id, orders_cnt, avg_pos_in_cart FROM upf"
USER_PRODUCT_LAST_ORDER_SQL = (
    f"WITH {BASKET_CTE} SELECT user_id, product_id, max_ord_num, last_order_id, last_order_hour FROM upf"
)
USER_PRODUCT_FEATURES_SQL = f"WITH {BASKET_CTE} SELECT * FROM upf"
USER_PRODUCT_RATE_SQL = f"""WITH {BASKET_CTE} SELECT user_id, product_id,
  CAST(round(100.0 * orders_cnt / max_ord_num) AS VARCHAR) || '%' AS user_prod_rate FROM upf"""
USER_PROD_KEY_LINES_SQL = f"""WITH {BASKET_CTE}
SELECT user_id || '_' || product_id AS user_prod, order_id, order_number, order_hour_of_day, add_to_cart_order,
       row_number() OVER (ORDER BY order_id DESC, add_to_cart_order) AS rank
FROM j WHERE starts_with(user_id || '_' || product_id, '1_')"""
REORDER_LABELS_SQL = f"WITH {BASKET_CTE} SELECT * FROM labels"
REORDER_TRAINING_SET_SQL = f"WITH {BASKET_CTE} SELECT * FROM ts"
BASKET_FEATURE_JOB_SQL = f"""WITH {BASKET_CTE}
SELECT user_id, u_prod_uni_size AS prod_uni_size, array_to_string(u_prod_records, ',') AS prod_records,
       u_prod_size AS prod_size FROM sets"""
