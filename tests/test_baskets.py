"""Order-history features: the hand-worked basket case and the expected-result SQL."""

from __future__ import annotations

import re

import numpy as np
import pytest

from oracle import assert_matches
from orchard.operators import baskets as b
from orchard.plans import basket_jobs as jobs

# made-up orders and order lines with hand-computed features
ORDERS = [
    (1, 1, "prior", 1, 2, 8, ""), (2, 1, "prior", 2, 3, 7, "15.0"), (3, 1, "prior", 3, 3, 12, "21.0"),
    (4, 1, "train", 4, 4, 9, "28.0"), (5, 2, "prior", 1, 1, 10, ""), (6, 2, "train", 2, 5, 11, "7.0"),
    (7, 3, "train", 1, 0, 9, ""),
]
PRIORS = [(1, 100, 1, 0), (1, 200, 2, 0), (2, 100, 2, 1), (2, 300, 1, 0), (3, 300, 1, 1), (5, 100, 1, 0)]
TRAINS = [(4, 100, 1, 1), (4, 400, 2, 0), (6, 200, 1, 0), (7, 100, 1, 0)]
ORDER_SCHEMA = ("order_id long, user_id long, eval_set string, order_number int, order_dow int, "
                "order_hour_of_day int, days_since_prior_order string")
LINE_SCHEMA = "order_id long, product_id long, add_to_cart_order int, reordered int"


@pytest.fixture(scope="module")
def case(spark):
    orders = spark.createDataFrame(ORDERS + ORDERS[:1], ORDER_SCHEMA)  # one exported copy
    priors = spark.createDataFrame(PRIORS + PRIORS[2:3], LINE_SCHEMA)
    trains = spark.createDataFrame(TRAINS, LINE_SCHEMA)
    return orders, priors, trains, b.lines_with_orders(orders, priors)


def rows(df, cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect())


def test_product_features(case):
    _, priors, _, _ = case
    got = rows(b.product_features(priors), ["product_id", "prod_sum_rod", "prod_cnt", "prod_rod_rate"])
    assert got == [(100, 1, 3, 0.333333), (200, 0, 1, 0.0), (300, 1, 2, 0.5)]


def test_user_order_gap(case):
    orders = case[0]
    assert rows(b.user_order_gap(orders), ["user_id", "u_avg_day_gap", "u_ord_cnt"]) == [
        (1, 16.0, 4), (2, 3.5, 2), (3, 0.0, 1)
    ]


def test_user_sets_and_basket_size(case):
    joined = case[3]
    sets = {r["user_id"]: (list(r["u_prod_records"]), r["u_prod_uni_size"], r["u_prod_size"])
            for r in b.user_product_sets(joined).collect()}
    assert sets == {1: ([100, 200, 300], 3, 5), 2: ([100], 1, 1)}
    assert rows(b.user_basket_size(joined), ["user_id", "u_avg_ord_prods"]) == [(1, 1.666667), (2, 1.0)]
    records = {r["user_id"]: r["prod_records"] for r in b.user_product_records(joined).collect()}
    assert records == {1: "100,200,300", 2: "100"}


def test_user_features_drop_users_without_lines(case):
    orders, _, _, joined = case
    assert sorted(r["user_id"] for r in b.user_features(orders, joined).collect()) == [1, 2]


def test_user_product_features_and_rate(case):
    joined = case[3]
    feats = b.user_product_features(joined)
    cols = ["user_id", "product_id", "orders_cnt", "avg_pos_in_cart", "max_ord_num", "last_order_id", "last_order_hour"]
    assert rows(feats, cols) == [
        (1, 100, 2, 1.5, 2, 2, 7), (1, 200, 1, 2.0, 1, 1, 8), (1, 300, 2, 1.0, 3, 3, 12), (2, 100, 1, 1.0, 1, 5, 10)
    ]
    rates = {(r["user_id"], r["product_id"]): r["user_prod_rate"] for r in b.user_product_rate(feats).collect()}
    assert rates == {(1, 100): "100.0%", (1, 200): "100.0%", (1, 300): "67.0%", (2, 100): "100.0%"}


def test_percent_rounds_half_up(spark):
    from orchard.functions.columns import percent_string

    df = spark.createDataFrame([(1, 8), (2, 3), (1, 0)], "a long, b int")
    assert [r[0] for r in df.select(percent_string("a", "b")).collect()] == ["13.0%", "67.0%", None]


def test_labels_and_training_set(case):
    orders, priors, trains, joined = case
    labels = b.reorder_labels(b.distinct_orders(orders), priors, trains)
    assert rows(labels, ["user_id", "product_id", "label"]) == [
        (1, 100, 1), (1, 200, 0), (1, 300, 0), (1, 400, 1), (2, 100, 0), (2, 200, 1), (3, 100, 1)
    ]
    training = b.reorder_training_set(labels, b.user_features(orders, joined), b.product_features(priors))
    pairs = rows(training, ["user_id", "product_id"])
    assert len(pairs) == 5 and (1, 400) not in pairs and (3, 100) not in pairs


def test_gap_parsing(spark):
    from orchard.functions.columns import blank_as_zero_double, day_gap

    df = spark.createDataFrame([("",), ("15.0",), (" 7.5 ",), ("abc",), (None,), ("-2.5",)], "g string")
    got = [tuple(r) for r in df.select(blank_as_zero_double("g"), day_gap("g")).collect()]
    assert got == [(0.0, 0.0), (15.0, 15.0), (7.5, 7.0), (None, None), (None, None), (-2.5, -2.0)]


def test_composite_key_round_trip(spark):
    from orchard.functions.columns import composite_key, key_part

    df = spark.createDataFrame([(1, 23), (10, 3)], "u long, p long").select(composite_key("u", "p").alias("k"))
    back = [(r[0], int(r[1]), int(r[2])) for r in df.select("k", key_part("k", 1), key_part("k", 2)).collect()]
    assert back == [("1_23", 1, 23), ("10_3", 10, 3)]


@pytest.mark.parametrize(
    "name",
    [
        "orders_gap_clean", "orders_preview_20", "prior_lines_with_orders", "product_features", "products_by_reorders",
        "user_order_gap", "user_product_sets", "user_basket_size", "user_features", "user_product_stats",
        "user_product_last_order", "user_product_features", "user_product_rate", "user_prod_key_lines",
        "reorder_labels", "reorder_training_set", "basket_feature_job", "product_reorder_by_hour",
    ],
)
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches(getattr(jobs, name)(spark, sf_small), sf_small, getattr(jobs, name.upper() + "_SQL"))


def test_feature_job_rerun_replaces(spark, sf_small, tmp_path):
    first = jobs.basket_feature_job(spark, sf_small, str(tmp_path / "a")).count()
    second = jobs.basket_feature_job(spark, sf_small, str(tmp_path / "a")).count()
    assert first == second == spark.table("user_pro_records").count()


@pytest.mark.parametrize("name", ["user_features", "reorder_training_set", "user_product_features"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))


def test_feature_vectors_in_formula_order(spark, sf_small):
    vec = jobs.reorder_feature_vectors(spark, sf_small).first()
    train = jobs.reorder_training_set(spark, sf_small)
    row = train.where((train.user_id == vec["user_id"]) & (train.product_id == vec["product_id"])).first()
    assert vec["features"] == [float(row[f]) for f in b.REORDER_FEATURES]
    assert vec["label"] == float(row["label"])


def test_basket_rules_equal_a_count_of_every_set(spark, monkeypatch):
    """Made-up orders over eight products, one of them in most orders."""
    from itertools import combinations

    from orchard.operators import rules

    rng = np.random.default_rng(2)
    def order():
        others = set(rng.choice(range(2, 9), rng.integers(1, 5), replace=False).tolist())
        return {1, 10**12} if rng.random() < 0.1 else others | ({1} if rng.random() < 0.8 else set())
    orders = [order() for _ in range(160)]
    lines = spark.createDataFrame([(o, int(p)) for o, held in enumerate(orders) for p in held], "order_id long, product_id long")
    for percent in (1, 12):
        monkeypatch.setattr(rules, "LEAST_PERCENT", percent)
        least = max(10, -(-len(orders) * percent // 100))
        count = lambda held: sum(held <= o for o in orders)
        want = {}
        for k in range(2, 6):
            for held in map(set, combinations([*range(1, 9), 10**12], k)):
                if (n := count(held)) >= least:
                    for p in held:
                        confidence = n / count(held - {p})
                        want[",".join(map(str, sorted(held - {p}))), p] = (n, pytest.approx(confidence), pytest.approx(confidence * len(orders) / count({p})))
        found = rules.basket_rules(lines).collect()
        assert {(r[0], r[1]): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    assert rules.basket_rules(lines.limit(0)).count() == 0


@pytest.mark.parametrize("job", [jobs.prior_lines_with_orders, jobs.user_product_features, jobs.reorder_training_set])
def test_more_lines_mean_more_tasks_not_larger_ones(spark, sf_small, monkeypatch, job):
    from orchard.operators import relational

    monkeypatch.setattr(relational, "ROWS_PER_TASK", 300)
    lines = spark.read.parquet(f"{sf_small}/prior_lines.parquet").count()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", job(spark, sf_small)._jdf.queryExecution().executedPlan().toString())]
    assert dealt and max(dealt) >= lines / 300 > 8


def test_pairs_are_dealt_out_to_meet_their_products(spark, sf_small, monkeypatch):
    from orchard.operators import relational

    monkeypatch.setattr(relational, "ROWS_PER_TASK", 300)
    lines = spark.read.parquet(f"{sf_small}/prior_lines.parquet").count()
    plan = jobs.reorder_training_set(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(product_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert dealt and min(dealt) >= lines / 300 > 8
