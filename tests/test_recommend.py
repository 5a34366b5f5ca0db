"""Collaborative filtering: a hand-worked case, ranking and blocking rules, plans, expected-result SQL."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from orchard.operators import recommend as cf
from orchard.plans import recommend_jobs as jobs

# made-up ratings (user, item, rating) with hand-computed similarities and scores
SMALL = [(1, 10, 3), (1, 20, 4), (2, 10, 3), (2, 20, 4), (2, 30, 5), (2, 40, 5), (3, 10, 4), (3, 30, 3), (4, 50, 2)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "user_id long, item_id long, rating int")


def _as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): round(r[value_col], 6) for r in df.collect()}


def test_similarities_both_directions(small):
    sims = _as_dict(cf.user_cosine(small), ["user_id", "user_v"], "cosine_sim")
    assert sims[(1, 2)] == sims[(2, 1)] == 0.57735
    assert sims[(1, 3)] == sims[(3, 1)] == 0.48
    assert sims[(2, 3)] == sims[(3, 2)] == 0.623538
    assert not any(4 in k for k in sims)


@pytest.mark.parametrize(
    "strategy,expected",
    [
        ("sum", {(1, 30): 4.326751, (1, 40): 2.886751, (3, 20): 4.414153, (3, 40): 3.117691}),
        ("avg", {(1, 30): 2.163376, (1, 40): 2.886751, (3, 20): 2.207077, (3, 40): 3.117691}),
        ("max", {(1, 30): 2.886751, (1, 40): 2.886751, (3, 20): 2.494153, (3, 40): 3.117691}),
        ("min", {(1, 30): 1.44, (1, 40): 2.886751, (3, 20): 1.92, (3, 40): 3.117691}),
    ],
)
def test_item_scores_by_strategy(small, strategy, expected):
    nbrs = cf.neighbors(cf.user_cosine(small))
    scores = cf.item_scores(cf.weighted_scores(cf.unseen_candidates(nbrs, small)), strategy)
    assert _as_dict(scores, ["user_id", "item_id"], "last_score") == expected


def test_one_neighbour_sum(small):
    nbrs = cf.neighbors(cf.user_cosine(small), n=1)
    scores = cf.item_scores(cf.weighted_scores(cf.unseen_candidates(nbrs, small)), "sum")
    assert _as_dict(scores, ["user_id", "item_id"], "last_score") == {
        (1, 30): 2.886751, (1, 40): 2.886751, (3, 20): 2.494153, (3, 40): 3.117691
    }


def test_ranking_is_numeric_not_textual(spark):
    scores = spark.createDataFrame([(1, 1, 10.5), (1, 2, 9.8), (1, 3, 9.8)], "user_id long, item_id long, last_score double")
    top = cf.top_items(scores, k=2)
    assert sorted(r["item_id"] for r in top.collect()) == [1, 2]


def test_unknown_strategy_is_rejected(small):
    with pytest.raises(ValueError):
        cf.item_scores(small.withColumn("score", F.lit(1.0)), "median")


def test_current_ratings_pick_latest_valid(spark):
    rows = [
        (1, 1, 3, "2025-01-01 00:00:00"),
        (1, 1, 5, "2025-02-01 00:00:00"),
        (1, 1, None, "2025-03-01 00:00:00"),
        (1, 1, 9, "2025-04-01 00:00:00"),
        (2, 1, 2, "2025-01-01 00:00:00"),
        (2, 1, 4, "2025-01-01 00:00:00"),
        (3, 1, 0, "2025-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating int, rated_at string").withColumn(
        "rated_at", F.to_timestamp("rated_at")
    )
    got = {(r["user_id"], r["item_id"]): r["rating"] for r in cf.current_ratings(df).collect()}
    assert got == {(1, 1): 5, (2, 1): 4}


def test_blocked_self_join_is_exact(spark, sf_small):
    current = jobs.ratings_current(spark, sf_small).select("user_id", "item_id", "rating")
    plain = cf.pair_dots(current, user_blocks=1)
    blocked = cf.pair_dots(current, user_blocks=7)
    assert plain.exceptAll(blocked).count() == 0
    assert blocked.exceptAll(plain).count() == 0


def test_plan_has_no_python_or_cartesian(spark, sf_small):
    plan = jobs.recommend_top50(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.ratings_current, jobs.RATINGS_CURRENT_SQL),
        (jobs.user_norms, jobs.USER_NORMS_SQL),
        (jobs.pair_dots, jobs.PAIR_DOTS_SQL),
        (jobs.user_cosine, jobs.USER_COSINE_SQL),
        (jobs.neighbors_top5, jobs.NEIGHBORS_TOP5_SQL),
        (jobs.unseen_candidates, jobs.UNSEEN_CANDIDATES_SQL),
        (jobs.weighted_scores, jobs.WEIGHTED_SCORES_SQL),
        (jobs.item_scores_sum, jobs.ITEM_SCORES_SQL["sum"]),
        (jobs.item_scores_avg, jobs.ITEM_SCORES_SQL["avg"]),
        (jobs.item_scores_max, jobs.ITEM_SCORES_SQL["max"]),
        (jobs.item_scores_min, jobs.ITEM_SCORES_SQL["min"]),
        (jobs.recommend_top50, jobs.RECOMMEND_TOP50_SQL),
        (jobs.recommend_blocked_raters, jobs.RECOMMEND_TOP50_SQL),
        (jobs.user_rating_lists, jobs.USER_RATING_LISTS_SQL),
        (jobs.user_ratings_lookup, jobs.USER_RATINGS_LOOKUP_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches(jobs.recommend_top50(spark, odd), odd, jobs.RECOMMEND_TOP50_SQL)


def _brute_force_recommend(rows, n=5, k=50):
    """Plain-Python recommender over (user, item, rating) rows, one per (user, item)."""
    import math
    from collections import defaultdict

    by_user = defaultdict(dict)
    for u, i, r in rows:
        by_user[u][i] = r
    norm = {u: math.sqrt(sum(r * r for r in items.values())) for u, items in by_user.items()}
    sims = defaultdict(dict)
    for u in by_user:
        for v in by_user:
            shared = by_user[u].keys() & by_user[v].keys()
            if u != v and shared:
                sims[u][v] = sum(by_user[u][i] * by_user[v][i] for i in shared) / (norm[u] * norm[v])
    out = {}
    for u, cand in sims.items():
        nbrs = sorted(cand, key=lambda v: (-round(cand[v], 9), v))[:n]
        scores = defaultdict(float)
        for v in nbrs:
            for i, r in by_user[v].items():
                if i not in by_user[u]:
                    scores[i] += cand[v] * r
        for i in sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:k]:
            out[(u, i)] = round(scores[i], 6)
    return out


def test_skewed_ratings_match_brute_force(spark):
    # made-up skewed ratings: item 1 is rated by every user, user 0 rates a third of all rows
    import random

    rng = random.Random(7)
    rows = {(u, 1): rng.randint(1, 5) for u in range(60)}
    rows.update({(0, i): rng.randint(1, 5) for i in range(2, 80)})
    for u in range(1, 60):
        for i in rng.sample(range(2, 80), 3):
            rows[(u, i)] = rng.randint(1, 5)
    triples = [(u, i, r) for (u, i), r in rows.items()]
    df = spark.createDataFrame(triples, "user_id long, item_id long, rating int")
    plain = cf.pair_dots(df, user_blocks=1)
    blocked = cf.pair_dots(df, user_blocks=6)
    assert plain.exceptAll(blocked).count() == 0 and blocked.exceptAll(plain).count() == 0
    nbrs = cf.neighbors(cf.user_cosine(df, user_blocks=6))
    scores = cf.item_scores(cf.weighted_scores(cf.unseen_candidates(nbrs, df)))
    got = {(r["user_id"], r["item_id"]): round(r["score"], 6) for r in cf.top_items(scores, k=10).collect()}
    assert got == _brute_force_recommend(triples, k=10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_bought_together(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches(jobs.products_bought_together(spark, data), data, jobs.PRODUCTS_BOUGHT_TOGETHER_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evaluation_finds_hidden_ratings(spark, data_root, folder, tmp_path):
    data = f"{data_root}/{folder}"
    ranks = jobs.evaluate_recommender(spark, data, f"{tmp_path}/report")
    assert_matches(ranks, data, jobs.EVALUATE_RECOMMENDER_SQL)
    report = spark.read.parquet(f"{tmp_path}/report/hit_rate").first()
    assert report["n_hidden"] == ranks.count() and report["n_found"] == ranks.where("hit_rank IS NOT NULL").count()


def test_job_reads_catalog_tables(spark, sf_small):
    from orchard.sources.tables import catalog_source

    source = catalog_source(spark, sf_small, ["ratings"])
    assert catalog_source(spark, source, ["ratings"]) == source
    assert_matches(jobs.recommend_top50(spark, source), sf_small, jobs.RECOMMEND_TOP50_SQL)


def test_user_pairs_are_joined_once(spark, sf_small, capsys):
    cf.neighbors(cf.user_cosine(cf.current_ratings(spark.read.parquet(f"{sf_small}/ratings.parquet")))).explain()
    plan = capsys.readouterr().out.splitlines()
    assert len([line for line in plan if "MapInArrow" in line]) == 1
    assert not [line for line in plan if "Join" in line]


def test_ratings_of_neighbours_are_dealt_out(spark, monkeypatch):
    from orchard.operators import relational

    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    # made-up ratings: 20 users with five of seven items each
    current = spark.createDataFrame([(u, (u + i) % 7, 1 + i) for u in range(20) for i in range(5)], "user_id long, item_id long, rating int")
    scores = cf.item_scores(cf.weighted_scores(cf.unseen_candidates(cf.nearest_users(current), current)))
    assert scores.rdd.getNumPartitions() == 60


def test_rating_prediction(spark, data_root, tmp_path):
    predicted = jobs.rating_prediction_job(spark, f"{data_root}/sf0.01", str(tmp_path)).toPandas()
    marked = cf.mark_latest(cf.current_ratings(spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet"))).toPandas()
    known, hidden = marked[~marked["hidden"]], marked[marked["hidden"]]
    assert len(predicted) == len(hidden)
    assert (predicted["prediction"].isna() == ~predicted["item_id"].isin(known["item_id"])).all()
    error = ((predicted["rating"] - predicted["prediction"]) ** 2).mean()
    assert error < ((predicted["rating"] - known["rating"].mean()) ** 2).mean()
    assert spark.read.parquet(f"{tmp_path}/error").first()["rmse"] == pytest.approx(error**0.5)
    offered = spark.read.parquet(f"{tmp_path}/recommended").toPandas()
    left = known["item_id"].nunique() - known.groupby("user_id")["item_id"].nunique()
    assert (offered.groupby("user_id").size() == left.clip(upper=50)[lambda n: n > 0]).all()
    assert offered.merge(known, on=["user_id", "item_id"]).empty
