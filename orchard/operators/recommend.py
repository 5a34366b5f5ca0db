"""User-based collaborative filtering over a long-form ratings table.

With valid ratings r(u, i) and N(u) the ``n`` users most similar to u:

    norm(u)    = sqrt(sum over all items u rated of r(u,i)^2)
    sim(u,v)   = sum over shared items of r(u,i) * r(v,i) / (norm(u) * norm(v)),   u != v
    score(u,i) = AGG over v in N(u) who rated i of sim(u,v) * r(v,i),   i not rated by u

Norms cover all of a user's items, ratings are not centred and scores are not normalised, so a
score can exceed the rating scale. Users sharing no item with anyone get no neighbours.

Scale notes. Neighbours are found without a table of user pairs. That table is built only where it is the
result. In both cases each pair of user blocks is one task, which holds all the ratings that its users share (see
``nearest``), so no pair is shuffled or stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.nearest import SIM_DECIMALS, pair_sums, similar_users
from orchard.operators.relational import aggregate_by_name, deal_out, latest_by, top_k_per_group
from orchard.session import materialize

NEIGHBOURS = 5
TOP_ITEMS = 50
STRATEGY = "sum"
SCORE_DECIMALS = 6


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings (1..5), one per (user, item): the latest ``rated_at``, ties to the larger rating.

    NULL and out-of-range rows are dropped before picking, so a later invalid row never hides an
    earlier valid one. Exact repeats collapse in the aggregate.
    """
    valid = ratings.select("user_id", "item_id", "rating", "rated_at").where(F.col("rating").between(1, 5))
    return latest_by(valid, ["user_id", "item_id"], ["rated_at", "rating"], []).select(
        "user_id", "item_id", "rating", "rated_at"
    )


def user_norms(current: DataFrame) -> DataFrame:
    """Euclidean norm of each user's rating vector: ``(user_id, sum_pow_rating, sqrt_rating)``."""
    r = F.col("rating").cast("double")
    return (
        current.groupBy("user_id")
        .agg(F.sum(r * r).alias("sum_pow_rating"))
        .withColumn("sqrt_rating", F.sqrt("sum_pow_rating"))
    )


def default_user_blocks(spark) -> int:
    """Largest B whose B(B+1)/2 block pairs fit in ``spark.sql.shuffle.partitions`` (at least 1)."""
    p = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, int((math.isqrt(8 * p + 1) - 1) // 2))


def _mirror(half: DataFrame, cols: list[str]) -> DataFrame:
    """Both directions of every pair, from one pass over the pairs."""
    way = lambda a, b: F.struct(F.col(a).alias("user_id"), F.col(b).alias("user_v"))
    return half.select(F.explode(F.array(way("u", "v"), way("v", "u"))).alias("_p"), *cols).select("_p.*", *cols)


def pair_dots(current: DataFrame, user_blocks: int | None = None) -> DataFrame:
    """``(user_id, user_v, rating_dot, shared_items)`` for every ordered pair sharing an item."""
    return pair_sums(current, ["rating_dot", "shared_items"], user_blocks or default_user_blocks(current.sparkSession))


def user_cosine(current: DataFrame, user_blocks: int | None = None) -> DataFrame:
    """``(user_id, user_v, cosine_sim)`` for every ordered pair of users sharing an item."""
    return pair_sums(current, ["cosine_sim"], user_blocks or default_user_blocks(current.sparkSession))


def neighbors(similarity: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """Each user's ``n`` most similar users, ranked 1..n.

    Ordered by similarity rounded to 9 decimals (so float noise cannot reorder equal
    similarities), then the smaller neighbour id.
    """
    order = [F.round("cosine_sim", SIM_DECIMALS).desc(), F.col("user_v").asc()]
    return top_k_per_group(similarity, ["user_id"], order, n).withColumn("rank", F.col("rank").cast("int"))


def nearest_users(current: DataFrame, n: int = NEIGHBOURS, user_blocks: int | None = None) -> DataFrame:
    """The rows of ``neighbors(user_cosine(current), n)``, without a row for every pair of users."""
    blocks = user_blocks or default_user_blocks(current.sparkSession)
    return neighbors(similar_users(current, n, blocks), n).select("user_id", "user_v", "cosine_sim", "rank")


def unseen_candidates(nbrs: DataFrame, current: DataFrame) -> DataFrame:
    """Items a neighbour rated and the user did not: ``(user_id, user_v, cosine_sim, item_id, rating)``.

    The "not rated" test is a left anti join on (user_id, item_id), not a per-row set lookup. Both sides are dealt
    out to as many tasks as the neighbours' ratings ask for, which also serve the scores per user and item.
    """
    theirs = current.select(F.col("user_id").alias("user_v"), "item_id", "rating")
    keys, rows = ["user_id", "item_id"], (NEIGHBOURS + 1) * current.count()
    return (
        deal_out(nbrs.select("user_id", "user_v", "cosine_sim").join(theirs, "user_v"), keys, rows)
        .join(deal_out(current.select(*keys), keys, rows), keys, "left_anti")
        .select("user_id", "user_v", "cosine_sim", "item_id", "rating")
    )


def weighted_scores(candidates: DataFrame) -> DataFrame:
    """``score = cosine_sim * rating`` per (user, neighbour, item)."""
    return candidates.select("user_id", "user_v", "item_id", (F.col("cosine_sim") * F.col("rating")).alias("score"))


def item_scores(weighted: DataFrame, strategy: str = STRATEGY) -> DataFrame:
    """Merge the neighbours' scores per (user, item) with ``sum``, ``avg``, ``max`` or ``min``."""
    return weighted.groupBy("user_id", "item_id").agg(aggregate_by_name("score", strategy).alias("last_score"))


def ranked_items(scores: DataFrame, k: int = TOP_ITEMS, score_col: str = "last_score") -> DataFrame:
    """The ``k`` best items per user with their ``rank``, by score (6 decimals), then smaller item id."""
    order: list[Column] = [F.round(score_col, SCORE_DECIMALS).desc(), F.col("item_id").asc()]
    return top_k_per_group(scores, ["user_id"], order, k).select(
        "user_id", "item_id", F.col(score_col).alias("score"), F.col("rank").cast("int").alias("rank")
    )


def top_items(scores: DataFrame, k: int = TOP_ITEMS, score_col: str = "last_score") -> DataFrame:
    """The ``k`` best items per user, without their ranks."""
    return ranked_items(scores, k, score_col).drop("rank")


def unseen_scores(current: DataFrame, n: int = NEIGHBOURS, strategy: str = STRATEGY,
                  user_blocks: int | None = None) -> DataFrame:
    """Score of every item that a user's ``n`` neighbours rated and the user did not."""
    nbrs = nearest_users(current, n, user_blocks)
    return item_scores(weighted_scores(unseen_candidates(nbrs, current)), strategy)


def recommend(
    ratings: DataFrame,
    n: int = NEIGHBOURS,
    k: int = TOP_ITEMS,
    strategy: str = STRATEGY,
    user_blocks: int | None = None,
) -> DataFrame:
    """The whole recommender: ``(user_id, item_id, score)``, up to ``k`` unseen items per user.

    ``user_blocks`` sets how finely the user-pair computation is split (see ``nearest``);
    it changes only the physical layout, never the answer.
    """
    current = materialize(current_ratings(ratings).select("user_id", "item_id", "rating"))
    return top_items(unseen_scores(current, n, strategy, user_blocks), k)


def mark_latest(current: DataFrame) -> DataFrame:
    """Add ``hidden``: true for the latest rating (ties: larger item id) of users with two or more."""
    latest = current.groupBy("user_id").agg(
        F.max(F.struct("rated_at", "item_id")).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    hidden = (F.col("_n") >= 2) & (F.col("item_id") == F.col("_last.item_id"))
    return current.join(latest, "user_id").withColumn("hidden", hidden).drop("_last", "_n")


def hidden_ranks(marked: DataFrame, n: int = NEIGHBOURS, k: int = TOP_ITEMS) -> DataFrame:
    """Place of every hidden rating's item among the user's ``k`` recommendations made without it.

    ``(user_id, item_id, rating, hit_rank)``; ``hit_rank`` is NULL for items that are not among them.
    """
    known = marked.where(~F.col("hidden")).select("user_id", "item_id", "rating")
    ranked = ranked_items(unseen_scores(known, n), k).select("user_id", "item_id", F.col("rank").alias("hit_rank"))
    hidden = marked.where("hidden").select("user_id", "item_id", F.col("rating").cast("int").alias("rating"))
    return hidden.join(ranked, ["user_id", "item_id"], "left")


def bought_together(lines: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """Each product's ``n`` most similar others by the cosine of the orders that hold them.

    ``lines`` has one row per ``(order_id, product_id)``. An order is small, so its pairs are built where
    its lines lie and summed there before they are shuffled; a product in most orders costs no more.
    """
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    other = lines.select("order_id", F.col("product_id").alias("other_id"))
    shared = lines.select("order_id", "product_id").join(other, "order_id").where("product_id < other_id").groupBy(
        "product_id", "other_id").agg(F.count(F.lit(1)).alias("shared_items"))
    both = shared.join(orders, "product_id").join(orders.select(F.col("product_id").alias("other_id"), F.col("orders").alias("others")), "other_id")
    similarity = F.col("shared_items") / F.sqrt(F.col("orders") * F.col("others"))
    pairs = both.select(F.col("product_id").alias("u"), F.col("other_id").alias("v"), "shared_items", similarity.alias("cosine_sim"))
    return neighbors(_mirror(pairs, ["shared_items", "cosine_sim"]), n).select(
        F.col("user_id").alias("product_id"),
        F.col("user_v").alias("other_id"),
        F.col("shared_items").alias("shared_orders"),
        F.col("cosine_sim").alias("similarity"),
        "rank",
    )


def user_rating_lists(current: DataFrame) -> DataFrame:
    """Each user's rated items as one array of ``(item_id, rating)`` sorted by item id."""
    return current.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "rating"))).alias("item_rating_arr"),
        F.count(F.lit(1)).alias("n_items"),
    )
