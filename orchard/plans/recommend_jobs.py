"""Recommender jobs over the ``ratings`` table of a data folder: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import factors
from orchard.operators import recommend as cf
from orchard.session import materialize, run_folder
from orchard.sources.sinks import save_report
from orchard.sources.tables import read_table

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.current_ratings(read_table(spark, data_dir, "ratings", RATING_COLUMNS))


def _neighbours(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    current = materialize(_current(spark, data_dir).select("user_id", "item_id", "rating"))
    return current, cf.nearest_users(current)


def ratings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ratings: the current valid rating of each (user, movie)."""
    return _current(spark, data_dir)


def user_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Norm of each user's rating vector."""
    return cf.user_norms(_current(spark, data_dir))


def pair_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product and shared-item count of every ordered user pair with a common movie."""
    return cf.pair_dots(_current(spark, data_dir).select("user_id", "item_id", "rating"))


def user_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every ordered user pair with a common movie."""
    return cf.user_cosine(_current(spark, data_dir).select("user_id", "item_id", "rating"))


def neighbors_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five most similar users."""
    return _neighbours(spark, data_dir)[1].select("user_id", "user_v", "cosine_sim", "rank")


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies the top-5 neighbours rated that the user has not."""
    current, nbrs = _neighbours(spark, data_dir)
    return cf.unseen_candidates(nbrs, current)


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity-weighted neighbour rating of each unseen movie."""
    current, nbrs = _neighbours(spark, data_dir)
    return cf.weighted_scores(cf.unseen_candidates(nbrs, current))


def _item_scores(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    current, nbrs = _neighbours(spark, data_dir)
    return cf.item_scores(cf.weighted_scores(cf.unseen_candidates(nbrs, current)), strategy)


def item_scores_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the neighbours' weighted scores per unseen movie (the default merge)."""
    return _item_scores(spark, data_dir, "sum")


def item_scores_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the weighted scores of the neighbours that rated the movie."""
    return _item_scores(spark, data_dir, "avg")


def item_scores_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest neighbour-weighted score per unseen movie."""
    return _item_scores(spark, data_dir, "max")


def item_scores_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest neighbour-weighted score per unseen movie."""
    return _item_scores(spark, data_dir, "min")


def recommend_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole recommender: 50 best unseen movies per user from 5 neighbours."""
    return cf.recommend(read_table(spark, data_dir, "ratings", RATING_COLUMNS))


def recommend_blocked_raters(spark: SparkSession, data_dir: str, user_blocks: int | None = None) -> DataFrame:
    """The recommender in smaller tasks, for ratings where a few movies have most of the raters.

    Users are split over ``user_blocks`` blocks, by default twice as many as usual, so a task pairs a
    quarter of the raters; every pair is still counted once, so the answer equals the default job.
    """
    blocks = user_blocks or 2 * cf.default_user_blocks(spark)
    return cf.recommend(read_table(spark, data_dir, "ratings", RATING_COLUMNS), user_blocks=blocks)


def rating_prediction_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Learn user and movie vectors without each user's latest rating, and predict those hidden ratings.

    In ``report_dir``, by default a new folder of the run, are saved the root mean squared error (``error``) and
    every user's 50 unrated movies with the highest predictions (``recommended``).
    """
    report = report_dir or run_folder(spark, "rating_prediction")
    marked = materialize(cf.mark_latest(_current(spark, data_dir)))
    known = marked.where(~F.col("hidden"))
    hidden = marked.where("hidden").select("user_id", "item_id", F.col("rating").cast("int").alias("rating"))
    if not known.limit(1).count():
        return hidden.withColumn("prediction", F.lit(None).cast("double"))
    model = factors.fit_factors(known)
    predicted = materialize(factors.predict_ratings(model, hidden))
    save_report(predicted.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"), F.count("prediction").alias("n")), f"{report}/error")
    factors.best_unrated(model, known).write.parquet(f"{report}/recommended")
    return predicted


def evaluate_recommender(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Hide each user's latest rating and find at which place the recommender suggests that movie.

    The share of hidden ratings found is saved as the one-row table ``hit_rate`` in ``report_dir``,
    by default a new folder of the run.
    """
    report = report_dir or run_folder(spark, "recommender_evaluation")
    ranks = materialize(cf.hidden_ranks(materialize(cf.mark_latest(_current(spark, data_dir)))))
    found = F.count("hit_rank")
    save_report(
        ranks.agg(F.count(F.lit(1)).alias("n_hidden"), found.alias("n_found"), F.try_divide(found, F.count(F.lit(1))).alias("hit_rate")),
        f"{report}/hit_rate",
    )
    return ranks


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the five products most often bought in the same orders."""
    return cf.bought_together(read_table(spark, data_dir, "prior_lines", ["order_id", "product_id"]).distinct())


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sorted list of (movie, rating)."""
    return cf.user_rating_lists(_current(spark, data_dir).select("user_id", "item_id", "rating"))


def user_ratings_lookup(spark: SparkSession, data_dir: str, user_id: int = 7) -> DataFrame:
    """Every raw ratings row of one user, unchanged (the filter is pushed into the scan)."""
    return read_table(spark, data_dir, "ratings", RATING_COLUMNS).where(F.col("user_id") == F.lit(user_id))


# Expected-result SQL (DuckDB dialect) stating each result independently of the Spark plan; tests
# compare the jobs with it over the same tables registered as views.
CURRENT_RATINGS_CTE = """
cur AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1),
norms AS (
  SELECT user_id, CAST(SUM(rating * rating) AS DOUBLE) AS sum_pow_rating,
         sqrt(SUM(rating * rating)) AS sqrt_rating FROM cur GROUP BY user_id),
dots AS (
  SELECT a.user_id, b.user_id AS user_v, CAST(SUM(a.rating * b.rating) AS DOUBLE) AS rating_dot,
         COUNT(*) AS shared_items
  FROM cur a JOIN cur b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY 1, 2),
cosine AS (
  SELECT d.user_id, d.user_v, d.rating_dot / (na.sqrt_rating * nb.sqrt_rating) AS cosine_sim
  FROM dots d JOIN norms na ON na.user_id = d.user_id JOIN norms nb ON nb.user_id = d.user_v),
nbrs AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(cosine_sim, 9) DESC, user_v) AS INT) AS rank
    FROM cosine) WHERE rank <= 5),
cand AS (
  SELECT n.user_id, n.user_v, n.cosine_sim, c.item_id, c.rating
  FROM nbrs n JOIN cur c ON c.user_id = n.user_v
  WHERE NOT EXISTS (SELECT 1 FROM cur o WHERE o.user_id = n.user_id AND o.item_id = c.item_id))
"""

RATINGS_CURRENT_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM cur"
USER_NORMS_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM norms"
PAIR_DOTS_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM dots"
USER_COSINE_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM cosine"
NEIGHBORS_TOP5_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT user_id, user_v, cosine_sim, rank FROM nbrs"
UNSEEN_CANDIDATES_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM cand"
WEIGHTED_SCORES_SQL = (
    f"WITH {CURRENT_RATINGS_CTE} SELECT user_id, user_v, item_id, cosine_sim * rating AS score FROM cand"
)
ITEM_SCORES_SQL = {
    strategy: f"WITH {CURRENT_RATINGS_CTE} SELECT user_id, item_id, {strategy}(cosine_sim * rating) AS last_score "
    "FROM cand GROUP BY 1, 2"
    for strategy in ("sum", "avg", "max", "min")
}
RECOMMEND_TOP50_SQL = f"""WITH {CURRENT_RATINGS_CTE},
scored AS (SELECT user_id, item_id, SUM(cosine_sim * rating) AS score FROM cand GROUP BY 1, 2)
SELECT user_id, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rk FROM scored)
WHERE rk <= 50"""
USER_RATING_LISTS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, list({{'item_id': item_id, 'rating': rating}} ORDER BY item_id) AS item_rating_arr,
       COUNT(*) AS n_items
FROM cur GROUP BY user_id"""
USER_RATINGS_LOOKUP_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings WHERE user_id = 7"
EVALUATE_RECOMMENDER_SQL = """WITH valid AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id DESC) = 1
            AND COUNT(*) OVER (PARTITION BY user_id) >= 2 AS hidden FROM valid),
cur AS (SELECT * FROM marked WHERE NOT hidden),
norms AS (SELECT user_id, sqrt(SUM(rating * rating)) AS norm FROM cur GROUP BY user_id),
dots AS (
  SELECT a.user_id, b.user_id AS user_v, SUM(a.rating * b.rating) AS dot
  FROM cur a JOIN cur b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY 1, 2),
cosine AS (
  SELECT d.user_id, user_v, dot / (x.norm * y.norm) AS sim
  FROM dots d JOIN norms x ON x.user_id = d.user_id JOIN norms y ON y.user_id = d.user_v),
nbrs AS (
  SELECT * FROM cosine QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(sim, 9) DESC, user_v) <= 5),
scored AS (
  SELECT n.user_id, c.item_id, SUM(sim * rating) AS score FROM nbrs n JOIN cur c ON c.user_id = n.user_v
  WHERE NOT EXISTS (SELECT 1 FROM cur o WHERE o.user_id = n.user_id AND o.item_id = c.item_id) GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rk FROM scored)
SELECT m.user_id, m.item_id, m.rating, CASE WHEN rk <= 50 THEN rk END AS hit_rank
FROM marked m LEFT JOIN ranked r ON r.user_id = m.user_id AND r.item_id = m.item_id WHERE m.hidden"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH l AS (SELECT DISTINCT order_id, product_id FROM prior_lines),
n AS (SELECT product_id, COUNT(*) AS orders FROM l GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_id, COUNT(*) AS shared_orders
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT p.*, shared_orders / sqrt(x.orders * y.orders) AS similarity
      FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.other_id)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, other_id) AS rank
FROM s QUALIFY rank <= 5"""
