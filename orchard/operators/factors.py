"""A factor model of ratings: a vector for every user and item whose dot product is near the rating."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.recommend import TOP_ITEMS
from orchard.operators.relational import top_k_per_group

#: Length of the vectors, and the penalty on long ones.
RANK, PENALTY, ROUNDS, SEED = 8, 0.2, 10, 2020


def fit_factors(ratings: DataFrame) -> ALSModel:
    """Alternating least squares over ``(user_id, item_id, rating)``; ids must fit 32 bits."""
    als = ALS(userCol="user_id", itemCol="item_id", ratingCol="rating", rank=RANK, regParam=PENALTY, maxIter=ROUNDS, seed=SEED)
    return als.fit(ratings.select("user_id", "item_id", F.col("rating").cast("float").alias("rating")))


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with their ``prediction``, NULL for a user or item without a vector."""
    predicted = model.transform(pairs)
    return predicted.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction").cast("double")))


def best_unrated(model: ALSModel, rated: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """``(user_id, item_id, prediction, rank)``: each user's ``k`` items with the largest prediction that ``rated`` lacks.

    A user who rated n items finds them among the best k + n. Users are taken together by the power of two
    above n, so a few busy users do not lengthen everybody's list.
    """
    counts = rated.groupBy("user_id").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size"))
    lists = None
    for row in counts.select("size").distinct().orderBy("size").collect():
        users = counts.where(F.col("size") == row["size"]).select("user_id")
        best = model.recommendForUserSubset(users, k + 2 ** row["size"])
        lists = best if lists is None else lists.union(best)
    if lists is None:
        return rated.select("user_id", "item_id", F.lit(0.0).alias("prediction"), F.lit(1).alias("rank")).limit(0)
    offered = lists.select(F.col("user_id").cast("long").alias("user_id"), F.inline("recommendations")).select(
        "user_id", F.col("item_id").cast("long").alias("item_id"), F.col("rating").cast("double").alias("prediction"))
    unrated = offered.join(rated.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    return top_k_per_group(unrated, ["user_id"], [F.col("prediction").desc(), F.col("item_id").asc()], k)
