"""Model training and evaluation with ``pyspark.ml``: naive Bayes and k-means on hashed text
features, logistic regression on basket features, and their metrics.

Fitting is Spark's own distributed code; this module wires features, repeatable splits and
long-form views of what the models learned. Splits are by key (``doc_id % 5``, a hash of the
user-product pair), so reruns and new rows never move a row between training and test sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StandardScaler, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.relational import deal_out, global_running_sums, tasks_for
from orchard.operators.text import MIN_DOC_FREQ, NUM_FEATURES
from orchard.session import materialize

SMOOTHING = 1.0
KMEANS_K = 10
KMEANS_MAX_ITER = 20
KMEANS_INIT_STEPS = 5
KMEANS_SEED = 2020
LOGREG_MAX_ITER = 10
TRAIN_PERCENT = 70
#: Scores of one model that a task sorts at once, on average.
SCORES_AT_ONCE = 1_000_000


# ---------------------------------------------------------------- labels and splits


def label_index(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, n_docs, label_index)``: 0 for the most frequent label, ties by code point.

    The same order ``StringIndexer(stringOrderType='frequencyDesc')`` assigns. The window runs
    over one row per distinct class label.
    """
    counts = docs.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("n_docs"))
    w = Window.orderBy(F.col("n_docs").desc(), F.col(label_col).asc())
    return counts.select(
        F.col(label_col).alias("label"), "n_docs", (F.row_number().over(w) - 1).cast("double").alias("label_index")
    )


def is_held_out_doc(id_col: str = "doc_id") -> F.Column:
    """The 80/20 document split: ``id % 5 = 4`` is held out."""
    return F.pmod(F.col(id_col), F.lit(5)) == 4


def is_training_pair(*key_cols: str, percent: int = TRAIN_PERCENT) -> F.Column:
    """About ``percent``% of keys train, chosen by a hash of the key columns (repeatable)."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(100)) < percent


# ---------------------------------------------------------------- naive Bayes


def hashed_tf(docs: DataFrame, tokens_col: str = "tokens", out_col: str = "tf", binary: bool = False,
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Sparse hashed term counts (or presence when ``binary``) as an ML vector column."""
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=num_features, binary=binary).transform(docs)


@dataclass
class BayesModel:
    indexer: StringIndexerModel
    model: NaiveBayesModel
    features_col: str
    idf: object | None = None

    @property
    def labels(self) -> list[str]:
        return list(self.indexer.labels)


def fit_bayes(train: DataFrame, features_col: str = "tf", model_type: str = "multinomial",
              smoothing: float = SMOOTHING) -> BayesModel:
    """Index labels (most frequent first) and fit naive Bayes on ``features_col``."""
    indexer = StringIndexer(
        inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(train)
    nb = NaiveBayes(
        featuresCol=features_col, labelCol="label_idx", smoothing=smoothing, modelType=model_type,
        predictionCol="prediction", probabilityCol="probability", rawPredictionCol="rawPrediction",
    )
    return BayesModel(indexer, nb.fit(indexer.transform(train)), features_col)


def predict_bayes(fitted: BayesModel, test: DataFrame) -> DataFrame:
    """Predictions for test rows whose label was seen in training.

    Adds ``label_idx``, ``prediction``, ``pre_label``, ``prob`` (array ordered by label index)
    and ``prob_max``.
    """
    return classify(fitted, fitted.indexer.copy({fitted.indexer.handleInvalid: "skip"}).transform(test))


def classify(fitted: BayesModel, docs: DataFrame) -> DataFrame:
    """``predict_bayes`` for rows that need not have a label; rows without tokens follow the priors."""
    scored = fitted.model.transform(docs)
    scored = IndexToString(inputCol="prediction", outputCol="pre_label", labels=fitted.labels).transform(scored)
    return scored.withColumn("prob", vector_to_array("probability")).withColumn("prob_max", F.array_max("prob"))


def fit_bayes_tfidf(train: DataFrame, tf_col: str = "tf", min_doc_freq: int = MIN_DOC_FREQ) -> BayesModel:
    """Multinomial naive Bayes on TF-IDF weights, with IDF fitted on the training rows only."""
    idf = IDF(inputCol=tf_col, outputCol="tfidf", minDocFreq=min_doc_freq).fit(train)
    fitted = fit_bayes(idf.transform(train), features_col="tfidf")
    fitted.idf = idf
    return fitted


def predict_bayes_tfidf(fitted: BayesModel, test: DataFrame) -> DataFrame:
    return predict_bayes(fitted, fitted.idf.transform(test))


def bayes_priors(train: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Smoothed class priors ``(n_c + 1) / (n + K)`` with document and token counts per label."""
    per_label = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.size("tokens")).cast("long").alias("n_tokens")
    )
    totals = Window.partitionBy(F.lit(0))
    prior = (F.col("n_docs") + smoothing) / (F.sum("n_docs").over(totals) + smoothing * F.count(F.lit(1)).over(totals))
    return per_label.select("label", "n_docs", prior.alias("prior"), "n_tokens")


def classification_metrics(predictions: DataFrame) -> dict[str, float]:
    """Accuracy and label-weighted precision, recall and F1 of ``prediction`` against ``label_idx``."""
    out = {}
    for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1"):
        evaluator = MulticlassClassificationEvaluator(labelCol="label_idx", predictionCol="prediction", metricName=name)
        out[name] = evaluator.evaluate(predictions)
    return out


# ---------------------------------------------------------------- k-means


@dataclass
class Clustering:
    model: KMeansModel
    assigned: DataFrame


def tfidf_vectors(docs: DataFrame, tokens_col: str = "tokens", num_features: int = NUM_FEATURES,
                  min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Add ``tf`` and un-normalised ``tfidf`` vectors, IDF fitted on ``docs``."""
    tf = hashed_tf(docs, tokens_col, "tf", num_features=num_features)
    return IDF(inputCol="tf", outputCol="tfidf", minDocFreq=min_doc_freq).fit(tf).transform(tf)


def fit_kmeans(vectors: DataFrame, features_col: str = "tfidf", k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER,
               init_steps: int = KMEANS_INIT_STEPS, seed: int = KMEANS_SEED) -> Clustering:
    """Euclidean k-means with parallel k-means++ initialisation; ``assigned`` adds ``cluster``."""
    km = KMeans(featuresCol=features_col, predictionCol="cluster", k=k, maxIter=max_iter, initSteps=init_steps,
                seed=seed, initMode="k-means||", distanceMeasure="euclidean")
    return assign_clusters(km.fit(vectors), vectors)


def assign_clusters(model: KMeansModel, vectors: DataFrame) -> Clustering:
    """``vectors`` with the ``cluster`` that a fitted model gives them."""
    return Clustering(model, model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int")))


def scaled(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with ``scaled``: their features with mean 0 and standard deviation 1, those without spread as 0."""
    vectors = rows.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in features])))
    return StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(vectors).transform(vectors).drop("features")


def cluster_centers_long(spark, model: KMeansModel) -> DataFrame:
    """Non-zero centre coordinates ``(cluster, bucket, value)``.

    The centres are the model's parameters (k x num_features), already on the driver after
    fitting; only their non-zero entries become rows.
    """
    rows = []
    for cluster, centre in enumerate(model.clusterCenters()):
        nz = centre.nonzero()[0]
        rows.extend((cluster, int(b), float(centre[b])) for b in nz)
    return spark.createDataFrame(rows, "cluster int, bucket int, value double")


def long_vectors(vectors: DataFrame, column: str = "tfidf") -> DataFrame:
    """Non-zero entries ``(doc_id, bucket, <column>)`` of sparse vectors."""
    sparse = F.unwrap_udt(column)
    cells = F.arrays_zip(sparse["indices"].alias("bucket"), sparse["values"].alias("value"))
    cell = vectors.select("doc_id", F.explode(cells).alias("cell"))
    return cell.select("doc_id", "cell.bucket", F.col("cell.value").alias(column)).where(F.col(column) != 0)


def clustering_cost(tfidf_long: DataFrame, assignments: DataFrame, centers_long: DataFrame) -> DataFrame:
    """Within-cluster sum of squared distances, recomputed from long-form vectors and centres.

    ``|x - c|^2 = |x|^2 - 2 x.c + |c|^2`` per document, with ``x.c`` a join on (cluster, bucket).
    The centres have at most clusters x buckets entries, whatever the number of documents, so they
    are broadcast and a common term's rows stay where they are.
    Returns one row ``(cost, n_docs)``.
    """
    x = tfidf_long.join(assignments.select("doc_id", "cluster"), "doc_id")
    x_norm = x.groupBy("doc_id", "cluster").agg(F.sum(F.col("tfidf") * F.col("tfidf")).alias("xx"))
    dots = (
        x.join(F.broadcast(centers_long), ["cluster", "bucket"])
        .groupBy("doc_id")
        .agg(F.sum(F.col("tfidf") * F.col("value")).alias("xc"))
    )
    c_norm = centers_long.groupBy("cluster").agg(F.sum(F.col("value") * F.col("value")).alias("cc"))
    docs = assignments.select("doc_id", "cluster").join(x_norm.drop("cluster"), "doc_id", "left")
    per_doc = (
        docs.join(dots, "doc_id", "left")
        .join(F.broadcast(c_norm), "cluster", "left")
        .select(
            (F.coalesce("xx", F.lit(0.0)) - 2 * F.coalesce("xc", F.lit(0.0)) + F.coalesce("cc", F.lit(0.0))).alias("d2")
        )
    )
    return per_doc.agg(F.sum("d2").alias("cost"), F.count(F.lit(1)).alias("n_docs"))


# ---------------------------------------------------------------- logistic regression


@dataclass
class ReorderModel:
    model: LogisticRegressionModel
    train: DataFrame
    test: DataFrame
    features: list[str]


def mark_pairs(vectors: DataFrame, key_cols: tuple[str, ...] = ("user_id", "product_id"), percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add the feature vector ``fv`` and ``_train``: whether a row is one to fit on, told by a hash of its keys."""
    return vectors.withColumn("fv", array_to_vector("features")).withColumn("_train", is_training_pair(*key_cols, percent=percent))


def split_pairs(vectors: DataFrame, key_cols: tuple[str, ...] = ("user_id", "product_id"), percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Rows to fit on and held-out rows of ``mark_pairs``."""
    data = mark_pairs(vectors, key_cols, percent)
    return data.where("_train").drop("_train"), data.where(~F.col("_train")).drop("_train")


def fit_logreg(vectors: DataFrame, features: list[str], key_cols: tuple[str, ...] = ("user_id", "product_id"),
               max_iter: int = LOGREG_MAX_ITER, percent: int = TRAIN_PERCENT, penalty: float = 0.0,
               l1_share: float = 0.0) -> ReorderModel:
    """Binary logistic regression on a key-hashed ~70/30 split.

    ``penalty`` is the strength of regularisation (none by default) and ``l1_share`` its L1 part.

    ``vectors`` has ``features: array<double>`` and ``label: double``.
    """
    train, test = split_pairs(vectors, key_cols, percent)
    lr = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=max_iter, regParam=penalty, elasticNetParam=l1_share)
    return ReorderModel(lr.fit(train), train, test, features)


def positive_score(scored: DataFrame) -> DataFrame:
    """Add ``score``: the predicted probability of label 1."""
    return scored.withColumn("score", vector_to_array("probability")[1])


def roc_points(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """ROC curve ``(FPR, TPR)``: one point per distinct score threshold plus (0,0) and (1,1).

    Scores are grouped, then cumulative positive and negative counts in descending score order
    are distributed running sums (no single-task window over the data). Most scores are distinct,
    so they are dealt out to as many tasks as their number asks for, and grouped once.
    """
    rows = scored.count()
    per_score = materialize(deal_out(scored.select(score_col, label_col), score_col, rows).groupBy(score_col).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    ))
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    n_pos = totals.select("P").scalar()
    n_neg = totals.select("N").scalar()
    cum = global_running_sums(per_score, [F.col(score_col).desc()], ["pos", "neg"], tasks_for(scored.sparkSession, rows))
    curve = cum.select(
        F.try_divide(F.col("cum_neg").cast("double"), n_neg).alias("FPR"),
        F.try_divide(F.col("cum_pos").cast("double"), n_pos).alias("TPR"),
        F.col(score_col).alias("threshold"),
    )
    spark = scored.sparkSession
    ends = spark.createDataFrame([(0.0, 0.0, float("inf")), (1.0, 1.0, float("-inf"))], "FPR double, TPR double, threshold double")
    return curve.unionByName(ends)


def area_under_roc(scored: DataFrame, label_col: str = "label") -> float:
    """Exact area under the ROC curve (no binning; tied scores count half)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored)


def _score_counts(cuts: list[list[float]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct scores of every model with their positive and negative rows, in ranges that end at its ``cuts``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SCORES_AT_ONCE:
                yield from ranges(pa.Table.from_batches(held))
                held = []
        if held:
            yield from ranges(pa.Table.from_batches(held))

    def ranges(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        train, positive = rows["_train"].to_numpy(), rows["label"].to_numpy() == 1
        for model in range(len(cuts)):
            scores = rows[f"score_{model}"].to_numpy()
            for part in (True, False):
                score, place = np.unique(scores[train == part], return_inverse=True)
                pos = np.bincount(place, positive[train == part], len(score)).astype(np.int64)
                neg = np.bincount(place, minlength=len(score)) - pos
                ends = np.r_[0, np.searchsorted(score, cuts[model]), len(score)].astype(np.int32)
                used = np.flatnonzero(np.diff(ends))  # a range without scores has no row
                bounds = pa.array(np.r_[ends[used], ends[-1]], pa.int32())
                values = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (score, pos, neg)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), model)), pa.array(np.full(len(used), part)), pa.array(used), *values],
                                                 names=["model", "_train", "range", "score", "pos", "neg"])

    return counted


def _ordered_pairs(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
    """Rows of one range, and how many pairs of a positive and a negative row are in order there; ties count half."""
    score, pos, neg = (pc.list_flatten(counts[c]).to_numpy() for c in ("score", "pos", "neg"))
    order = np.argsort(score, kind="stable")
    score, pos, neg = score[order], pos[order], neg[order]
    first = np.flatnonzero(np.r_[True, score[1:] != score[:-1]])
    pos, neg = np.add.reduceat(pos, first), np.add.reduceat(neg, first)
    won = float((pos * (np.cumsum(neg) - neg / 2)).sum())
    return pa.table({"model": [key[0].as_py()], "_train": [key[1].as_py()], "range": [key[2].as_py()],
                     "pos": [int(pos.sum())], "neg": [int(neg.sum())], "won": [won]})


def areas_under_roc(models: list[LogisticRegressionModel], pairs: DataFrame) -> list[tuple[float, float]]:
    """``area_under_roc`` of every model on the fitted and on the held-out rows of ``mark_pairs``, from one pass over them.

    Scores are dealt out by ranges of about ``SCORES_AT_ONCE``, whose ends come from a sample; it changes only the layout.
    Only the sums of the ranges reach the driver.
    """
    names = [f"score_{k}" for k in range(len(models))]

    def scored(rows: DataFrame) -> DataFrame:
        for name, model in zip(names, models):
            rows = model.copy({model.probabilityCol: name, model.rawPredictionCol: "", model.predictionCol: ""}).transform(rows)
        return rows.select("label", "_train", *[F.unwrap_udt(name)["values"][1].alias(name) for name in names])

    rows = pairs.count()
    ranges = -(-rows // SCORES_AT_ONCE)
    ends = [k / ranges for k in range(1, ranges)]
    cuts = scored(pairs.sample(min(1.0, 1000 * ranges / rows), seed=1)).approxQuantile(names, ends, 0.1 / ranges) if ends else [[] for _ in names]
    counts = scored(pairs).mapInArrow(_score_counts(cuts), "model long, _train boolean, range long, score array<double>, pos array<long>, neg array<long>")
    sums = counts.groupBy("model", "_train", "range").applyInArrow(_ordered_pairs, "model long, _train boolean, range long, pos long, neg long, won double").collect()

    def area(model: int, train: bool) -> float:
        won = positives = negatives = 0
        for r in sorted((r for r in sums if (r["model"], r["_train"]) == (model, train)), key=lambda r: r["range"]):
            won += r["won"] + r["pos"] * negatives
            positives, negatives = positives + r["pos"], negatives + r["neg"]
        if positives and negatives:
            return won / (positives * negatives)
        return 1.0 if positives else 0.0 if negatives else 0.5  # as the curve from (0, 0) to (1, 1) has it

    return [(area(k, True), area(k, False)) for k in range(len(models))]
