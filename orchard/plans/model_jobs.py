"""Model jobs: news classification and clustering, and the reorder model: ``job(spark, data_dir)``.

Results that are model parameters (weights, loss history, centres) are small by construction
(one row per feature, iteration or non-zero centre entry) and are built from the fitted model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import models as m
from orchard.operators.baskets import REORDER_FEATURES, distinct_orders, feature_vectors
from orchard.operators.text import segment
from orchard.plans import basket_jobs, text_jobs
from orchard.session import materialize, run_folder
from orchard.sources.saved import saved_once, tables_version
from orchard.sources.sinks import save_report
from orchard.sources.tables import catalog_source, read_table

#: What customers are grouped by.
CUSTOMER_HABITS = ["u_avg_day_gap", "u_ord_cnt", "u_prod_size", "u_prod_uni_size", "u_avg_ord_prods"]
#: Strength and L1 share of the regularisation settings that are compared.
REGULARISATION = [(0.0, 0.0)] + [(penalty, l1_share) for penalty in (0.01, 0.1) for l1_share in (0.0, 0.5, 1.0)]


# ---------------------------------------------------------------- news classification


def _split_news(spark: SparkSession, data_dir: str, binary: bool = False) -> tuple[DataFrame, DataFrame]:
    docs = text_jobs.labeled_docs(spark, data_dir).where(F.col("label").isNotNull())
    feats = materialize(m.hashed_tf(docs, binary=binary).select("doc_id", "label", "tokens", "tf"), spread=True)
    return feats.where(~m.is_held_out_doc()), feats.where(m.is_held_out_doc())


def _bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split_news(spark, data_dir)
    return m.predict_bayes(m.fit_bayes(train), test)


def news_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class number of each news label, most frequent first."""
    return m.label_index(text_jobs.labeled_docs(spark, data_dir))


def news_bayes_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed class priors, documents and tokens per label over the training articles."""
    docs = text_jobs.labeled_docs(spark, data_dir).where(F.col("label").isNotNull())
    return m.bayes_priors(docs.where(~m.is_held_out_doc()))


def news_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions and class probabilities of multinomial naive Bayes."""
    return _bayes_predictions(spark, data_dir).select("doc_id", "label", "pre_label", "prob", "prob_max")


def news_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classification job: held-out accuracy of multinomial naive Bayes on hashed counts."""
    preds = _bayes_predictions(spark, data_dir)
    return preds.agg(
        F.avg((F.col("label_idx") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_test"),
    )


def news_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 on held-out articles."""
    metrics = m.classification_metrics(_bayes_predictions(spark, data_dir))
    return spark.createDataFrame(
        [(metrics["accuracy"], metrics["weightedPrecision"], metrics["weightedRecall"], metrics["f1"])],
        "accuracy double, weighted_precision double, weighted_recall double, f1 double",
    )


def news_bayes_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of Bernoulli naive Bayes on hashed term presence."""
    train, test = _split_news(spark, data_dir, binary=True)
    preds = m.predict_bayes(m.fit_bayes(train, model_type="bernoulli"), test)
    return preds.select("doc_id", "label", "pre_label")


def news_bayes_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of multinomial naive Bayes on TF-IDF (IDF from training rows)."""
    train, test = _split_news(spark, data_dir)
    preds = m.predict_bayes_tfidf(m.fit_bayes_tfidf(train), test)
    return preds.select("doc_id", "label", "pre_label")


def label_raw_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every raw article by naive Bayes on labelled ones, both cut into words by one rule.

    Tables are read from the catalog. Labels are cut off before segmenting. An article without
    tokens gets the likeliest label, one without text gets none.
    """
    source = catalog_source(spark, data_dir, ["news_labeled", "news_raw", "seg_dict"])
    labelled = text_jobs.labeled_docs(spark, source).where(F.col("label").isNotNull()).select("doc_id", "text", "label")
    known = segment(labelled, read_table(spark, source, "seg_dict", ["word"]), text_col="text")
    fitted = m.fit_bayes(materialize(m.hashed_tf(known, "seg").select("label", "tf"), spread=True))
    raw = text_jobs.segmented_news(spark, source).withColumn("tokens", F.coalesce("seg", F.array().cast("array<string>")))
    has_text = F.col("sentence").isNotNull()
    return m.classify(fitted, m.hashed_tf(raw)).select(
        "doc_id", F.when(has_text, F.col("pre_label")).alias("pre_label"), F.when(has_text, F.col("prob_max")).alias("prob")
    )


# ---------------------------------------------------------------- news clustering


def _clustering(spark: SparkSession, data_dir: str) -> m.Clustering:
    """The clustering of the labelled articles, fitted once for a state of the table and then loaded."""
    def fit(folder: str) -> None:
        vectors = _article_vectors(spark, text_jobs.labeled_docs(spark, data_dir).where(F.col("sentence").isNotNull()))
        vectors.write.parquet(f"{folder}/vectors")
        m.fit_kmeans(vectors).model.save(f"{folder}/model")

    folder = saved_once(spark, "news_clusters", tables_version(spark, data_dir, ["news_labeled"]), fit)
    return m.assign_clusters(KMeansModel.load(f"{folder}/model"), spark.read.parquet(f"{folder}/vectors"))


def _article_vectors(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Stored TF-IDF vectors; the starting centres depend on the order of the rows, so every fit reads them in the same one."""
    vectors = m.tfidf_vectors(docs.select("doc_id", "tokens")).select("doc_id", "tfidf")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(vectors.repartition(parts, "doc_id").sortWithinPartitions("doc_id"))


def news_kmeans_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per k-means cluster and label, to compare the clustering with the labels.

    Articles without a label are counted under a NULL label.
    """
    labels = text_jobs.labeled_docs(spark, data_dir).select("doc_id", "label")
    assigned = _clustering(spark, data_dir).assigned.select("doc_id", "cluster")
    return assigned.join(labels, "doc_id").groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n_docs"))


def _report_clusters(spark: SparkSession, clustering: m.Clustering, report: str) -> None:
    """Save the tables ``centres`` and ``cost`` of a clustering in the folder ``report``."""
    centres = m.cluster_centers_long(spark, clustering.model)
    save_report(centres, f"{report}/centres")
    save_report(m.clustering_cost(m.long_vectors(clustering.assigned), clustering.assigned, centres), f"{report}/cost")


def news_kmeans_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The clustering job: the k-means cluster of every article (label stripped first).

    Its cost and centres are saved as tables in ``report_dir``, by default a new folder of the run.
    """
    clustering = _clustering(spark, data_dir)
    _report_clusters(spark, clustering, report_dir or run_folder(spark, "news_clusters"))
    return clustering.assigned.select("doc_id", "cluster")


def cluster_raw_news(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Segment raw articles from the catalog and cluster them by the TF-IDF of their words.

    Cost and centres are saved as for ``news_kmeans_job``.
    """
    source = catalog_source(spark, data_dir, ["news_raw", "seg_dict"])
    docs = text_jobs.segmented_news(spark, source).where(F.col("sentence").isNotNull())
    clustering = m.fit_kmeans(_article_vectors(spark, docs.select("doc_id", F.col("seg").alias("tokens"))))
    _report_clusters(spark, clustering, report_dir or run_folder(spark, "raw_news_clusters"))
    return clustering.assigned.select("doc_id", "cluster")


def news_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero coordinates of the cluster centres."""
    return m.cluster_centers_long(spark, _clustering(spark, data_dir).model)


def news_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances, recomputed from the final centres."""
    clustering = _clustering(spark, data_dir)
    centers = m.cluster_centers_long(spark, clustering.model)
    return m.clustering_cost(m.long_vectors(clustering.assigned), clustering.assigned, centers)


# ---------------------------------------------------------------- customer segments


def customer_segments_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Group customers into 10 segments by their order habits.

    Each segment's size and mean habits are saved as the table ``segments`` in ``report_dir``, by default a new
    folder of the run. Customers who lack a habit are left out.
    """
    habits = [*CUSTOMER_HABITS]
    customers = basket_jobs.user_features(spark, data_dir).dropna(subset=habits)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The starting centres depend on the order of the rows, as for articles.
    rows = materialize(m.scaled(materialize(customers), habits).repartition(parts, "user_id").sortWithinPartitions("user_id"))
    if not rows.limit(1).count():
        return rows.select("user_id", F.lit(0).alias("cluster"))
    assigned = m.fit_kmeans(rows, "scaled").assigned
    described = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in habits])
    save_report(described, f"{report_dir or run_folder(spark, 'customer_segments')}/segments")
    return assigned.select("user_id", "cluster")


# ---------------------------------------------------------------- reorder model


def _saved_reorder_model(spark: SparkSession, data_dir: str) -> str:
    """The folder with the reorder model's ``vectors``, ``model`` and ``loss``, fitted once for a state of its tables."""
    def fit(folder: str) -> None:
        vectors = materialize(basket_jobs.reorder_feature_vectors(spark, data_dir), spread=True)
        vectors.write.parquet(f"{folder}/vectors")
        model = m.fit_logreg(vectors, REORDER_FEATURES).model
        model.save(f"{folder}/model")
        history = [(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]
        save_report(spark.createDataFrame(history, "iteration int, loss double"), f"{folder}/loss")

    return saved_once(spark, "reorder_model", tables_version(spark, data_dir, ["basket_orders", "prior_lines", "train_lines"]), fit)


def _reorder_model(spark: SparkSession, data_dir: str) -> m.ReorderModel:
    folder = _saved_reorder_model(spark, data_dir)
    train, test = m.split_pairs(spark.read.parquet(f"{folder}/vectors"))
    return m.ReorderModel(LogisticRegressionModel.load(f"{folder}/model"), train, test, REORDER_FEATURES)


def _auc_report(spark: SparkSession, fitted: m.ReorderModel) -> DataFrame:
    """One row: area under the ROC curve and number of pairs, for fitted and held-out pairs."""
    row = (
        m.area_under_roc(fitted.model.transform(fitted.train)),
        m.area_under_roc(fitted.model.transform(fitted.test)),
        fitted.train.count(),
        fitted.test.count(),
    )
    return spark.createDataFrame([row], "auc_train double, auc_test double, n_train bigint, n_test bigint")


def reorder_logreg_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Fit the reorder model; one row per feature weight plus the intercept.

    The areas under the ROC curve are saved as the table ``auc`` in ``report_dir``, by default a new
    folder of the run.
    """
    fitted = _reorder_model(spark, data_dir)
    save_report(_auc_report(spark, fitted), f"{report_dir or run_folder(spark, 'reorder_model')}/auc")
    weights = [float(w) for w in fitted.model.coefficients.toArray()]
    rows = list(zip(fitted.features, weights)) + [("intercept", float(fitted.model.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def reorder_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective value after each optimiser iteration."""
    return spark.read.parquet(f"{_saved_reorder_model(spark, data_dir)}/loss")


def reorder_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the model's scores on its training pairs."""
    fitted = _reorder_model(spark, data_dir)
    scored = m.positive_score(fitted.model.transform(fitted.train))
    return m.roc_points(scored).select("FPR", "TPR")


def reorder_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted reorder probability of every held-out user-product pair, with its label."""
    fitted = _reorder_model(spark, data_dir)
    scored = m.positive_score(fitted.model.transform(fitted.test))
    return scored.select("user_id", "product_id", F.col("label").cast("int").alias("label"), F.col("score").alias("probability"))


def reorder_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve on training and held-out pairs."""
    return _auc_report(spark, _reorder_model(spark, data_dir))


def compare_regularisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reorder model under each setting of ``REGULARISATION``; the best on held-out pairs is marked.

    All are fitted on the same stored pairs. Of equally good settings the most regularised is best.
    """
    stored = f"{run_folder(spark, 'regularisation')}/vectors"
    basket_jobs.reorder_feature_vectors(spark, data_dir).write.parquet(stored)
    vectors = spark.read.parquet(stored)
    models = [m.fit_logreg(vectors, REORDER_FEATURES, penalty=penalty, l1_share=l1_share).model for penalty, l1_share in REGULARISATION]
    areas = m.areas_under_roc(models, m.mark_pairs(vectors))
    rows = [(*setting, float(model.intercept), model.coefficients.toArray().tolist(), *auc) for setting, model, auc in zip(REGULARISATION, models, areas)]
    best = max(rows, key=lambda row: (row[5], row[0], row[1]))
    return spark.createDataFrame(
        [(*row, row is best) for row in rows],
        "reg_param double, mixing double, intercept double, weights array<double>, auc_train double, auc_test double, is_best boolean",
    )


def predict_next_baskets(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Rank the products that each open order is likely to hold.

    The reorder model is fitted on customers whose latest order is known; every product that a
    customer has bought before is a candidate for their open orders. Tables are read from the
    catalog. The areas under the ROC curve are saved as for ``reorder_logreg_job``.
    """
    source = catalog_source(spark, data_dir, ["basket_orders", "prior_lines", "train_lines"])
    history = basket_jobs.OrderHistory(spark, source)
    orders = distinct_orders(history.orders)
    known = orders.where(F.col("eval_set") == "train").select("user_id").distinct()
    pairs = history.labelled_pairs().join(known, "user_id", "left_semi")
    fitted = m.fit_logreg(materialize(feature_vectors(history.with_features(pairs)), spread=True), REORDER_FEATURES)
    save_report(_auc_report(spark, fitted), f"{report_dir or run_folder(spark, 'next_baskets')}/auc")

    open_orders = orders.where(F.col("eval_set") == "test").select("order_id", "user_id")
    bought = history.joined.join(open_orders.select("user_id").distinct(), "user_id", "left_semi")
    candidates = feature_vectors(history.with_features(bought.select("user_id", "product_id").distinct().withColumn("label", F.lit(0))))
    scored = m.positive_score(fitted.model.transform(candidates.withColumn("fv", array_to_vector("features"))))
    ranked = Window.partitionBy("order_id").orderBy(F.col("score").desc(), "product_id")
    return scored.join(open_orders, "user_id").select(
        "order_id", "user_id", "product_id", F.col("score").alias("probability"), F.row_number().over(ranked).alias("rank")
    )


# Expected-result SQL (DuckDB dialect). Model outputs depend on hashing and fitting and have none.
NEWS_LABEL_INDEX_SQL = f"""WITH {text_jobs.LABELED_CTE}
SELECT label, COUNT(*) AS n_docs,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, label) - 1 AS DOUBLE) AS label_index
FROM p WHERE label IS NOT NULL GROUP BY label"""
NEWS_BAYES_PRIORS_SQL = f"""WITH {text_jobs.LABELED_CTE},
tr AS (SELECT label, len(string_split(text, ' ')) AS n FROM p WHERE label IS NOT NULL AND doc_id % 5 <> 4)
SELECT label, COUNT(*) AS n_docs,
       (COUNT(*) + 1.0) / ((SELECT COUNT(*) FROM tr) + (SELECT COUNT(DISTINCT label) FROM tr)) AS prior,
       CAST(SUM(n) AS BIGINT) AS n_tokens
FROM tr GROUP BY label"""
