"""Models: label order, naive Bayes against a brute-force numpy model, k-means and ROC laws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from oracle import assert_matches, duck_rows
from orchard.operators import models as m
from orchard.plans import model_jobs as jobs
from test_text import murmur3_bytewise

NF = 1 << 18


def test_label_index_order(spark):
    docs = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "label string")
    got = {r["label"]: r["label_index"] for r in m.label_index(docs).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_priors_small_case(spark):
    docs = spark.createDataFrame([("0", ["x"]), ("1", ["x", "y"]), ("1", [""])], "label string, tokens array<string>")
    got = {r["label"]: (round(r["prior"], 6), r["n_tokens"]) for r in m.bayes_priors(docs).collect()}
    assert got == {"0": (0.4, 1), "1": (0.6, 3)}


def _labelled_docs(spark, data_dir):
    docs = {}
    for r in spark.read.parquet(f"{data_dir}/news_labeled.parquet").collect():
        s = r["sentence"]
        if s is not None and "##@@##" in s:
            text, label = s.split("##@@##")[0], s.split("##@@##")[1]
            docs[r["doc_id"]] = ([murmur3_bytewise(t.encode("utf-8")) % NF for t in text.split(" ")], label)
    return docs


def _brute_force_bayes(docs, bernoulli=False, tfidf=False, is_test=lambda d: d % 5 == 4):
    train = {d: v for d, v in docs.items() if not is_test(d)}
    counts = Counter(label for _, label in train.values())
    labels = sorted(counts, key=lambda lab: (-counts[lab], lab.encode("utf-8")))
    k = len(labels)
    n = len(train)
    log_prior = np.array([math.log((counts[c] + 1) / (n + k)) for c in labels])
    sums = np.zeros((k, NF))
    weight = np.ones(NF)
    if tfidf:
        df = Counter(b for buckets, _ in train.values() for b in set(buckets))
        weight = np.array([math.log((n + 1) / (df[b] + 1)) if df[b] >= 2 else 0.0 for b in range(NF)])
    for buckets, label in train.values():
        c = labels.index(label)
        if bernoulli:
            sums[c, list(set(buckets))] += 1
        else:
            np.add.at(sums[c], buckets, weight[buckets])
    if bernoulli:
        p = (sums + 1) / (np.array([counts[c] for c in labels])[:, None] + 2)
        log_p, log_q = np.log(p), np.log(1 - p)
    else:
        log_p = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + NF))
    out = {}
    for d, (buckets, label) in docs.items():
        if not is_test(d) or (label is not None and label not in counts):
            continue
        if bernoulli:
            x = np.zeros(NF)
            x[list(set(buckets))] = 1
            scores = log_prior + log_q.sum(axis=1) + (log_p - log_q) @ x
        else:
            tf = Counter(buckets)
            idx, val = np.array(list(tf), dtype=int), np.array(list(tf.values()), dtype=float)
            scores = log_prior + log_p[:, idx] @ (val * weight[idx])
        prob = np.exp(scores - scores.max())
        out[d] = (label, labels[int(np.argmax(scores))], prob / prob.sum())
    return out


def test_multinomial_bayes_equals_brute_force(spark, sf_small):
    want = _brute_force_bayes(_labelled_docs(spark, sf_small))
    got = {r["doc_id"]: r for r in jobs.news_bayes_predict(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    for d, (label, pre, prob) in want.items():
        assert got[d]["label"] == label and got[d]["pre_label"] == pre
        assert np.allclose(got[d]["prob"], prob, atol=1e-9)
        assert abs(sum(got[d]["prob"]) - 1) < 1e-9
    acc = jobs.news_bayes_job(spark, sf_small).first()
    assert acc["n_test"] == len(want)
    assert abs(acc["accuracy"] - np.mean([w[0] == w[1] for w in want.values()])) < 1e-12


def test_bernoulli_bayes_equals_brute_force(spark, sf_small):
    want = _brute_force_bayes(_labelled_docs(spark, sf_small), bernoulli=True)
    got = {r["doc_id"]: (r["label"], r["pre_label"]) for r in jobs.news_bayes_bernoulli(spark, sf_small).collect()}
    assert got == {d: (w[0], w[1]) for d, w in want.items()}


def test_classifier_metrics_are_consistent(spark, sf_small):
    metrics = jobs.news_classifier_metrics(spark, sf_small).first()
    preds = [(r["label"], r["pre_label"]) for r in jobs.news_bayes_predict(spark, sf_small).collect()]
    n = len(preds)
    labels = {t for t, _ in preds}
    wp = wr = wf = 0.0
    for c in labels:
        tp = sum(1 for t, p in preds if t == c and p == c)
        pred_c = sum(1 for _, p in preds if p == c)
        true_c = sum(1 for t, _ in preds if t == c)
        prec = tp / pred_c if pred_c else 0.0
        rec = tp / true_c
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        wp, wr, wf = wp + prec * true_c / n, wr + rec * true_c / n, wf + f1 * true_c / n
    assert abs(metrics["accuracy"] - sum(t == p for t, p in preds) / n) < 1e-12
    assert abs(metrics["weighted_precision"] - wp) < 1e-12
    assert abs(metrics["weighted_recall"] - wr) < 1e-12
    assert abs(metrics["f1"] - wf) < 1e-12


def test_tfidf_bayes_equals_brute_force(spark, sf_small):
    want = _brute_force_bayes(_labelled_docs(spark, sf_small), tfidf=True)
    got = {r["doc_id"]: (r["label"], r["pre_label"]) for r in jobs.news_bayes_tfidf(spark, sf_small).collect()}
    assert got == {d: (w[0], w[1]) for d, w in want.items()}


def _word_buckets(text, words):
    """Buckets of the dictionary words and the other runs of a text."""
    tokens = []
    for run in regex.findall(r"\p{Han}+|[[\p{L}\p{N}]--\p{Han}]+", text.lower(), flags=regex.V1):
        if regex.match(r"\p{Han}", run):
            tokens += [run[i:j] for i in range(len(run)) for j in range(i + 2, len(run) + 1) if run[i:j] in words]
        elif len(run) >= 2:
            tokens.append(run)
    return [murmur3_bytewise(t.encode("utf-8")) % NF for t in tokens]


def test_raw_news_labels_equal_brute_force(spark, data_root):
    odd = f"{data_root}/odd"
    words = {r["word"].lower() for r in spark.read.parquet(f"{odd}/seg_dict.parquet").collect()}
    docs = {}
    for r in spark.read.parquet(f"{odd}/news_labeled.parquet").collect():
        if r["sentence"] and "##@@##" in r["sentence"]:
            text, label = r["sentence"].split("##@@##")[:2]
            docs["known", r["doc_id"]] = (_word_buckets(text, words), label)
    raw = {r["doc_id"]: r["sentence"] for r in spark.read.parquet(f"{odd}/news_raw.parquet").collect()}
    docs.update({("raw", d): (_word_buckets(text, words), None) for d, text in raw.items() if text is not None})
    want = _brute_force_bayes(docs, is_test=lambda d: d[0] == "raw")
    got = {r["doc_id"]: r for r in jobs.label_raw_news(spark, odd).collect()}
    assert got.keys() == raw.keys()
    for d, row in got.items():
        if raw[d] is None:
            assert row["pre_label"] is None and row["prob"] is None
        else:
            _, label, prob = want["raw", d]
            assert row["pre_label"] == label and abs(row["prob"] - prob.max()) < 1e-9


def test_clusters_are_reported_and_do_not_depend_on_row_order(spark, sf_small, tmp_path):
    jobs.news_kmeans_job(spark, sf_small, f"{tmp_path}/report")
    shuffled = f"{tmp_path}/in"
    spark.read.parquet(f"{sf_small}/news_labeled.parquet").repartition(3, F.rand(1)).write.parquet(f"{shuffled}/news_labeled.parquet")
    centres = {(r["cluster"], r["bucket"]): r["value"] for r in spark.read.parquet(f"{tmp_path}/report/centres").collect()}
    again = {(r["cluster"], r["bucket"]): r["value"] for r in jobs.news_kmeans_centers(spark, shuffled).collect()}
    assert centres.keys() == again.keys() and all(abs(v - again[k]) < 1e-9 for k, v in centres.items())
    cost = spark.read.parquet(f"{tmp_path}/report/cost").first()
    assert abs(cost["cost"] - jobs.news_kmeans_cost(spark, shuffled).first()["cost"]) < 1e-6 * cost["cost"]


def test_raw_articles_with_the_same_words_share_a_cluster(spark, data_root):
    odd = f"{data_root}/odd"
    clusters = {r["doc_id"]: r["cluster"] for r in jobs.cluster_raw_news(spark, odd).collect()}
    by_words = {}
    for r in jobs.text_jobs.segment_tokens(spark, odd).collect():
        if r["seg"] is None:
            assert r["doc_id"] not in clusters
        else:
            by_words.setdefault(tuple(sorted(r["seg"])), set()).add(clusters.pop(r["doc_id"]))
    assert not clusters and all(len(c) == 1 for c in by_words.values()) and len(set.union(*by_words.values())) > 1


def test_kmeans_laws(spark, sf_small):
    assign = {r["doc_id"]: r["cluster"] for r in jobs.news_kmeans_job(spark, sf_small).collect()}
    centers = {}
    for r in jobs.news_kmeans_centers(spark, sf_small).collect():
        assert r["value"] >= 0
        centers.setdefault(r["cluster"], {})[r["bucket"]] = r["value"]
    vecs = {}
    for r in jobs.text_jobs.news_tfidf(spark, sf_small).collect():
        vecs.setdefault(r["doc_id"], {})[r["bucket"]] = r["tfidf"]

    def dist2(x, c):
        keys = set(x) | set(c)
        return sum((x.get(b, 0.0) - c.get(b, 0.0)) ** 2 for b in keys)

    total = 0.0
    for d, cl in assign.items():
        x = vecs.get(d, {})
        ds = {k: dist2(x, c) for k, c in centers.items()}
        ds.update({k: sum(v * v for v in x.values()) for k in range(10) if k not in centers})
        assert ds[cl] <= min(ds.values()) + 1e-6 * max(1.0, ds[cl])
        total += ds[cl]
    cost = jobs.news_kmeans_cost(spark, sf_small).first()
    assert cost["n_docs"] == len(assign)
    assert abs(cost["cost"] - total) <= 1e-6 * total
    mean = Counter()
    for x in vecs.values():
        mean.update(x)
    mean = {b: v / len(assign) for b, v in mean.items()}
    assert total <= sum(dist2(vecs.get(d, {}), mean) for d in assign) + 1e-6


def test_reorder_model_laws(spark, sf_small):
    weights = {r["term"]: r["weight"] for r in jobs.reorder_logreg_job(spark, sf_small).collect()}
    assert len(weights) == 9 and all(math.isfinite(w) for w in weights.values())
    losses = [r["loss"] for r in jobs.reorder_loss_history(spark, sf_small).orderBy("iteration").collect()]
    assert losses[-1] < losses[0]
    auc = jobs.reorder_auc(spark, sf_small).first()
    assert auc["auc_train"] > 0.5 and auc["auc_test"] > 0.5 and auc["n_train"] > auc["n_test"] > 0
    pts = sorted((r["FPR"], r["TPR"]) for r in jobs.reorder_roc_curve(spark, sf_small).collect())
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    area = sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert abs(area - auc["auc_train"]) < 1e-9


def test_roc_counts_ties_as_half(spark):
    scored = spark.createDataFrame(
        [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)], "score double, label double"
    )
    pts = sorted((r["FPR"], r["TPR"]) for r in m.roc_points(scored).collect())
    area = sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert abs(area - 0.875) < 1e-12


@pytest.mark.parametrize("name", ["news_label_index", "news_bayes_priors"])
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches(getattr(jobs, name)(spark, sf_small), sf_small, getattr(jobs, name.upper() + "_SQL"))


def test_held_out_predictions_agree_with_auc(spark, sf_small):
    preds = jobs.reorder_predictions(spark, sf_small).collect()
    auc = jobs.reorder_auc(spark, sf_small).first()
    assert len(preds) == auc["n_test"]
    pos = [p["probability"] for p in preds if p["label"] == 1]
    neg = [p["probability"] for p in preds if p["label"] == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert abs(wins / (len(pos) * len(neg)) - auc["auc_test"]) < 1e-9


def test_cluster_sizes_cover_every_article(spark, sf_small):
    sizes = jobs.news_kmeans_sizes(spark, sf_small).collect()
    assign = jobs.news_kmeans_job(spark, sf_small).collect()
    per_cluster = Counter(r["cluster"] for r in assign)
    got = Counter()
    for r in sizes:
        got[r["cluster"]] += r["n_docs"]
    assert got == per_cluster


def test_l1_penalty_drops_all_weights(spark):
    rows = [(u, p, [float((u + p) % 2), float(p)], float((u + p) % 2 or p == 3)) for u in range(20) for p in range(10)]
    vectors = spark.createDataFrame(rows, "user_id int, product_id int, features array<double>, label double")
    free = m.fit_logreg(vectors, ["parity", "product"]).model.coefficients.toArray()
    held = m.fit_logreg(vectors, ["parity", "product"], penalty=10.0, l1_share=1.0).model.coefficients.toArray()
    assert abs(free).max() > 0.5 and (held == 0).all()


def test_next_baskets(spark, sf_small, tmp_path):
    got = jobs.predict_next_baskets(spark, sf_small, f"{tmp_path}/report").collect()
    features = ", ".join(jobs.REORDER_FEATURES)
    want = duck_rows(sf_small, f"""WITH {jobs.basket_jobs.BASKET_CTE}
        SELECT DISTINCT o.order_id, o.user_id, j.product_id, {features}
        FROM o JOIN j USING (user_id) JOIN uf USING (user_id) JOIN pf ON pf.product_id = j.product_id
        WHERE o.eval_set = 'test'""")
    want = {r[:3]: r[3:] for r in want if None not in r}
    assert {(r["order_id"], r["user_id"], r["product_id"]) for r in got} == want.keys() and len(got) == len(want)
    # One linear function of the features gives all log-odds.
    x = np.array([[1.0, *map(float, want[r["order_id"], r["user_id"], r["product_id"]])] for r in got])
    y = np.array([math.log(r["probability"] / (1 - r["probability"])) for r in got])
    assert np.abs(x @ np.linalg.lstsq(x, y, rcond=None)[0] - y).max() < 1e-6
    by_order = {}
    for r in sorted(got, key=lambda r: (r["order_id"], -r["probability"], r["product_id"])):
        by_order.setdefault(r["order_id"], []).append(r["rank"])
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in by_order.values())
    assert spark.read.parquet(f"{tmp_path}/report/auc").first()["auc_test"] > 0.5


def test_regularisation_settings_are_compared(spark, sf_small):
    rows = {(r["reg_param"], r["mixing"]): r for r in jobs.compare_regularisation(spark, sf_small).collect()}
    assert rows.keys() == set(jobs.REGULARISATION) and len(rows) == 7
    best = [r for r in rows.values() if r["is_best"]]
    assert len(best) == 1 and best[0]["auc_test"] == max(r["auc_test"] for r in rows.values())
    free = jobs.reorder_auc(spark, sf_small).first()
    assert abs(rows[0.0, 0.0]["auc_test"] - free["auc_test"]) < 1e-9
    assert sum(abs(w) for w in rows[0.1, 1.0]["weights"]) < sum(abs(w) for w in rows[0.0, 0.0]["weights"])


def test_reports_load_one_fit_until_the_tables_change(spark, sf_small, tmp_path, monkeypatch):
    from orchard.operators import models
    from orchard.plans import model_jobs

    fits = []
    fit = models.fit_logreg
    monkeypatch.setattr(models, "fit_logreg", lambda *a, **b: fits.append(1) or fit(*a, **b))
    for name in ("basket_orders", "prior_lines", "train_lines"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    loss = model_jobs.reorder_loss_history(spark, str(tmp_path)).collect()
    auc = model_jobs.reorder_auc(spark, str(tmp_path)).collect()
    assert len(fits) == 1 and len(loss) > 1
    elsewhere = model_jobs.reorder_auc(spark, sf_small).collect()  # the same rows, read in another order
    assert tuple(auc[0]) == pytest.approx(tuple(elsewhere[0]))
    seen = len(fits)
    spark.read.parquet(f"{sf_small}/train_lines.parquet").limit(5).write.mode("append").parquet(f"{tmp_path}/train_lines.parquet")
    model_jobs.reorder_auc(spark, str(tmp_path)).collect()
    assert len(fits) == seen + 1


def test_half_written_results_are_not_loaded(spark):
    from orchard.sources.saved import saved_once

    def broken(folder):
        spark.range(1).write.parquet(f"{folder}/rows")
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        saved_once(spark, "test", "1", broken)
    first = saved_once(spark, "test", "1", lambda folder: spark.range(3).write.parquet(f"{folder}/rows"))
    assert saved_once(spark, "test", "1", broken) == first and spark.read.parquet(f"{first}/rows").count() == 3


def test_customer_segments(spark, data_root, tmp_path):
    from orchard.plans import basket_jobs, model_jobs

    data = f"{data_root}/sf0.01"
    found = model_jobs.customer_segments_job(spark, data, str(tmp_path)).toPandas()
    customers = basket_jobs.user_features(spark, data).toPandas().dropna()
    joined = customers.merge(found, on="user_id")
    assert len(joined) == len(found) == len(customers) and set(found["cluster"]) <= set(range(10))
    x = joined[model_jobs.CUSTOMER_HABITS].to_numpy(float)
    x = (x - x.mean(0)) / x.std(0)
    means = np.stack([x[joined["cluster"] == c].mean(0) for c in sorted(set(found["cluster"]))])
    far = ((x[:, None] - means) ** 2).sum(2)
    own = far[np.arange(len(x)), np.searchsorted(sorted(set(found["cluster"])), joined["cluster"])]
    assert own.sum() < 0.5 * (x**2).sum() and (own <= far.min(1) + 1e-9).mean() > 0.9
    segments = spark.read.parquet(f"{tmp_path}/segments").toPandas()
    assert segments["customers"].sum() == len(found) and "u_avg_day_gap" in segments


def test_areas_of_all_models_come_from_one_pass(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(u, p, [float(rng.integers(5)), float(p)], float(rng.random() < p / 12)) for u in range(60) for p in range(10)]
    vectors = spark.createDataFrame(rows, "user_id int, product_id int, features array<double>, label double").localCheckpoint()
    fits = [m.fit_logreg(vectors, ["random", "product"], penalty=penalty, l1_share=1.0) for penalty in (0.0, 0.01, 10.0)]
    want = [(m.area_under_roc(f.model.transform(f.train)), m.area_under_roc(f.model.transform(f.test))) for f in fits]
    assert want[0][0] > 0.6 and want[2] == (0.5, 0.5)  # no weight is left, so all scores are tied
    for at_once in (1_000_000, 70):
        monkeypatch.setattr(m, "SCORES_AT_ONCE", at_once)
        got = m.areas_under_roc([f.model for f in fits], m.mark_pairs(vectors))
        assert np.abs(np.array(got) - want).max() < 1e-12
    of_one_kind = m.mark_pairs(vectors.where("label = 1"))
    assert m.areas_under_roc([fits[0].model], of_one_kind.where("_train")) == [(1.0, 0.5)]


def test_more_scores_mean_more_tasks_not_larger_ones(spark, monkeypatch):
    from orchard.operators import relational

    scored = spark.range(3000).selectExpr("id / 3000 AS score", "double(id % 3 = 0) AS label")
    want = sorted(map(tuple, m.roc_points(scored).collect()))
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    laid_out, sums = [], m.global_running_sums
    monkeypatch.setattr(m, "global_running_sums", lambda df, order, values, parts=None: laid_out.append((df.rdd.getNumPartitions(), parts)) or sums(df, order, values, parts))
    assert sorted(map(tuple, m.roc_points(scored).collect())) == want
    assert laid_out == [(30, 30)]
