"""Laws that hold on the given tables, checked on the smallest folder and on the odd copy."""

import math
import os

import pytest
from pyspark.sql import functions as F

from topicflow.plans import crawl, items, topic_files, training

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_ids_are_gap_free(spark, folder):
    rows = topic_files.number_topic_records(spark, folder).collect()
    ids = sorted(r.id for r in rows if r.id is not None)
    assert ids == list(range(1, len(ids) + 1))
    assert all((r.id is None) == (r.old_id is None) for r in rows)


def test_split_laws(spark, folder):
    split = topic_files.holdout_split(spark, folder).collect()
    posts = topic_files.prepare_labelled_posts(spark, folder).count()
    assert len(split) == posts == len({(r.file_name, r.line_no) for r in split})
    for label in (0.0, 1.0):
        side = [r.is_train for r in split if r.label == label]
        if side:
            p = sum(side) / len(side)
            assert abs(p - 0.9) <= 3 * math.sqrt(0.09 / len(side)) + 1 / len(side)


def test_vocabulary_agrees_with_term_counts(spark, folder):
    v = topic_files.vocabulary_size(spark, folder).first()
    tdf = topic_files.term_document_frequency(spark, folder)
    agg = tdf.agg(F.count(F.lit(1)).alias("n"), F.sum("tf").alias("tf")).first()
    assert v.distinct_tokens == agg.n and v.total_tokens == (agg.tf or 0)
    approx = topic_files.approx_vocabulary_size(spark, folder).first().distinct_tokens
    assert abs(approx - v.distinct_tokens) <= 0.05 * v.distinct_tokens


def test_heavy_hitter_bounds(spark, folder):
    tf = {r.token: r.tf for r in topic_files.term_document_frequency(spark, folder).collect()}
    n = sum(tf.values())
    got = {r.token: r.est for r in topic_files.approx_top_terms(spark, folder).collect()}
    assert len(got) <= 50
    assert all(abs(est - tf[t]) <= n / 1000 and tf[t] >= n / 1000 for t, est in got.items())
    assert all(t in got for t, c in tf.items() if c > n / 50)


def test_quantiles_within_rank_error(spark, folder):
    lengths = sorted(r.n for r in topic_files._token_counts(spark, folder).collect())
    n = len(lengths)
    for r in topic_files.approx_message_length_quantiles(spark, folder).collect():
        lo = sum(1 for x in lengths if x < r.value)
        hi = sum(1 for x in lengths if x <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_roc_points_integrate_to_auc(spark, folder):
    auc = topic_files.auc_from_scores(spark, folder).first().auc
    pts = sorted((r.fpr, r.tpr) for r in topic_files.roc_curve_points(spark, folder).collect())
    if auc is None:
        assert pts == []
        return
    pts = [(0.0, 0.0)] + pts
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert abs(area - auc) < 1e-9


def test_holdout_predictions_agree_with_counts(spark, folder):
    m = training.train_holdout_classifier(spark, folder).first()
    preds = training.holdout_predictions(spark, folder).collect()
    tp = sum(1 for r in preds if r.prediction == 1.0 and r.label == 1.0)
    fn = sum(1 for r in preds if r.prediction == 0.0 and r.label == 1.0)
    assert (tp, fn) == (m.tp, m.fn) and len(preds) == m.n_test
    assert all(0.0 <= r.p_positive <= 1.0 for r in preds)


def test_crawl_items_are_frontier_links(spark, folder):
    frontier = {r.url for r in crawl.build_crawl_frontier(spark, folder).collect()}
    links = [r.link for r in crawl.crawl_forum_topics(spark, folder).collect()]
    assert len(links) == len(set(links)) and set(links) <= frontier


def test_merge_state_matches_items(spark, folder):
    merged = items.merge_rescraped_items(spark, folder).collect()
    total = items.item_edit_history(spark, folder)
    assert sum(r.versions for r in merged) == spark.read.parquet(os.path.join(folder, "scraped_items.parquet")).count()
    assert total.filter("n_items < 2").count() == 0


def test_holdout_roc_curve_integrates_to_auc(spark, folder):
    auc = training.train_holdout_classifier(spark, folder).first().auc_score
    pts = sorted((r.fpr, r.tpr) for r in training.holdout_roc_curve(spark, folder).collect())
    if auc is None:
        assert pts == []
        return
    pts = [(0.0, 0.0)] + pts
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert abs(area - auc) < 1e-9


def test_top_terms_weights_match_coefficients(spark, folder):
    from pyspark.ml.feature import HashingTF

    model, _ = training.tuned(spark, folder)
    lr, htf = model.stages[-1], model.stages[1]
    coef = lr.coefficients.toArray()
    hasher = HashingTF(numFeatures=htf.getNumFeatures())
    rows = training.tuned_model_top_terms(spark, folder, n=5).collect()
    assert {r.direction for r in rows} == {"positive", "negative"}
    for r in rows:
        assert abs(r.weight - coef[hasher.indexOf(r.token)]) < 1e-9
    pos = [r.weight for r in sorted(rows, key=lambda r: r.rank) if r.direction == "positive"]
    assert pos == sorted(pos, reverse=True)
