from pyspark.sql import functions as F

from topicflow.operators.metrics import approx_auc_binned, auc_from_predictions, auc_from_scores, roc_points

POS = [0.9, 0.6, 0.4]
NEG = [0.7, 0.4, 0.2, 0.1]


def scored(spark):
    rows = [(1.0, s) for s in POS] + [(0.0, s) for s in NEG]
    df = spark.createDataFrame(rows, "label double, score double")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def brute_auc(pos, neg):
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_from_predictions(spark):
    r = auc_from_predictions(scored(spark)).first()
    assert (r.tp, r.fp, r.tn, r.fn) == (2, 1, 3, 1)
    assert abs(r.auc - 17 / 24) < 1e-12


def test_auc_from_scores_is_pairwise(spark):
    r = auc_from_scores(scored(spark)).first()
    assert (r.positives, r.negatives) == (3, 4)
    assert abs(r.auc - 19 / 24) < 1e-12 and abs(r.auc - brute_auc(POS, NEG)) < 1e-12


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 0.3), (1.0, 0.5)], "label double, score double")
    assert auc_from_scores(df).first().auc is None
    assert roc_points(df).count() == 0


def test_roc_trapezoid_equals_auc(spark):
    pts = sorted((r.fpr, r.tpr) for r in roc_points(scored(spark)).collect())
    pts = [(0.0, 0.0)] + pts
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert abs(area - 19 / 24) < 1e-12


def test_binned_auc_within_bound(spark):
    rows = [(float(i % 2), float((i * 7919) % 5000)) for i in range(20000)]
    df = spark.createDataFrame(rows, "label double, score double")
    exact = auc_from_scores(df).first().auc
    assert abs(approx_auc_binned(df, max_bins=1000).first().auc - exact) <= 0.005
