import math

from pyspark.sql import functions as F

from topicflow.operators import model as ml
from topicflow.operators.split import fold_of, is_train

FOOD = "riz pain soupe fruit repas sucre lait légumes".split()
CODE = "code classe erreur boucle objet pile type module".split()


def corpus(spark, n=120):
    rows = []
    for i in range(1, n + 1):
        words = FOOD if i % 2 == 0 else CODE
        r = (i // 2) % len(words)
        rows.append((i, " ".join((words[r:] + words[:r])[:6]), 1.0 if i % 2 == 0 else 0.0))
    return spark.createDataFrame(rows, "id long, text string, label double")


def test_split_depends_only_on_key_and_seed(spark):
    df = spark.createDataFrame([(f"f{i % 5}", i) for i in range(5000)], "file_name string, line_no long")
    a = {(r.file_name, r.line_no): r.t for r in df.select("*", is_train(["file_name", "line_no"], 42).alias("t")).collect()}
    b = {(r.file_name, r.line_no): r.t for r in df.repartition(13).orderBy(F.rand(1)).select("*", is_train(["file_name", "line_no"], 42).alias("t")).collect()}
    assert a == b
    p = sum(a.values()) / len(a)
    assert abs(p - 0.9) <= 3 * math.sqrt(0.09 / len(a)) + 1 / len(a)
    folds = [r.f for r in df.select(fold_of(["file_name", "line_no"], 42, 3).alias("f")).collect()]
    assert set(folds) == {0, 1, 2} and all(abs(folds.count(k) / len(folds) - 1 / 3) < 0.02 for k in range(3))


def test_model_learns_and_scores_consistently(spark):
    model = ml.fit_text_classifier(corpus(spark), 64000, 0.02, 30)
    probes = spark.createDataFrame([(1001, "repas riz pain soupe fruit"), (1002, "erreur code classe boucle objet")], "id int, text string")
    rows = {r.id: r for r in ml.score(model, probes).collect()}
    assert rows[1001].p_positive > rows[1002].p_positive
    assert rows[1001].prediction == 1.0 and rows[1002].prediction == 0.0
    for r in rows.values():
        assert abs(r.p_negative + r.p_positive - 1) < 1e-9
        assert abs(r.p_positive - 1 / (1 + math.exp(-r.margin))) < 1e-9
        assert (r.prediction == 1.0) == (r.margin > 0)


def test_larger_penalty_shrinks_coefficients(spark):
    small = ml.fit_text_classifier(corpus(spark), 1000, 0.001, 30).stages[-1].coefficients.norm(2)
    large = ml.fit_text_classifier(corpus(spark), 1000, 1.0, 30).stages[-1].coefficients.norm(2)
    assert large < small


def test_cross_validation_rows(spark):
    df = corpus(spark).withColumn("fold", fold_of(["id"], 42, 3))
    rows, model, best = ml.cross_validate(df, features=(1000, 5000), penalties=(0.1, 0.01), parallelism=2)
    assert len(rows) == 4 and sum(r[3] for r in rows) == 1
    assert best[2] == max(r[2] for r in rows) and all(0 <= r[2] <= 1 for r in rows)
    assert model.stages[0].getOutputCol() == "words"


def test_fits_have_no_more_tasks_than_their_rows_need(spark, monkeypatch):
    df = corpus(spark).withColumn("fold", fold_of(["id"], 42, 3)).repartition(40)
    logistic, seen = ml.logistic, []

    class Watched:
        def __init__(self, *params):
            self.fitted = logistic(*params)

        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            return self.fitted.fit(rows)

    monkeypatch.setattr(ml, "logistic", Watched)
    ml.cross_validate(df, features=(1000,), penalties=(0.1,), parallelism=2)
    assert seen == [1] * 4


def test_counts_of_fewer_buckets_equal_those_of_hashed_terms(spark):
    texts = ["", " ", "riz riz Pain", " ".join(f"mot{i % 700}" for i in range(3000)), *FOOD]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    wide = ml.hashed(df, 12000)
    for width in (6000, 100, 1):
        assert sorted(ml.narrowed(wide, width).select("id", "features").collect()) == sorted(ml.hashed(df, width).select("id", "features").collect())


def test_tuning_hashes_terms_once_for_widths_that_divide_the_greatest(spark, monkeypatch):
    df = corpus(spark).withColumn("fold", fold_of(["id"], 42, 3))
    hashed, seen = ml.hashed, []
    monkeypatch.setattr(ml, "hashed", lambda rows, width: seen.append(width) or hashed(rows, width))
    rows, model, best = ml.cross_validate(df, features=(100, 300, 1000), penalties=(0.1,), parallelism=2)
    assert seen == [1000, 300] + [300] * (best[0] == 300)
    assert [r[0] for r in rows] == [100, 300, 1000] and model.stages[-1].numFeatures == best[0]


def test_areas_of_folds_that_lack_a_label(spark):
    # Fold 0 has positives alone, fold 1 negatives alone, and fold 2 no posts.
    df = corpus(spark).withColumn("fold", F.when(F.col("label") == 1.0, 0).otherwise(1))
    df = df.unionByName(corpus(spark, 4).withColumn("fold", F.lit(3)))
    rows, _, _ = ml.cross_validate(df, features=(1000,), penalties=(0.1,), parallelism=2)
    assert rows[0][2] == (1.0 + 0.0 + 0.5) / 3


def test_single_class_fit_is_refused(spark):
    import pytest

    one_class = corpus(spark).filter("label = 1.0")
    with pytest.raises(ValueError, match="both classes"):
        ml.fit_text_classifier(one_class, 1000, 0.1, 5)
