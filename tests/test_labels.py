"""Many models over shared features against one model at a time and plain Python."""

import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.tables import write_tables
from topicflow.functions.text import compose_text
from topicflow.operators import model as ml
from topicflow.operators.metrics import auc_by_group
from topicflow.operators.split import fold_of
from topicflow.plans import labels, training
from topicflow.plans.topic_files import labelled_posts


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def area(pairs):
    """Share of (positive, negative) pairs in the right order, ties half."""
    pos, neg = ([p for label, p in pairs if label == k] for k in (1.0, 0.0))
    return sum((a > b) + (a == b) / 2 for a in pos for b in neg) / len(pos) / len(neg) if pos and neg else None


def test_area_in_each_group(spark):
    rows = [(f"g{i % 7 % 4}", float(i * 37 % 11), float(i * i % 5 > 1)) for i in range(300)] + [("one", 1.0, 1.0), ("one", 2.0, 1.0)]
    found = auc_by_group(spark.createDataFrame(rows, "g string, score double, label double"), "g").collect()
    assert len(found) == 5
    for r in found:
        expected = area([(label, score) for g, score, label in rows if g == r.g])
        assert r.auc == (None if expected is None else pytest.approx(expected, abs=1e-12))


def test_tags_equal_one_classifier_at_a_time(spark, folder, tmp_dir):
    targets = ("Alimentation", "no such word", "recette", "Alimentation")
    rows = labels.tag_new_messages(spark, folder, targets, metrics_dir=tmp_dir + "/metrics").collect()
    found = {(r.msg_id, r.target): r for r in rows}
    ids = {r.msg_id for r in rows}
    assert len(rows) == len(found) == 3 * len(ids) == 3 * training.new_messages(spark, folder).count()
    assert all(r.p_positive is None and r.prediction is None for r in rows if r.target == "no such word")
    texts = training.new_messages(spark, folder).select("msg_id", compose_text("title", "message", "").alias("text"))
    posts = training.split_posts(labelled_posts(spark, folder, "recette"), ["file_name", "line_no"]).filter("is_train")
    for r in ml.score(ml.fit_text_classifier(posts, **ml.FIXED_PARAMS), texts).collect():
        assert found[r.msg_id, "recette"].p_positive == pytest.approx(r.p_positive, abs=1e-6)
    metrics = {r.target: r for r in spark.read.parquet(tmp_dir + "/metrics").collect()}
    alone = training.train_holdout_classifier(spark, folder).first()
    assert [metrics["Alimentation"][c] for c in ("tp", "fp", "tn", "fn")] == [alone[c] for c in ("tp", "fp", "tn", "fn")]
    assert metrics["Alimentation"].auc_score == pytest.approx(alone.auc_score)
    assert metrics["no such word"].tp is None


def test_evaluation_on_judged_messages(spark, folder):
    judgements = pd.read_parquet(f"{folder}/message_labels.parquet").sort_values(["labelled_at", "label_id"]).groupby("msg_id").tail(1)
    truth = {r.msg_id: float(r.on_topic) for r in judgements.itertuples() if r.on_topic is not None and r.on_topic == r.on_topic}
    messages = training.new_messages(spark, folder).withColumn("text", compose_text("title", "message", ""))
    scores = [(truth[r.msg_id], r.p_positive) for r in ml.score(training.fixed_model(spark, folder), messages).collect() if r.msg_id in truth]
    found = {r.model: r for r in labels.evaluate_on_labelled_messages(spark, folder).collect()}
    fixed = found["fixed"]
    assert (fixed.on_topic, fixed.off_topic) == (sum(t for t, _ in scores), sum(1 - t for t, _ in scores))
    assert (fixed.tp, fixed.fp) == (sum(t for t, p in scores if p > 0.5), sum(1 - t for t, p in scores if p > 0.5))
    assert fixed.auc_score == pytest.approx(area(scores), abs=1e-12)
    assert found["tuned"].tp + found["tuned"].fn == found["tuned"].on_topic


def test_retrained_model_is_judged_on_messages_it_has_not_seen(spark, folder, tmp_dir):
    found = {r.model: r for r in labels.retrain_with_moderator_labels(spark, folder, model_dir=tmp_dir + "/model").collect()}
    fixed = next(r for r in labels.evaluate_on_labelled_messages(spark, folder).collect() if r.model == "fixed")
    shared = ["on_topic", "off_topic", "tp", "fp", "tn", "fn", "auc_score"]
    assert [found["current"][c] for c in shared] == [fixed[c] for c in shared]
    messages = labels.judged_messages(spark, folder).withColumn("text", compose_text("title", "message", "")).withColumn("fold", fold_of(["msg_id"]))
    posts = training.split_posts(labelled_posts(spark, folder), ["file_name", "line_no"]).filter("is_train").select("text", "label")
    scores = []
    for fold in range(3):
        model = ml.fit_text_classifier(posts.union(messages.filter(F.col("fold") != fold).select("text", "label")), **ml.FIXED_PARAMS)
        scores += [(r.label, r.p_positive) for r in ml.score(model, messages.filter(F.col("fold") == fold)).collect()]
    assert found["retrained"].tp == sum(t for t, p in scores if p > 0.5)
    assert found["retrained"].auc_score == pytest.approx(area(scores), abs=1e-3)
    better = found["retrained"].auc_score > found["current"].auc_score
    assert (found["current"].chosen, found["retrained"].chosen) == (not better, better)
    saved = ml.score(PipelineModel.load(tmp_dir + "/model"), messages).select(F.sum("p_positive")).first()[0]
    current = ml.score(training.fixed_model(spark, folder), messages).select(F.sum("p_positive")).first()[0]
    assert (saved == pytest.approx(current)) == (not better)


def test_sections_predicted_by_models_that_have_not_seen_the_topic(spark, folder, tmp_dir):
    found = labels.find_misplaced_topics(spark, folder, out_dir=tmp_dir + "/misplaced").withColumn("fold", fold_of(["link"])).cache()
    rows = found.collect()
    assert len(rows) > 100 and all(0 <= r.p_section <= r.p_predicted <= 1 for r in rows)
    assert all((r.p_section == r.p_predicted) == (r.section == r.predicted) for r in rows)
    written = spark.read.parquet(tmp_dir + "/misplaced").collect()
    assert {(r.file_name, r.line_no) for r in written} == {(r.file_name, r.line_no) for r in rows if r.section != r.predicted}
    texts = ml.as_text(labelled_posts(spark, folder)).select("file_name", "line_no", "text").join(found, ["file_name", "line_no"])
    names = sorted({r.section for r in rows if r.fold != 0})
    number = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("section")) - 1
    model = ml.text_classifier(64000, 0.02, 30).fit(texts.filter("fold <> 0").withColumn("label", number.cast("double")))
    for r in model.transform(texts.filter("fold = 0")).collect():
        assert r.p_predicted == pytest.approx(max(r.probability), abs=1e-3)
        assert r.p_section == pytest.approx(r.probability[names.index(r.section)] if r.section in names else 0, abs=1e-3)


def test_posts_of_one_label_give_nulls(spark, tmp_dir):
    # Made-up posts, none of which is about any keyword.
    lines = [("f.xml", 1, '<forum category="x">')] + [("f.xml", k, f'<topic id="{k}" date="Posté le 01/0{k}/2016" title="mot" message="riz" link="l"/>') for k in range(2, 6)]
    messages = [(1, None, None, None, None, "d"), (1, None, None, None, None, "d")]
    d = write_tables(spark, tmp_dir + "/d", topic_lines=lines, incoming_messages=messages, message_labels=[(1, 1, None, True)])
    assert {(r.target, r.p_positive) for r in labels.tag_new_messages(spark, d).collect()} == {(t, None) for t in labels.TAGS}
    assert [tuple(r) for r in labels.backtest_by_month(spark, d).orderBy("month").collect()] == [(f"2016-0{k}", k - 2, 1, 0, None) for k in range(3, 6)]
    assert {tuple(r) for r in labels.evaluate_on_labelled_messages(spark, d).collect()} == {(m, 1, 0, *[None] * 6) for m in ("fixed", "tuned")}
    found = {(r.model, r.on_topic, r.off_topic, r.tp, r.auc_score, r.chosen) for r in labels.retrain_with_moderator_labels(spark, d).collect()}
    assert found == {("current", 1, 0, None, None, True), ("retrained", 1, 0, None, None, False)}
    seed = (1, "food", "food", "http://a.example/food/liste_sujet-1.htm", "a.example", 1)
    topic = lambda k, link: ("f.xml", k, f'<topic id="{k}" date="d" title="mot" message="riz" link="http://a.example/{link}"/>')
    d = write_tables(spark, tmp_dir + "/one", topic_lines=[topic(k, f"food/{k}") for k in range(6)] + [topic(7, "other/1")], crawl_seeds=[seed])
    assert [tuple(r)[3:] for r in labels.find_misplaced_topics(spark, d).collect()] == [("food", None, None, None)] * 6
