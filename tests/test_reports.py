"""Values of the report jobs: on small made-up tables, and recounted from row-level results on the smallest folder."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from tests.test_crawl import HOST, LISTING, TOPIC, ts
from topicflow.functions.text import label_by_tag, tags_of_title
from topicflow.operators.split import is_train
from topicflow.plans import corpus, crawl, topic_files, training

# A made-up topic file: an on-topic post, one whose message is markup only and whose link leads elsewhere, a plain one.
LINES = [
    '<forum category="food">',
    f'<topic id="1" date="d" message="le riz le" link="{HOST}/food/t1.htm" title="Alimentation bio"/>',
    f'<topic id="2" date="d" message=" &lt;b&gt;pain&lt;/b&gt; " link="{HOST}/sport/t2.htm" title="mon alimentation"/>',
    f'<topic id="3" date="d" message="Le pain" link="{HOST}/food/t3.htm" title="course"/>',
    "</forum>",
]
SEEDS = [(i, name, name, f"{HOST}/{name}/liste_sujet-1.htm", "forum.example.org", 3) for i, name in enumerate(["food", "sport"])]


@pytest.fixture(scope="module")
def posts_dir(spark, tmp_path_factory):
    lines = [("a.xml", n, line) for n, line in enumerate(LINES, 1)]
    return write_tables(spark, str(tmp_path_factory.mktemp("posts")), topic_lines=lines, crawl_seeds=SEEDS)


@pytest.mark.parametrize(
    "job, expected",
    [
        (topic_files.label_counts_by_category, [("food", 3, 1, 2, 1 / 3)]),
        (topic_files.keyword_case_disagreement, [("a.xml", 2, "<Alimentation><bio>", 1.0, 0.0), ("a.xml", 3, "<mon><alimentation>", 0.0, 1.0)]),
        (topic_files.markup_loss_report, [("a.xml", 3, 0, 1)]),
        (topic_files.empty_text_posts, [("a.xml", 3, " ", 0.0)]),
        (topic_files.category_link_mismatch, [("a.xml", 3, "food", "sport")]),
    ],
)
def test_reports_on_posts(spark, posts_dir, job, expected):
    assert sorted(map(tuple, job(spark, posts_dir).collect())) == expected


def test_first_posts_and_terms(spark, posts_dir):
    first = topic_files.preview_posts(spark, posts_dir, n=2).collect()
    assert [tuple(r) for r in first] == [
        ("a.xml", 2, "Alimentation bio", "<Alimentation><bio>", 1.0),
        ("a.xml", 3, "mon alimentation", "<mon><alimentation>", 0.0),
    ]
    terms = topic_files.top_terms_by_label(spark, posts_dir, n=1).select("label", "rank", "token", "occurrences")
    assert sorted(map(tuple, terms.collect())) == [(0.0, 1, "le", 1), (1.0, 1, "le", 2)]


def test_corpus_and_lag_of_fetched_topics(spark, tmp_dir):
    listing = LISTING.replace("t1.htm", "sujet_1_1.htm").replace("t2.htm", "sujet_2_1.htm")
    pages = [
        (1, f"{HOST}/food/liste_sujet-1.htm", ts(1), ts(1), 200, "text/html", 1, listing),
        (2, f"{HOST}/misc/sujet_2_1.htm", ts(5), ts(5), 200, "text/html", 1, TOPIC.replace("<h3>Alimentation", "<h3>Course")),
        (3, f"{HOST}/food/sujet_1_1.htm", ts(4), ts(4), 200, "text/html", 2, TOPIC),
        (4, f"{HOST}/food/sujet_1_1.htm", ts(3, 6), ts(3, 6), 200, "text/html", 1, TOPIC),
    ]
    d = write_tables(spark, tmp_dir, crawl_seeds=SEEDS, fetched_pages=pages)
    topics = corpus.build_topic_corpus(spark, d, category="health").select("id", "link", "title", "date", "message", "category")
    text = "Du rizet du pain & sel"
    assert sorted(map(tuple, topics.collect())) == [
        (1, f"{HOST}/food/sujet_1_1.htm", "Alimentation et sport", "Posté le 02/03/2016", text, "health"),
        (2, f"{HOST}/misc/sujet_2_1.htm", "Course et sport", "Posté le 02/03/2016", text, "health"),
    ]
    lags = {r.link: r.lag_hours for r in crawl.topic_fetch_lag(spark, d).collect()}
    assert lags == {f"{HOST}/food/sujet_1_1.htm": 30.0, f"{HOST}/misc/sujet_2_1.htm": 72.0}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_confusion_counts_per_category(spark, folder):
    category = {(r.file_name, r.line_no): r.category for r in topic_files.topic_records(spark, folder).collect()}
    expected = defaultdict(lambda: defaultdict(int))
    for r in training.holdout_predictions(spark, folder).collect():
        kind = ("t" if r.prediction == r.label else "f") + ("p" if r.prediction == 1.0 else "n")
        expected[category[r.file_name, r.line_no]][kind] += 1
    rows = training.confusion_by_category(spark, folder).collect()
    assert {r.category: [r.tp, r.fp, r.tn, r.fn] for r in rows} == {
        c: [n["tp"], n["fp"], n["tn"], n["fn"]] for c, n in expected.items()
    }


def test_monthly_drift_of_message_scores(spark, folder):
    month = {r.msg_id: r.sent_at.strftime("%Y-%m") for r in training.new_messages(spark, folder).collect()}
    scores = defaultdict(list)
    for r in training.score_new_messages(spark, folder).collect():
        scores[month[r.msg_id]].append((r.p_positive, r.prediction))
    rows = {r.month: r for r in training.score_drift_by_month(spark, folder).collect()}
    assert rows.keys() == scores.keys()
    for m, found in scores.items():
        assert rows[m].messages == len(found)
        assert rows[m].mean_p == pytest.approx(sum(p for p, _ in found) / len(found))
        assert rows[m].predicted_share == pytest.approx(sum(p for _, p in found) / len(found))


def test_metrics_from_pages_cover_the_corpus(spark, folder):
    m = corpus.pages_to_holdout_metrics(spark, folder).first()
    topics = corpus.build_topic_corpus(spark, folder)
    label = label_by_tag(tags_of_title(F.col("title")), "Alimentation")
    sides = topics.select(is_train(["id"], 42).alias("train"), label.alias("label")).collect()
    assert m.n_train == sum(r.train for r in sides) and m.n_test == len(sides) - m.n_train
    assert m.tp + m.fn == sum(r.label == 1.0 and not r.train for r in sides)
    assert m.fp + m.tn == sum(r.label == 0.0 and not r.train for r in sides)
