import os
from collections import Counter

from pyspark.sql import functions as F

from topicflow.functions.text import word_tokens
from topicflow.operators.crawl import stored_pages_for
from topicflow.plans import items, topic_files, training


def test_no_topic_on_both_sides(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = items.sample_training_topics(spark, data, fractions=((0.0, 0.5), (1.0, 0.8))).collect()
    labelled = {r.item_seq: (r.link.split("#")[0], r.label) for r in items.label_scraped_items(spark, data).collect()}
    train = {r.topic for r in rows if r.is_train}
    held_out = {r.topic for r in rows if not r.is_train}
    assert train and held_out and not train & held_out
    assert train | held_out == {topic for topic, _ in labelled.values()}
    assert all(labelled[r.item_seq] == (r.topic, r.label) for r in rows)
    # Every item of a held-out topic is there, once.
    assert sorted(r.item_seq for r in rows if not r.is_train) == sorted(k for k, (t, _) in labelled.items() if t in held_out)
    for label, share in ((0.0, 0.5), (1.0, 0.8)):
        n = sum(value == label for _, value in labelled.values())
        drawn = sum(r.is_train and r.label == label for r in rows)
        assert abs(drawn / n - share) <= 4 * (share * (1 - share) / n) ** 0.5 + 1 / n


def test_token_and_tag_counts(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    posts = topic_files.labelled_posts(spark, data).select("label", "tags", word_tokens(F.col("message")).alias("t")).collect()
    tf, df, pos = Counter(), Counter(), Counter()
    for post in posts:
        tf.update(post.t)
        df.update(set(post.t))
        pos.update(set(post.t) if post.label == 1.0 else ())
    got = {r.token: (r.df, r.tf, r.pos_df) for r in topic_files.term_document_frequency(spark, data).collect()}
    assert got == {t: (df[t], tf[t], pos[t]) for t in tf}
    n = sum(tf.values())
    top = {r.token: r.est for r in topic_files.approx_top_terms(spark, data).collect()}
    assert len(top) <= 50 and all(abs(est - tf[t]) <= n / 1000 and tf[t] >= n / 1000 for t, est in top.items())
    assert {t for t, c in tf.items() if c > n / 50} <= top.keys()


def test_bodies_are_not_shuffled_by_url(spark):
    names = ["fetch_id", "url", "fetched_at", "http_status", "html"]
    fetches = spark.sql("select 1L, 'http://a.example/x', timestamp'2016-01-01', 200, 'old' union all "
                        "select 2L, 'http://a.example/x#p', timestamp'2016-01-02', 200, 'new' union all "
                        "select 3L, 'http://a.example/x', timestamp'2016-01-03', 500, 'failed'").toDF(*names)
    frontier = spark.createDataFrame([("http://a.example/x",), ("http://a.example/none",)], "url string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = stored_pages_for(frontier, fetches)
        assert [tuple(r) for r in pages.select("url", "fetch_id", "html").collect()] == [("http://a.example/x", 2, "new")]
        plan = pages._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("html" in line for line in aggregates)
    assert [line for line in plan.splitlines() if "Join" in line][0].count("fetch_id") == 2  # the last join, which brings the body


def test_train_for_another_keyword(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    other = training.train_holdout_classifier(spark, data, target="alimentation", num_features=2000, max_iter=5).first()
    labels = topic_files.labelled_posts(spark, data, "alimentation").groupBy("label").count().collect()
    assert other.n_train + other.n_test == sum(r["count"] for r in labels)
    assert other.auc_score > 0.5
