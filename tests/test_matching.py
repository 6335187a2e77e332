"""Matches of new messages with topics against a comparison of all pairs in plain Python."""

import collections
import itertools
import math
import os

import pytest

from tests.tables import write_tables
from topicflow.functions.text import word_tokens
from topicflow.operators import similarity
from topicflow.operators.posts import prepare_posts
from topicflow.plans.matching import match_messages_to_topics
from topicflow.plans.topic_files import labelled_posts
from topicflow.plans.training import new_messages


def texts(rows, *key):
    cleaned = prepare_posts(rows).selectExpr(*key, "concat(title, ' ', message) as text").withColumn("words", word_tokens("text"))
    return {tuple(r[c] for c in key): collections.Counter(r.words) for r in cleaned.collect()}


def all_pairs(messages, topics):
    df = collections.Counter(term for words in topics.values() for term in words)
    weigh = lambda words: {t: n * math.log((len(topics) + 1) / (df[t] + 1)) for t, n in words.items() if t in df}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    known = {key: weigh(words) for key, words in topics.items()}
    for (msg_id,), words in messages.items():
        v = weigh(words)
        dot = lambda other: sum(x * other.get(t, 0) for t, x in v.items())
        found = {key: dot(other) / length(v) / length(other) for key, other in known.items() if dot(other) > 0}
        yield msg_id, found


@pytest.mark.parametrize("common", [0.1, 0.4])
def test_matches_equal_a_comparison_of_all_pairs(spark, data_root, monkeypatch, common):
    monkeypatch.setattr(similarity, "COMMON", common)
    folder = os.path.join(data_root, "sf0.01")
    rows = collections.defaultdict(list)
    for r in match_messages_to_topics(spark, folder, k=4).orderBy("msg_id", "rank").collect():
        rows[r.msg_id].append(r)
    topics = texts(labelled_posts(spark, folder).drop("text"), "file_name", "line_no")
    compared = 0
    for msg_id, found in all_pairs(texts(new_messages(spark, folder), "msg_id"), topics):
        best = sorted(found.items(), key=lambda item: (-round(item[1], 12), item[0]))[:4]
        assert [(r["rank"], (r.file_name, r.line_no)) for r in rows[msg_id]] == [(n, key) for n, (key, _) in enumerate(best, 1)]
        assert [r.similarity for r in rows[msg_id]] == pytest.approx([s for _, s in best], abs=1e-9)
        compared += len(best)
    assert compared > 50


def test_messages_without_a_telling_term_and_repeated_ones(spark, tmp_dir):
    # Made-up topics; "riz" is in all of them, so it tells nothing.
    topic = lambda n, title, message: ("f.xml", n, f'<topic id="{n}" date="d" title="{title}" message="{message}" link="l{n}"/>')
    lines = [topic(2, "riz", "pain complet"), topic(3, "riz", "pain complet"), topic(4, "riz", "soupe"), topic(5, "", "riz")]
    message = lambda n, title, text: (n, None, None, title, text, "d")
    messages = [message(1, "Pain", None), message(1, "Pain", None), message(2, "riz", "inconnu"), message(3, None, None), message(4, "pain", "")]
    d = write_tables(spark, tmp_dir + "/d", topic_lines=lines, incoming_messages=messages)
    found = match_messages_to_topics(spark, d).orderBy("msg_id", "rank").collect()
    assert [(r.msg_id, r["rank"], r.link) for r in found] == [(1, 1, "l2"), (1, 2, "l3"), (4, 1, "l2"), (4, 2, "l3")]
    assert match_messages_to_topics(spark, write_tables(spark, tmp_dir + "/e", topic_lines=[], incoming_messages=messages)).count() == 0


def test_pairs_beyond_the_most_similar_are_not_kept(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 100)
    numbered = lambda n, name: spark.range(n).selectExpr(f"id as {name}", "array('pain', concat('riz', id % 40), concat('thé', id % 7)) as words")
    known = numbered(400, "topic").union(spark.sql("select 400L, array('soupe')"))
    paths = (f"{tmp_dir}/{n}" for n in itertools.count())
    found = similarity.similar_texts(numbered(150, "query"), known, 5, lambda: next(paths)).collect()
    tasks = min(5, spark.sparkContext.defaultParallelism)
    assert len(found) <= 150 * 5 * tasks  # all pairs share a term
    best = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query, -round(r.similarity, 12), r.topic)):
        best[r.query].append(r.topic)
    same = lambda q: [t for t in range(400) if t % 40 == q % 40 and t % 7 == q % 7]
    assert all(topics[: len(same(q))][:5] == same(q)[:5] for q, topics in best.items()) and len(best) == 150
