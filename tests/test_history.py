"""Versions of topics against plain Python, and the probe of listing pages."""

import datetime as dt
import itertools
import os
import random
from urllib.parse import urldefrag, urlparse

from tests.tables import write_tables
from tests.test_crawl import HOST, LISTING, NO_DATE, TOPIC
from topicflow.plans.crawl import extract_topic_items, probe_listing_pages
from topicflow.plans.history import build_topic_history, topics_at, versions
from topicflow.sources.tables import read_table

START = dt.datetime(2016, 1, 1)


def runs(rows):
    """(link, version, from, to, fetches, fetch_id) of (link, fetched_at, fetch_id, shown) rows."""
    out = []
    for link, own in itertools.groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[0]):
        found = [list(run) for _, run in itertools.groupby(own, key=lambda r: r[3])]
        for n, run in enumerate(found):
            end = found[n + 1][0][1] if n + 1 < len(found) else None
            out.append((link, n + 1, run[0][1], end, len(run), run[0][2]))
    return out


def test_versions_of_a_pinned_topic_and_others(spark):
    rng = random.Random(5)
    at = lambda: START + dt.timedelta(hours=rng.randrange(400))  # with ties
    rows = [(rng.choice(["pinned"] * 5 + ["b", "c", "d"]), at(), k, rng.choice(["x", "x", "y", None])) for k in range(900)]
    found = versions(spark.createDataFrame(rows, "link string, fetched_at timestamp_ntz, fetch_id long, shown string")).collect()
    assert sorted(tuple(r)[:2] for r in found) == [r[:2] for r in runs(rows)]
    assert {tuple(r) for r in found} == set(runs(rows))


def test_history_of_stored_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    live = {r.fetch_id: (tuple(r.title), r.date, tuple(r.message)) for r in extract_topic_items(spark, folder).collect()}
    rows = []
    for r in read_table(spark, folder, "fetched_pages").drop("html").collect():
        if "/sujet_" in urlparse(r.url).path and (r.fetch_id in live or r.http_status == 404):
            rows.append((urldefrag(r.url)[0], r.fetched_at, r.fetch_id, live.get(r.fetch_id)))
    shown = {r[2]: r[3] for r in rows}
    expected = {(*r[:5], shown[r[5]]) for r in runs(rows)}
    history = build_topic_history(spark, folder).collect()
    content = lambda r: None if r.deleted else (tuple(r.title), r.date, tuple(r.message))
    assert {(r.link, r.version, r.valid_from, r.valid_to, r.fetches, content(r)) for r in history} == expected
    assert len(history) == len(expected) > 100


def test_topics_at_a_past_moment(spark, tmp_dir):
    # Made-up fetches of one topic: live, an error, edited, gone, back as it was at first.
    edited = TOPIC.replace("du pain", "du riz")
    shown = [(200, TOPIC), (500, None), (200, edited), (200, NO_DATE), (404, "gone"), (200, TOPIC)]
    day = lambda n: START + dt.timedelta(days=n)
    pages = [(k, f"{HOST}/food/sujet_1.htm#p{k}", day(k), day(k), status, "text/html", 1, html) for k, (status, html) in enumerate(shown)]
    d = write_tables(spark, tmp_dir + "/d", fetched_pages=pages)
    history = build_topic_history(spark, d)
    assert [(r.version, r.valid_from, r.deleted, r.fetches) for r in history.orderBy("version").collect()] == [
        (1, day(0), False, 1), (2, day(2), False, 1), (3, day(4), True, 1), (4, day(5), False, 1)
    ]
    at = lambda n: [r.version for r in topics_at(history, day(n)).collect()]
    assert [at(n) for n in (-1, 0, 1, 2, 4, 9)] == [[], [1], [1], [2], [], [4]]


def test_probe_of_listing_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {(r.seed_id, r.page_no): r for r in probe_listing_pages(spark, folder, 1, 30).collect()}
    seeds = read_table(spark, folder, "crawl_seeds").collect()
    fetches = read_table(spark, folder, "fetched_pages").collect()
    assert len(found) == 30 * len(seeds)
    for seed in seeds:
        for n in range(1, 31):
            url = seed.seed_url[: seed.seed_url.rindex("liste_sujet-")] + f"liste_sujet-{n}.htm"
            own = sorted((f for f in fetches if urldefrag(f.url)[0] == url), key=lambda f: (f.fetched_at, f.fetch_id))
            stored = [f.html for f in own if f.http_status == 200 and f.html is not None]
            r = found[seed.seed_id, n]
            assert (r.url, r.fetches, r.last_status) == (url, len(own), own[-1].http_status if own else None)
            assert r.anchors == (stored[-1].count('class="cCatTopic"') if stored else None)
    assert probe_listing_pages(spark, folder, 5, 4).count() == 0
