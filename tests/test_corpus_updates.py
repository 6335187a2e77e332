"""The corpus kept current from run to run, whole threads, and the crawl to any depth, against plain Python."""

import datetime as dt
import os
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pytest

from tests.tables import write_tables
from tests.test_bruteforce import frag, host, stored_pages
from topicflow.operators.html import thread_posts, topic_fields
from topicflow.plans import corpus, crawl
from topicflow.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def flat(nodes):
    text = "".join(n for n in nodes if n is not None).replace('"', "")
    return text.replace("\r\n", "\n").replace("\t", " ").replace("\r", " ").replace("\n", " ")


def brute_corpus(pages):
    """{link: (id, title, message, first_run, deleted)} after all runs."""
    topics = {}
    for _, run in pages.sort_values(["crawl_run", "fetched_at", "fetch_id"]).groupby("crawl_run"):
        items, status = {}, {}
        for p in run.itertuples():
            status[frag(p.url)] = p.http_status
            fields = topic_fields(p.html) if p.http_status == 200 and "/sujet_" in frag(p.url) and isinstance(p.html, str) else {"dates": []}
            if fields["dates"]:
                items[frag(p.url)] = (flat(fields["title"]), flat(fields["message"]))
        for link in sorted(set(items) - set(topics), key=str.encode):
            topics[link] = [len(topics) + 1, None, None, p.crawl_run, False]
        for link, item in items.items():
            topics[link][1:3] = item
        for link in set(status) & set(topics):
            topics[link][4] = status[link] == 404
    return {link: tuple(v) for link, v in topics.items()}


def corpus_of(df):
    rows = df.collect()
    assert len({r.link for r in rows}) == len(rows)
    return {r.link: (r.id, r.title, r.message, r.first_run, r.deleted) for r in rows}


def test_corpus_equals_plain_python(spark, folder):
    expected = brute_corpus(pd.read_parquet(f"{folder}/fetched_pages.parquet"))
    assert corpus_of(corpus.update_corpus_by_run(spark, folder)) == expected


def data_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder + "/data") for f in names if f.startswith("part-")}


def test_runs_add_up_and_rewrite_only_what_they_touch(spark, data_root, tmp_dir):
    pages = read_table(spark, os.path.join(data_root, "sf0.01"), "fetched_pages")
    table = tmp_dir + "/corpus"
    for last in (1, 2, 2, 3):
        before = data_files(table)
        pages.where(f"crawl_run <= {last}").coalesce(1).write.mode("overwrite").parquet(f"{tmp_dir}/{last}/fetched_pages.parquet")
        found = corpus_of(corpus.update_corpus_by_run(spark, f"{tmp_dir}/{last}", table_dir=table))
        assert found == brute_corpus(pages.where(f"crawl_run <= {last}").toPandas())
    # Run 4 fetches one topic, which is gone.
    link = next(iter(found))
    gone = [(10**9, link + "#last", pages.first().fetched_at, pages.first().fetched_at, 404, None, 4, None)]
    write_tables(spark, tmp_dir + "/4", fetched_pages=gone)
    before = data_files(table)
    after = corpus_of(corpus.update_corpus_by_run(spark, tmp_dir + "/4", table_dir=table))
    assert after == found | {link: (*found[link][:4], True)}
    assert len(data_files(table) - before) == 1 and before <= data_files(table)


def test_a_stop_before_the_commit_loses_nothing(spark, data_root, tmp_dir, monkeypatch):
    folder, table = os.path.join(data_root, "sf0.01"), tmp_dir + "/corpus"
    step = corpus.corpus_step

    def stops(state, rows, run, top):
        if run == 2:
            raise KeyboardInterrupt
        return step(state, rows, run, top)

    monkeypatch.setattr(corpus, "corpus_step", stops)
    with pytest.raises(KeyboardInterrupt):
        corpus.update_corpus_by_run(spark, folder, table_dir=table)
    monkeypatch.undo()
    assert corpus_of(corpus.update_corpus_by_run(spark, folder, table_dir=table)) == brute_corpus(pd.read_parquet(f"{folder}/fetched_pages.parquet"))


def test_thread_posts_equal_plain_python_and_open_with_the_item(spark, folder):
    pages = stored_pages(pd.read_parquet(f"{folder}/fetched_pages.parquet"))
    expected = {(u, k): (p["date"], p["message"]) for u, html in pages.items() if "/sujet_" in u for k, p in enumerate(thread_posts(html), 1)}
    rows = crawl.extract_thread_posts(spark, folder).collect()
    assert {(r.link, r.position): (r.date, r.message) for r in rows} == expected and len(rows) == len(expected)
    assert all((r.posted is None) == (r.date is None or not r.date.startswith("Posté le ")) for r in rows)
    for item in crawl.crawl_forum_topics(spark, folder).collect():
        assert expected[item.link, 1] == (item.date, item.message)


# Invented thread: each message table in a box of its own, one without date, one with a quoted table inside.
THREAD = """<div id="topic"><div><table class="messagetable"><tr><td><span class="topic_posted">Posté le 31/02/2016  </span>
<div class="post_content"><div>a<br>b</div></div></td></tr></table></div>
<div><table class="messagetable"><tr><td><div class="post_content"><div>c<table class="messagetable"><tr><td>
<div class="post_content"><div>d</div></div></td></tr></table></div></div></td></tr></table></div></div>
<table class="messagetable"><tr><td><div class="post_content"><div>outside</div></div></td></tr></table>"""


def test_posts_in_boxes_and_quotes():
    assert thread_posts(THREAD) == [
        {"date": "Posté le 31/02/2016  ", "message": ["a", "b"]}, {"date": None, "message": ["c", "d"]}, {"date": None, "message": ["d"]},
    ]
    assert topic_fields(THREAD)["message"] == ["a", "b"]
    assert thread_posts(None) == thread_posts("") == []


def hrefs(html):
    found = []
    parser = HTMLParser()
    parser.handle_starttag = lambda tag, attrs: found.extend(v or "" for k, v in attrs[::-1] if tag == "a" and k == "href")
    parser.feed(html)
    return found


def brute_reach(seeds, pages, links_of):
    found = {}
    for s in sorted(seeds, key=lambda s: s[1]):
        found.setdefault(frag(s[0]), (0, s[1]))
    last = list(found)
    while last:
        new = {}
        for url in last:
            for link in links_of(url, pages[url]) if url in pages else []:
                if link not in found:
                    depth, seed = found[url]
                    new[link] = min(new.get(link, (depth + 1, seed)), (depth + 1, seed))
        found |= new
        last = list(new)
    return found


def test_crawl_to_any_depth_equals_breadth_first_search(spark, folder, tmp_dir):
    seeds = pd.read_parquet(f"{folder}/crawl_seeds.parquet")
    domains = [d.lower() for d in seeds.allowed_domain]

    def links_of(url, html):
        links = {frag(urljoin(url, href)) for href in hrefs(html)}
        return [u for u in links if u.lower().startswith(("http:", "https:")) and any(f".{host(u).lower()}".endswith("." + d) for d in domains)]

    pages = stored_pages(pd.read_parquet(f"{folder}/fetched_pages.parquet"))
    expected = brute_reach(list(zip(seeds.seed_url, seeds.seed_id)), pages, links_of)
    rows = crawl.crawl_to_any_depth(spark, folder, items_dir=tmp_dir + "/items").collect()
    assert {r.url: (r.depth, r.seed_id) for r in rows} == expected and len(rows) == len(expected)
    assert {r.url for r in rows if r.stored} == set(expected) & set(pages)
    items = {r.link for r in spark.read.parquet(tmp_dir + "/items").collect()}
    assert items == {u for u in expected if u in pages and topic_fields(pages[u])["dates"]}


def test_cycles_and_dead_ends(spark, tmp_dir):
    now = dt.datetime(2016, 5, 1)
    at = "http://f.example/"
    graph = {"a": ["b", "b#x", "c"], "b": ["a", "d"], "d": ["e", "mailto:x@y.example", "http://other.example/"], "e": ["a", "gone"], "z": ["a"], "lone": ["d"]}
    pages = [(k, at + u, now, now, 200, None, 1, "".join(f'<a href="{v}">x</a>' for v in links)) for k, (u, links) in enumerate(graph.items())]
    seeds = [(2, "x", "x", at + "a", "f.example", 1), (1, "x", "x", at + "z", "F.example", 1)]
    rows = crawl.crawl_to_any_depth(spark, write_tables(spark, tmp_dir + "/d", fetched_pages=pages, crawl_seeds=seeds)).collect()
    assert {r.url.removeprefix(at): (r.depth, r.seed_id, r.stored) for r in rows} == {
        "a": (0, 2, True), "z": (0, 1, True), "b": (1, 2, True), "c": (1, 2, False), "d": (2, 2, True), "e": (3, 2, True), "gone": (4, 2, False),
    }
