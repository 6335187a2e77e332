"""The Spark jobs against plain-Python versions of the same rules, on the given tables."""

import os
import re

import pandas as pd
import pytest

from topicflow.operators.html import page_links, topic_fields
from topicflow.plans import crawl, items, topic_files
from topicflow.sources.xml_element import parse_element

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def frag(u):
    return u.split("#", 1)[0]


def host(u):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)", u or "")
    return m.group(1) if m else ""


def stored_pages(pages):
    ok = pages[(pages.http_status == 200) & pages.html.notna()].copy()
    ok["page_url"] = ok.url.map(frag)
    ok = ok.sort_values(["fetched_at", "fetch_id"]).groupby("page_url").tail(1)
    return dict(zip(ok.page_url, ok.html))


def brute_crawl(folder):
    seeds = pd.read_parquet(f"{folder}/crawl_seeds.parquet")
    pages = pd.read_parquet(f"{folder}/fetched_pages.parquet")
    stored = stored_pages(pages)
    listing = {}
    for s in seeds.sort_values("seed_id").itertuples():
        urls = [s.seed_url] + [
            re.sub(r"liste_sujet-[0-9]+\.htm$", f"liste_sujet-{n}.htm", s.seed_url) for n in range(3, s.last_page + 1)
        ]
        for u in urls:
            listing.setdefault(u, s)
    frontier = {}
    for u, s in listing.items():
        if u not in stored:
            continue
        m = re.search(r"liste_sujet-([0-9]+)\.htm$", u)
        page_no = int(m.group(1)) if m else None
        for _, _, resolved in page_links(u, stored[u]):
            h = host(resolved).lower()
            d = s.allowed_domain.lower()
            if h == d or h.endswith("." + d):
                key = frag(resolved)
                seed_id, first_page, n = frontier.get(key, (s.seed_id, page_no, 0))
                frontier[key] = (min(seed_id, s.seed_id), min(first_page, page_no), n + 1)
    items_ = {}
    for u in frontier:
        if u in stored:
            f = topic_fields(stored[u])
            if f["dates"]:
                items_[u] = (f["title"], f["dates"][0], f["message"])
    return frontier, items_


def test_crawl_matches_brute_force(spark, folder):
    frontier, expected_items = brute_crawl(folder)
    got = {r.url: (r.seed_id, r.first_page, r.n_refs) for r in crawl.build_crawl_frontier(spark, folder).collect()}
    assert got == frontier
    got_items = {r.link: (r.title, r.date, r.message) for r in crawl.crawl_forum_topics(spark, folder).collect()}
    assert got_items == expected_items


def brute_load(folder):
    lines = pd.read_parquet(f"{folder}/topic_lines.parquet")
    lines = lines.groupby(["file_name", "line_no"], as_index=False)["value"].min()
    trim = lambda v: re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", v)
    lines["trimmed"] = lines.value.map(trim)
    cats = {}
    for r in lines.sort_values(["file_name", "line_no"]).itertuples():
        if r.trimmed.startswith("<forum") and r.file_name not in cats:
            m = re.search(r'\scategory\s*=\s*"([^"]*)"', r.trimmed)
            cats[r.file_name] = m.group(1) if m else None
    out = {}
    for r in lines.itertuples():
        t = r.trimmed
        if t.startswith("<?xml version=") or t.startswith("<forum") or t == "</forum>":
            continue
        a = parse_element(t)
        if a is not None:
            out[(r.file_name, r.line_no)] = tuple(a.get(k, "") for k in ("id", "title", "message", "date", "link")) + (
                cats.get(r.file_name),
            )
    return out


def test_topic_load_matches_brute_force(spark, folder):
    expected = brute_load(folder)
    got = {
        (r.file_name, r.line_no): (r.id, r.title, r.message, r.date, r.link, r.category)
        for r in topic_files.load_topic_file(spark, folder).collect()
    }
    assert got == expected


def test_incremental_ids_match_brute_force(spark, folder):
    its = pd.read_parquet(f"{folder}/scraped_items.parquet")
    its["key"] = its.link.map(frag)
    ids, top = {}, 0
    for run in sorted(its.crawl_run.unique()):
        firsts = its[its.crawl_run == run].groupby("key").item_seq.min().sort_values()
        for key in firsts.index:
            if key not in ids:
                top += 1
                ids[key] = (top, int(run))
    got = {r.link: (r.id, r.first_run) for r in items.number_new_topics_incremental(spark, folder).collect()}
    assert got == ids


def test_corpus_reports_match_brute_force(spark, folder):
    import datetime
    import math
    from collections import Counter

    posts = topic_files.labelled_posts(spark, folder).collect()
    tag_lists = {(p.file_name, p.line_no): re.findall(r"<([^>]*)>", p.tags) for p in posts}
    occ = Counter(t for tags in tag_lists.values() for t in tags)
    holders = Counter(t for tags in tag_lists.values() for t in set(tags))
    got = {r.tag: (r.occurrences, r.posts) for r in topic_files.tag_frequencies(spark, folder).collect()}
    assert got == {t: (occ[t], holders[t]) for t in occ}

    per_cat = {}
    for p in posts:
        for t in tag_lists[(p.file_name, p.line_no)]:
            per_cat.setdefault(p.category, Counter())[t] += 1
    expected_top = {
        (c, i + 1, t, n)
        for c, cnt in per_cat.items()
        for i, (t, n) in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10])
    }
    got_top = {(r.category, r.rank, r.tag, r.occurrences) for r in topic_files.top_tags_per_category(spark, folder).collect()}
    assert got_top == expected_top

    toks = {(p.file_name, p.line_no): (p.label, [t for t in re.split("[ \t\n\x0b\x0c\r]+", p.message.lower()) if t]) for p in posts}
    tf, df_, pos = Counter(), Counter(), Counter()
    for label, ts in toks.values():
        tf.update(ts)
        df_.update(set(ts))
        if label == 1.0:
            pos.update(set(ts))
    got_terms = {r.token: (r.df, r.tf, r.pos_df) for r in topic_files.term_document_frequency(spark, folder).collect()}
    assert got_terms == {t: (df_[t], tf[t], pos[t]) for t in tf}

    for r in topic_files.message_length_by_label(spark, folder).collect():
        lengths = sorted(len(ts) for label, ts in toks.values() if label == r.label)
        assert (r.posts, r.total_tokens, r.min_tokens, r.max_tokens) == (len(lengths), sum(lengths), lengths[0], lengths[-1])
        assert r.median_tokens == lengths[math.ceil(len(lengths) / 2) - 1]
        assert abs(r.mean_tokens - sum(lengths) / len(lengths)) < 1e-9

    def month(date):
        m = re.match(r"^Posté le ([0-9]{2})/([0-9]{2})/([0-9]{4})", date)
        if not m:
            return None
        try:
            return datetime.date(int(m.group(3)), int(m.group(2)), int(m.group(1))).strftime("%Y-%m")
        except ValueError:
            return None

    months = Counter(month(p.date) for p in posts)
    positives = Counter(month(p.date) for p in posts if p.label == 1.0)
    got_months = {r.month: (r.posts, r.positives) for r in topic_files.posts_per_month(spark, folder).collect()}
    assert got_months == {m: (n, positives[m]) for m, n in months.items()}

    sweep = {r.target: r.positives for r in topic_files.keyword_label_sweep(spark, folder).collect()}
    assert sweep == {t: sum(t in p.tags for p in posts) for t in ("Alimentation", "alimentation", "alimentaire")}


def test_id_anomalies_match_brute_force(spark, folder):
    from collections import Counter

    recs = topic_files.topic_records(spark, folder).collect()
    digits = lambda s: re.fullmatch(r"0|[1-9][0-9]*", s) is not None
    held = Counter((r.file_name, r.id) for r in recs if r.has_id and digits(r.id))
    expected = {}
    for r in recs:
        if not r.has_id:
            kind = "missing"
        elif r.id == "":
            kind = "empty"
        elif not digits(r.id):
            kind = "not_numeric"
        elif held[(r.file_name, r.id)] > 1:
            kind = "repeated"
        else:
            continue
        expected[(r.file_name, r.line_no)] = (r.id if r.has_id else "", kind)
    got = {(r.file_name, r.line_no): (r.id, r.problem) for r in topic_files.topic_id_anomalies(spark, folder).collect()}
    assert got == expected
