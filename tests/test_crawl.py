import datetime as dt

from topicflow.operators.html import page_links, topic_fields
from topicflow.plans import crawl
from tests.tables import write_tables

HOST = "http://forum.example.org"
# Invented listing page: relative, root-relative, ../ and off-site links, one with another class.
LISTING = """<html><body><table>
<a class="cCatTopic" href="t1.htm">one</a>
<a class="cCatTopic" href="/food/t1.htm#last">same page</a>
<a class="cCatTopic" href="../misc/t2.htm">two</a>
<a class="cCatTopic" href="http://notforum.example.org/t3.htm">other host</a>
<a class="cCatTopic hot" href="t4.htm">class differs</a>
<a class="cCatTopic" href="HTTP://FORUM.EXAMPLE.ORG/food/t5.htm">upper host</a>
</table></body></html>"""

# Invented topic page in the forum layout, with a reply that must be left out.
TOPIC = """<div id="topic">
  <table class="main"><tr><td><h3>Alimentation et sport</h3></td></tr></table>
  <table class="messagetable"><tr><td>
    <span class="topic_posted">Posté le 02/03/2016  </span>
    <div class="post_content">outer<div>Du "riz"<br/>et <b>bold</b>du pain &amp; sel</div></div>
  </td></tr></table>
  <table class="messagetable"><tr><td>
    <span class="topic_posted">Posté le 03/03/2016  </span>
    <div class="post_content"><div>a reply</div></div>
  </td></tr></table>
</div>"""
NO_DATE = TOPIC.replace('<span class="topic_posted">Posté le 02/03/2016  </span>', "")
NO_TITLE = TOPIC.replace("<h3>Alimentation et sport</h3>", "")
SCRIPTED = '<script>var t="</p>";</script>' + TOPIC


def test_links_follow_class_and_resolve():
    got = page_links(f"{HOST}/food/list-1.htm", LISTING)
    assert [u for _, _, u in got] == [
        f"{HOST}/food/t1.htm",
        f"{HOST}/food/t1.htm#last",
        f"{HOST}/misc/t2.htm",
        "http://notforum.example.org/t3.htm",
        "http://FORUM.EXAMPLE.ORG/food/t5.htm",
    ]


def test_topic_fields_opening_post_only():
    f = topic_fields(TOPIC)
    assert f["title"] == ["Alimentation et sport"]
    assert f["dates"][0] == "Posté le 02/03/2016  "
    assert f["message"] == ['Du "riz"', "et ", "du pain & sel"]
    assert topic_fields(NO_DATE)["dates"] == []
    assert topic_fields(NO_TITLE)["title"] == []
    assert topic_fields(SCRIPTED)["message"] == f["message"]


def test_truncated_page_is_read_as_far_as_it_goes():
    cut = TOPIC[: TOPIC.index("du pain") + 4] + "<b cla"
    f = topic_fields(cut)
    assert f["message"] == ['Du "riz"', "et ", "du p"]


def ts(day, hour=0):
    return dt.datetime(2016, 3, day, hour)


def test_crawl_end_to_end(spark, tmp_dir):
    seeds = [(1, "food", "food", f"{HOST}/food/liste_sujet-1.htm", "forum.example.org", 3)]
    listing = LISTING.replace("t1.htm", "sujet_1_1.htm").replace("t2.htm", "sujet_2_1.htm").replace("t5.htm", "sujet_5_1.htm")
    pages = [
        (1, f"{HOST}/food/liste_sujet-1.htm", ts(1), ts(1), 200, "text/html", 1, listing),
        (2, f"{HOST}/food/liste_sujet-2.htm", ts(1), ts(1), 200, "text/html", 1, listing.replace("sujet_2_1", "sujet_9_1")),
        (3, f"{HOST}/food/sujet_1_1.htm", ts(2), ts(2), 200, "text/html", 1, TOPIC),
        (4, f"{HOST}/food/sujet_1_1.htm#last", ts(3), ts(3), 200, "text/html", 2, NO_TITLE),
        (5, f"{HOST}/misc/sujet_2_1.htm", ts(2), ts(9), 200, "text/html", 1, NO_DATE),
        (6, f"{HOST}/food/sujet_1_1.htm", ts(4), ts(4), 500, None, 3, None),
        (7, f"{HOST}/food/sujet_7_1.htm", ts(4), ts(4), 200, "text/html", 3, TOPIC),
    ]
    d = write_tables(spark, tmp_dir, crawl_seeds=seeds, fetched_pages=pages)
    frontier = {r.url: (r.seed_id, r.first_page, r.n_refs) for r in crawl.build_crawl_frontier(spark, d).collect()}
    # Page 2 is skipped, so sujet_9 is never found; the upper-case host is its own row.
    assert frontier == {
        f"{HOST}/food/sujet_1_1.htm": (1, 1, 2),
        f"{HOST}/misc/sujet_2_1.htm": (1, 1, 1),
        "http://FORUM.EXAMPLE.ORG/food/sujet_5_1.htm": (1, 1, 1),
    }
    items = {r.link: r for r in crawl.crawl_forum_topics(spark, d).collect()}
    assert set(items) == {f"{HOST}/food/sujet_1_1.htm"}
    # The latest successful fetch (fetch 4, no title) is the stored page.
    assert items[f"{HOST}/food/sujet_1_1.htm"].title == []
    dangling = {r.url: r.last_status for r in crawl.dangling_topic_links(spark, d).collect()}
    assert dangling == {"http://FORUM.EXAMPLE.ORG/food/sujet_5_1.htm": None}
    orphans = {r.url: r.n_fetches for r in crawl.orphan_topic_pages(spark, d).collect()}
    assert orphans == {f"{HOST}/food/sujet_7_1.htm": 1}
    missing = [(r.fetch_id, r.has_topic_div) for r in crawl.pages_missing_date(spark, d).collect()]
    assert missing == [(5, True)]
    counts = {r.url: (r.page_no, r.anchors, r.in_domain, r.distinct_topics) for r in crawl.listing_link_counts(spark, d).collect()}
    assert counts == {f"{HOST}/food/liste_sujet-1.htm": (1, 5, 4, 3)}
    offsite = [(r.host, r.n_links, r.n_pages) for r in crawl.offsite_link_report(spark, d).collect()]
    assert sorted(offsite) == [("notforum.example.org", 2, 2)]
    latest = {r.url: (r.fetch_id, r.n_fetches) for r in crawl.latest_fetch_per_url(spark, d).collect()}
    assert latest[f"{HOST}/food/sujet_1_1.htm"] == (4, 3)
    top = crawl.top_fetched_urls(spark, d, n=1).first()
    assert (top.rank, top.url, top.fetches) == (1, f"{HOST}/food/sujet_1_1.htm", 3)


def test_parser_recovers_common_breakage():
    # Invented broken markup: unclosed inner divs, upper-case tags, single quotes, repeated attributes.
    page = (
        "<DIV ID='topic'><TABLE CLASS='main'><TR><TD><H3>Titre &amp; co</H3></TD></TR></TABLE>"
        "<table class='messagetable' class='other'><tr><td><span class=topic_posted>Posté le 01/02/2016  </span>"
        "<div class='post_content'><div>un<div>deux</div>trois<p>quatre</td></tr></table>"
        "<table class='messagetable'><tr><td><div class='post_content'><div>reply</div></div></td></tr></table>"
    )
    f = topic_fields(page)
    assert f["title"] == ["Titre & co"]
    assert f["dates"] == ["Posté le 01/02/2016  "]
    # "quatre" sits in a paragraph, not directly in a div; the reply table is not the first one.
    assert f["message"] == ["un", "deux", "trois"]
    links = page_links("http://h.example/a/b.htm", "<a class='cCatTopic' href='x.htm?a=1&amp;b=2#top'>x</a><a href='y'>y</a>")
    assert links == [(1, "x.htm?a=1&b=2#top", "http://h.example/a/x.htm?a=1&b=2#top")]


def test_references_without_semicolon_stay_text():
    cut = TOPIC[: TOPIC.index("du pain")] + "du pain &lt;b&gt"
    assert topic_fields(cut)["message"][-1] == "du pain <b&gt"
    links = page_links("http://h.example/a/b.htm", "<a class='cCatTopic' href='x?a=1&copy=2&amp;c=3'>x</a>")
    assert links[0][1] == "x?a=1&copy=2&c=3"


def test_other_site_layout_and_pagination(spark):
    from topicflow.operators.crawl import expand_pagination
    from topicflow.operators.html import Layout

    # Invented markup of another forum with its own ids and classes.
    layout = Layout(link_class="t", topic_id="thread", main_class="head", message_table_class="msg", date_class="when", post_class="body")
    page = (
        '<div id="thread"><table class="head"><tr><td><h3>Titre</h3></td></tr></table>'
        '<table class="msg"><tr><td><span class="when">le 01/02/2016</span><div class="body"><div>texte</div></div></td></tr></table></div>'
    )
    assert topic_fields(page, layout) == {"has_topic_div": True, "title": ["Titre"], "dates": ["le 01/02/2016"], "message": ["texte"]}
    assert topic_fields(page)["dates"] == []
    assert [u for _, _, u in page_links("http://h.example/f/", '<a class="t" href="p1.html">x</a>', layout)] == ["http://h.example/f/p1.html"]
    seeds = spark.createDataFrame([(1, "c", "s", "http://h.example/f/page1.html", "h.example", 4)], "seed_id long, category string, section string, seed_url string, allowed_domain string, last_page int")
    urls = sorted(r.url for r in expand_pagination(seeds, first=2, pattern="page[0-9]+\\.html$", prefix="page", suffix=".html", include_seed=False).collect())
    assert urls == [f"http://h.example/f/page{n}.html" for n in (2, 3, 4)]


def test_frontier_changes_between_runs(spark, tmp_dir):
    seeds = [(1, "food", "food", f"{HOST}/food/liste_sujet-1.htm", "forum.example.org", 1)]
    page = lambda *ids: "".join(f'<a class="cCatTopic" href="sujet_{i}_1.htm#last">t</a>' for i in ids)
    pages = [
        (1, f"{HOST}/food/liste_sujet-1.htm", ts(1), ts(1), 200, "text/html", 1, page(1, 2)),
        (2, f"{HOST}/food/liste_sujet-1.htm", ts(2), ts(2), 200, "text/html", 2, page(2, 3)),
        (3, f"{HOST}/food/liste_sujet-1.htm", ts(3), ts(3), 500, None, 2, None),
        (4, f"{HOST}/food/sujet_2_1.htm", ts(4), ts(4), 200, "text/html", 3, TOPIC),
    ]
    d = write_tables(spark, tmp_dir, crawl_seeds=seeds, fetched_pages=pages)
    got = sorted((r.url.rsplit("/", 1)[1], r.crawl_run, r.change) for r in crawl.frontier_changes_by_run(spark, d).collect())
    assert got == [
        ("sujet_1_1.htm", 2, "left"),
        ("sujet_2_1.htm", 3, "left"),
        ("sujet_3_1.htm", 2, "entered"),
        ("sujet_3_1.htm", 3, "left"),
    ]
