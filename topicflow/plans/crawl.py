"""Crawl jobs over stored fetches: frontier, topic items, and the crawl's health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.dates import posted_date
from topicflow.functions.urls import in_domain, page_kind, strip_fragment, url_host
from topicflow.operators import crawl as ops
from topicflow.operators.html import DEFAULT_LAYOUT, Layout
from topicflow.plans.items import with_allowed_domain
from topicflow.session import fresh_path, write_output, write_table
from topicflow.sources.tables import read_table


def _listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = read_table(spark, data_dir, "crawl_seeds")
    listing = ops.expand_pagination(seeds)
    return ops.stored_pages_for(listing, read_table(spark, data_dir, "fetched_pages"))


def _anchors(spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return ops.listing_anchors(_listing_pages(spark, data_dir), layout)


def build_crawl_frontier(spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Topic URLs to visit, found on the seed-derived listing pages."""
    return ops.frontier_from_anchors(_anchors(spark, data_dir, layout))


def crawl_items(spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One item per reachable topic page with an opening-post date: (link, title, date, message)."""
    frontier = build_crawl_frontier(spark, data_dir, layout).select("url")
    pages = ops.stored_pages_for(frontier, read_table(spark, data_dir, "fetched_pages"))
    items = ops.extract_items(pages.select("url", "html"), layout).filter(F.col("has_date"))
    return items.select(F.col("url").alias("link"), "title", "date", "message")


def crawl_forum_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Whole crawl: seeds -> listing pages -> topic links -> topic pages -> items, written as a table."""
    return write_output(crawl_items(spark, data_dir, layout), spark, "crawl_items", out_dir)


def extract_topic_items(spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One item per successful topic fetch (every fetch) that has the opening post's date."""
    fetches = ops.successful_fetches(read_table(spark, data_dir, "fetched_pages")).filter(ops.is_topic_url(F.col("url")))
    items = ops.extract_items(fetches.select("fetch_id", F.col("page_url").alias("link"), "fetched_at", "html"), layout)
    return items.filter(F.col("has_date")).select("fetch_id", "link", "fetched_at", "title", "date", "message")


def extract_thread_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Every post of every stored thread, replies included, with its calendar date; written as a table.

    position numbers a page's posts from 1, the opening post. A post without date stays, with null.
    """
    topics = read_table(spark, data_dir, "fetched_pages").filter(ops.is_topic_url(F.col("url")))
    posts = ops.extract_posts(ops.stored_pages(topics), layout)
    posts = posts.select(F.col("url").alias("link"), "position", "date", posted_date(F.col("date")).alias("posted"), "message")
    return write_output(posts, spark, "thread_posts", out_dir)


def crawl_to_any_depth(
    spark: SparkSession, data_dir: str, items_dir: str | None = None, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Crawl the stored pages from the seeds link by link until nothing new appears: (url, depth, seed_id, stored).

    All anchors with an http(s) address in a seed's domain count, whatever their class. The items of the
    reached topic pages are written as a table. Each stored page is parsed once, before the first round.
    """
    parsed = ops.extract_links_and_items(ops.stored_pages(read_table(spark, data_dir, "fetched_pages")), layout)
    parsed = write_table(parsed, fresh_path(spark, "parsed_pages"))
    links = parsed.select(F.col("url").alias("src"), F.explode("links").alias("dst")).filter(F.lower("dst").rlike("^https?://"))
    links = links.withColumn("dst", strip_fragment(F.col("dst"))).distinct()
    links = with_allowed_domain(spark, data_dir, links, url_host(F.col("dst"))).filter(F.col("allowed_domain").isNotNull())
    links = write_table(links.select("src", "dst"), fresh_path(spark, "page_links"))
    seeds = read_table(spark, data_dir, "crawl_seeds").select(strip_fragment(F.col("seed_url")).alias("url"), "seed_id")
    reached = ops.reach(seeds, links, lambda: fresh_path(spark, "crawl_round"))
    items = parsed.filter("has_date").join(reached.select("url"), "url", "left_semi")
    write_output(items.select(F.col("url").alias("link"), "title", "date", "message"), spark, "reached_items", items_dir)
    stored = parsed.select("url", F.lit(True).alias("stored"))
    return reached.join(stored, "url", "left").select("url", "depth", "seed_id", F.coalesce("stored", F.lit(False)).alias("stored"))


def pages_missing_date(spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Successful topic fetches that give no item because the opening post has no date span."""
    fetches = ops.successful_fetches(read_table(spark, data_dir, "fetched_pages")).filter(ops.is_topic_url(F.col("url")))
    items = ops.extract_items(fetches.select("fetch_id", "url", "html"), layout)
    return items.filter(~F.col("has_date")).select("fetch_id", "url", "has_topic_div")


def latest_fetch_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored copy of each page and how many times its URL was fetched."""
    pages = read_table(spark, data_dir, "fetched_pages").select(
        "fetch_id", "url", "fetched_at", "crawl_run", "http_status", "html"
    )
    keyed = pages.select(
        strip_fragment(F.col("url")).alias("page_url"),
        "fetch_id",
        "fetched_at",
        "crawl_run",
        ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
    )
    # Successful and failed fetches are counted in the same aggregation; the latest
    # successful one is chosen with max_by over successful rows only.
    best = F.max_by(
        F.struct("fetch_id", "fetched_at", "crawl_run"),
        F.when(F.col("ok"), F.struct("fetched_at", "fetch_id")),
    )
    out = keyed.groupBy("page_url").agg(
        best.alias("b"), F.count(F.lit(1)).alias("n_fetches"), F.max(F.col("ok").cast("int")).alias("any_ok")
    )
    return out.filter(F.col("any_ok") == 1).select(
        F.col("page_url").alias("url"), "b.fetch_id", "b.fetched_at", "b.crawl_run", "n_fetches"
    )


def dangling_topic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier URLs with no stored successful page, with the status of their latest fetch."""
    frontier = build_crawl_frontier(spark, data_dir).select("url", "seed_id")
    pages = read_table(spark, data_dir, "fetched_pages").select(
        strip_fragment(F.col("url")).alias("url"), "fetch_id", "fetched_at", "http_status",
        ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
    )
    wanted = pages.join(frontier.select("url"), "url", "left_semi")
    per_url = wanted.groupBy("url").agg(
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.max_by(F.col("http_status"), F.struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    joined = frontier.join(per_url, "url", "left")
    return joined.filter(F.coalesce(F.col("any_ok"), F.lit(0)) == 0).select("url", "seed_id", "last_status")


def orphan_topic_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic pages that no crawled listing page links to."""
    fetches = ops.successful_fetches(read_table(spark, data_dir, "fetched_pages").select("fetch_id", "url", "http_status", "html"))
    topics = fetches.filter(ops.is_topic_url(F.col("url"))).groupBy(F.col("page_url").alias("url")).agg(
        F.count(F.lit(1)).alias("n_fetches")
    )
    frontier = build_crawl_frontier(spark, data_dir).select("url")
    return topics.join(frontier, "url", "left_anti")


def listing_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawled listing page: topic anchors, anchors in domain, distinct in-domain topics.

    One pass: ``explode_outer`` keeps a page without anchors as a single null anchor, so
    one aggregation per page gives all counts without joining the pages back.
    """
    listing = _listing_pages(spark, data_dir)
    anchors = listing.select(
        "url", "seed_id", "page_no", "allowed_domain",
        F.explode_outer(ops.page_links(F.col("url"), F.col("html"))).alias("a"),
    )
    inside = F.col("a").isNotNull() & F.coalesce(
        in_domain(url_host(F.col("a.url")), F.col("allowed_domain")), F.lit(False)
    )
    return anchors.groupBy("url", "seed_id", "page_no").agg(
        F.count("a").alias("anchors"),
        F.count_if(inside).alias("in_domain"),
        F.count_distinct(F.when(inside, strip_fragment(F.col("a.url")))).alias("distinct_topics"),
    )


def offsite_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts outside the allowed domains that stored listing pages link to."""
    fetches = ops.successful_fetches(read_table(spark, data_dir, "fetched_pages")).filter(ops.is_listing_url(F.col("url")))
    latest = ops.latest_per_url(fetches, ["fetch_id", "fetched_at", "html"])
    anchors = latest.select("page_url", F.explode(ops.page_links(F.col("page_url"), F.col("html"))).alias("a"))
    hosts = anchors.select("page_url", F.nullif(F.lower(url_host(F.col("a.url"))), F.lit("")).alias("host"))
    off = with_allowed_domain(spark, data_dir, hosts, F.col("host")).filter(F.col("allowed_domain").isNull())
    return off.groupBy("host").agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("page_url").alias("n_pages"))


def crawl_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch counts per (crawl_run, page kind, HTTP status), with late and body-less rows."""
    pages = read_table(spark, data_dir, "fetched_pages")
    late = F.col("ingested_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    return pages.groupBy("crawl_run", page_kind(F.col("url")).alias("kind"), "http_status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct(strip_fragment(F.col("url"))).alias("distinct_urls"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("html").isNull()).alias("null_html"),
    )


def probe_listing_pages(
    spark: SparkSession, data_dir: str, first: int = 3, last: int = 471, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """What the stored crawl holds of each listing page ``first`` to ``last`` of every forum section, to set page bounds.

    fetches counts all fetches of a page and last_status is that of the latest; anchors counts the topic links on its
    stored page and is null if there is none. Only the bodies of stored pages in the range are read and parsed.
    """
    numbers = F.sequence(F.lit(first), F.lit(last)) if first <= last else F.array().cast("array<int>")
    seeds = read_table(spark, data_dir, "crawl_seeds").filter(F.col("seed_url").rlike(ops.LISTING_PATTERN))
    probes = seeds.select("seed_id", "seed_url", F.explode(numbers).alias("page_no"))
    probes = probes.select("seed_id", "page_no", ops.listing_url(F.col("seed_url"), F.col("page_no")).alias("url"))
    fetches = read_table(spark, data_dir, "fetched_pages").withColumn("page_url", strip_fragment(F.col("url")))
    fetches = fetches.join(probes.select(F.col("url").alias("page_url")).distinct(), "page_url", "left_semi")
    seen = fetches.groupBy(F.col("page_url").alias("url")).agg(
        F.count("*").alias("fetches"), F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status")
    )
    stored = ops.stored_pages(fetches).select("url", F.size(ops.page_links(F.col("url"), F.col("html"), layout)).cast("long").alias("anchors"))
    return probes.join(seen, "url", "left").join(stored, "url", "left").select(
        "seed_id", "page_no", "url", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), "last_status", "anchors"
    )


def topic_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from a topic's posting date to its first successful fetch."""
    items = extract_topic_items(spark, data_dir)
    per_link = items.groupBy("link").agg(
        F.min_by(posted_date(F.col("date")), F.struct("fetched_at", "fetch_id")).alias("posted"),
        F.min("fetched_at").alias("first_fetch"),
    )
    lag = (F.unix_micros(F.col("first_fetch")) - F.unix_date(F.col("posted")).cast("long") * F.lit(86400000000)) / 3.6e9
    return per_link.select("link", "posted", "first_fetch", lag.cast("double").alias("lag_hours"))


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched successfully more than once and how many distinct bodies they had.

    Bodies are compared by SHA-256 digest, so the distinct count shuffles 32-byte keys
    instead of whole pages.
    """
    fetches = ops.successful_fetches(read_table(spark, data_dir, "fetched_pages"))
    out = fetches.groupBy(F.col("page_url").alias("url")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct(F.sha2(F.col("html"), 256)).alias("n_bodies"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return out.filter(F.col("n_fetches") >= 2)


def top_fetched_urls(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most fetched fragment-free URLs and their share of all fetches."""
    pages = read_table(spark, data_dir, "fetched_pages").select(strip_fragment(F.col("url")).alias("url"))
    counts = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    total = counts.agg(F.sum("fetches")).first()[0] or 0
    top = counts.orderBy(F.desc("fetches"), F.asc("url")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("fetches"), F.asc("url"))))
    share = F.col("fetches") / F.lit(total) if total else F.lit(None).cast("double")
    return ranked.select(F.col("rank").cast("int"), "url", "fetches", share.alias("share"))


def extract_topics_html_recovery(spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """What the page parser recovers from every successful topic fetch, broken pages included.

    One row per fetch: the title, first date (null when the opening post has none) and
    message text nodes that the tolerant parse finds, plus whether a div#topic was seen.
    Truncated bodies are read as far as they go; an unfinished tag at the cut is dropped.
    """
    fetches = ops.successful_fetches(read_table(spark, data_dir, "fetched_pages")).filter(ops.is_topic_url(F.col("url")))
    items = ops.extract_items(fetches.select("fetch_id", F.col("page_url").alias("link"), "html"), layout)
    return items.select("fetch_id", "link", "has_topic_div", "title", "date", "message")


# DuckDB SQL stating what latest_fetch_per_url returns.
LATEST_FETCH_PER_URL_SQL = r"""
WITH k AS (
  SELECT split_part(url, '#', 1) AS url, fetch_id, fetched_at, crawl_run,
         http_status = 200 AND html IS NOT NULL AS ok
  FROM fetched_pages
), n AS (
  SELECT url, count(*) AS n_fetches FROM k GROUP BY url
), b AS (
  SELECT url, fetch_id, fetched_at, crawl_run,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM k WHERE ok
)
SELECT b.url, b.fetch_id, b.fetched_at, b.crawl_run, n.n_fetches
FROM b JOIN n USING (url)
WHERE rn = 1
"""

# DuckDB SQL stating what crawl_status_summary returns.
CRAWL_STATUS_SUMMARY_SQL = r"""
WITH p AS (
  SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
  FROM fetched_pages
)
SELECT crawl_run,
       CASE WHEN contains(path, 'liste_sujet-') THEN 'listing'
            WHEN contains(path, '/sujet_') THEN 'topic'
            ELSE 'other' END AS kind,
       http_status,
       count(*) AS fetches,
       count(DISTINCT split_part(url, '#', 1)) AS distinct_urls,
       count(*) FILTER (WHERE ingested_at > fetched_at + INTERVAL 24 HOURS) AS late,
       count(*) FILTER (WHERE html IS NULL) AS null_html
FROM p
GROUP BY ALL
"""

# DuckDB SQL stating what refetch_changes returns.
REFETCH_CHANGES_SQL = r"""
SELECT split_part(url, '#', 1) AS url,
       count(*) AS n_fetches,
       count(DISTINCT html) AS n_bodies,
       min(fetched_at) AS first_at,
       max(fetched_at) AS last_at
FROM fetched_pages
WHERE http_status = 200 AND html IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
"""

# DuckDB SQL stating what top_fetched_urls returns (n = 10).
TOP_FETCHED_URLS_SQL = r"""
WITH c AS (
  SELECT split_part(url, '#', 1) AS url, count(*) AS fetches FROM fetched_pages GROUP BY 1
), t AS (
  SELECT count(*) AS total FROM fetched_pages
)
SELECT CAST(row_number() OVER (ORDER BY fetches DESC, url ASC) AS INTEGER) AS rank,
       url, fetches, fetches / total AS share
FROM c, t
ORDER BY rank
LIMIT 10
"""


def frontier_changes_by_run(spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Topic URLs that enter or leave the crawl frontier from one crawl run to the next.

    The frontier of a run is built from the seed-derived listing pages as that run
    fetched them (each page's latest successful fetch within the run), with the same
    resolution, domain filter and fragment-free dedup as the crawl. One row per
    (url, crawl_run, change): 'entered' when the URL is in this run's frontier and not in
    the previous run's, 'left' for the reverse. The first run has no predecessor. Runs
    are compared through anti-joins on (url, neighbouring run), so no step gathers a run.
    """
    listing = ops.expand_pagination(read_table(spark, data_dir, "crawl_seeds"))
    fetches = read_table(spark, data_dir, "fetched_pages")
    wanted = listing.select(F.col("url").alias("page_url")).distinct()
    ok = ops.successful_fetches(fetches).join(wanted, "page_url", "left_semi")
    per_run = ok.groupBy("page_url", "crawl_run").agg(
        F.max_by(F.col("html"), F.struct("fetched_at", "fetch_id")).alias("html")
    )
    pages = listing.join(per_run, listing["url"] == per_run["page_url"]).drop("page_url")
    links = pages.select(
        "crawl_run", "allowed_domain", F.explode(ops.page_links(F.col("url"), F.col("html"), layout)).alias("a")
    )
    inside = F.coalesce(in_domain(url_host(F.col("a.url")), F.col("allowed_domain")), F.lit(False))
    frontier = links.filter(inside).select("crawl_run", strip_fragment(F.col("a.url")).alias("url")).distinct()
    # The crawl runs are a short list (one per crawl); neighbours are inlined as expressions.
    runs = [r[0] for r in fetches.select("crawl_run").distinct().orderBy("crawl_run").collect() if r[0] is not None]
    prev_of, next_of = F.lit(None).cast("int"), F.lit(None).cast("int")
    for before, after in zip(runs, runs[1:]):
        prev_of = F.when(F.col("crawl_run") == after, F.lit(before)).otherwise(prev_of)
        next_of = F.when(F.col("crawl_run") == before, F.lit(after)).otherwise(next_of)
    entered = (
        frontier.withColumn("other_run", prev_of)
        .filter(F.col("other_run").isNotNull())
        .join(frontier.select("url", F.col("crawl_run").alias("other_run")), ["url", "other_run"], "left_anti")
        .select("url", F.col("crawl_run").cast("int"), F.lit("entered").alias("change"))
    )
    left = (
        frontier.withColumn("other_run", next_of)
        .filter(F.col("other_run").isNotNull())
        .join(frontier.select("url", F.col("crawl_run").alias("other_run")), ["url", "other_run"], "left_anti")
        .select("url", F.col("other_run").cast("int").alias("crawl_run"), F.lit("left").alias("change"))
    )
    return entered.unionByName(left)
