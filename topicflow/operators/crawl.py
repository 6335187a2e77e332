"""The crawl as joins over stored fetches: listing pages from seeds, topic links, topic pages.

Nothing here uses the network. A crawl over stored pages is a fixed-depth walk, seeds ->
listing pages -> topic pages, so it is two frontier-to-pages joins rather than a loop.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from topicflow.functions.urls import in_domain, listing_page_no, strip_fragment, url_host, url_path
from topicflow.operators import html as html_helpers
from topicflow.operators.arrow_columns import append_columns
from topicflow.session import ship_package, write_table

LINK = StructType(
    [StructField("pos", IntegerType()), StructField("href", StringType()), StructField("url", StringType())]
)
LINKS = ArrayType(LINK)


def _links_udf(layout: html_helpers.Layout):
    def batch(urls: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"pos": p, "href": h, "url": u} for p, h, u in html_helpers.page_links(url, page, layout)]
                for url, page in zip(urls, pages)
            ]
        )

    return pandas_udf(batch, LINKS)


def page_links(url: Column, html: Column, layout: html_helpers.Layout = html_helpers.DEFAULT_LAYOUT) -> Column:
    """array<struct<pos, href, url>>: topic anchors of a page, resolved against ``url`` (RFC 3986)."""
    ship_package(SparkSession.active())
    return _links_udf(layout)(url, html)


def successful_fetches(pages: DataFrame) -> DataFrame:
    """Fetches with HTTP 200 and a body, with ``page_url``: the URL without fragment."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).withColumn(
        "page_url", strip_fragment(F.col("url"))
    )


def latest_per_url(fetches: DataFrame, keep: list[str]) -> DataFrame:
    """One row per ``page_url``: the columns ``keep`` of the fetch with the greatest (fetched_at, fetch_id).

    ``max_by`` aggregates partially on the map side, so a URL fetched very often (a
    pinned topic) is reduced to one row per map task before the shuffle.
    """
    best = F.max_by(F.struct(*keep), F.struct("fetched_at", "fetch_id"))
    return fetches.groupBy("page_url").agg(best.alias("b")).select("page_url", *[F.col("b." + k).alias(k) for k in keep])


def stored_pages(fetches: DataFrame) -> DataFrame:
    """(url, html): the stored page, its latest successful fetch, of each URL without fragment.

    As in ``stored_pages_for``, bodies are joined by fetch_id and don't meet under a hot URL.
    """
    ok = successful_fetches(fetches)
    latest = latest_per_url(ok.select("page_url", "fetch_id", "fetched_at"), ["fetch_id"])
    return latest.join(ok.select("fetch_id", "html"), "fetch_id").select(F.col("page_url").alias("url"), "html")


# Page-number part at the end of a listing URL, and its replacement with page n.
LISTING_PATTERN = "liste_sujet-[0-9]+\\.htm$"
LISTING_PREFIX, LISTING_SUFFIX = "liste_sujet-", ".htm"


def listing_url(seed_url: Column, page_no: Column) -> Column:
    """The listing page with this number of the section that ``seed_url`` opens."""
    return F.regexp_replace(seed_url, LISTING_PATTERN, F.concat(F.lit(LISTING_PREFIX), page_no.cast("string"), F.lit(LISTING_SUFFIX)))


def expand_pagination(
    seeds: DataFrame,
    first: int = 3,
    last: str = "last_page",
    pattern: str = LISTING_PATTERN,
    prefix: str = LISTING_PREFIX,
    suffix: str = LISTING_SUFFIX,
    include_seed: bool = True,
) -> DataFrame:
    """Listing URLs per seed: the seed URL plus pages ``first``..``last`` (a column) of its pattern.

    The end of the seed URL matching ``pattern`` is replaced by prefix + n + suffix. With
    the default ``first`` page 2 is not produced (the crawl skips it), no pages are added
    when last < first, and a seed URL without the pattern yields only itself.
    Columns: seed_id, category, allowed_domain, url, page_no.
    """
    pages = F.when(F.col(last) >= first, F.sequence(F.lit(first), F.col(last))).otherwise(
        F.array().cast("array<int>")
    )
    expanded = seeds.select(
        "seed_id", "category", "allowed_domain", "seed_url", F.explode_outer(pages).alias("n")
    )
    rewritten = F.regexp_replace(
        F.col("seed_url"), pattern, F.concat(F.lit(prefix), F.col("n").cast("string"), F.lit(suffix))
    )
    paged = expanded.filter(F.col("n").isNotNull()).select("seed_id", "category", "allowed_domain", rewritten.alias("url"))
    listing = paged
    if include_seed:
        firsts = seeds.select("seed_id", "category", "allowed_domain", F.col("seed_url").alias("url"))
        listing = firsts.unionByName(paged)
    # One row per listing URL; a URL shared by seeds belongs to the smallest seed_id.
    best = F.min_by(F.struct("seed_id", "category", "allowed_domain"), F.col("seed_id"))
    return listing.groupBy("url").agg(best.alias("s")).select(
        "s.seed_id", "s.category", "s.allowed_domain", "url", listing_page_no(F.col("url")).alias("page_no")
    )


def stored_pages_for(frontier: DataFrame, fetches: DataFrame, url_col: str = "url") -> DataFrame:
    """The stored page (latest successful fetch) of each frontier URL, matched without fragment.

    The latest fetch is chosen from narrow columns; bodies are then joined by fetch_id, so those
    of a page fetched very often never meet under its URL. Columns: the frontier's columns plus
    fetch_id, fetched_at, html.
    """
    ok = successful_fetches(fetches)
    latest = latest_per_url(ok.select("page_url", "fetch_id", "fetched_at"), ["fetch_id", "fetched_at"])
    chosen = frontier.join(latest, frontier[url_col] == latest["page_url"], "inner").drop("page_url")
    return chosen.join(ok.select("fetch_id", "html"), "fetch_id").select(*frontier.columns, "fetch_id", "fetched_at", "html")


def listing_anchors(listing_pages: DataFrame, layout: html_helpers.Layout = html_helpers.DEFAULT_LAYOUT) -> DataFrame:
    """One row per topic anchor of each stored listing page: + pos, href, link_url (resolved), in_domain."""
    exploded = listing_pages.select(
        "seed_id", "page_no", "allowed_domain", F.col("url").alias("src_url"),
        F.explode(page_links(F.col("url"), F.col("html"), layout)).alias("a"),
    )
    return exploded.select(
        "seed_id",
        "page_no",
        "allowed_domain",
        "src_url",
        F.col("a.pos").alias("pos"),
        F.col("a.href").alias("href"),
        F.col("a.url").alias("link_url"),
        F.coalesce(in_domain(url_host(F.col("a.url")), F.col("allowed_domain")), F.lit(False)).alias("in_domain"),
    )


def frontier_from_anchors(anchors: DataFrame) -> DataFrame:
    """Distinct in-domain topic URLs without fragment: (url, seed_id, first_page, n_refs)."""
    kept = anchors.filter(F.col("in_domain")).withColumn("url", strip_fragment(F.col("link_url")))
    return kept.groupBy("url").agg(
        F.min("seed_id").alias("seed_id"),
        F.min("page_no").alias("first_page"),
        F.count(F.lit(1)).alias("n_refs"),
    )


# Columns added to topic pages by ``extract_items``.
ITEM_COLUMNS = StructType(
    [
        StructField("has_topic_div", BooleanType()),
        StructField("has_date", BooleanType()),
        StructField("title", ArrayType(StringType())),
        StructField("date", StringType()),
        StructField("message", ArrayType(StringType())),
    ]
)


@functools.lru_cache(maxsize=64)
def _cached_fields(page: str | None, layout: html_helpers.Layout) -> dict:
    # A pinned topic is fetched again and again with the same body; a small per-worker
    # cache parses each repeated body once instead of once per fetch.
    return html_helpers.topic_fields(page, layout)


def _item_lists(pages: list, layout: html_helpers.Layout = html_helpers.DEFAULT_LAYOUT) -> dict:
    out = {"has_topic_div": [], "has_date": [], "title": [], "date": [], "message": []}
    for page in pages:
        f = _cached_fields(page, layout)
        out["has_topic_div"].append(f["has_topic_div"])
        out["has_date"].append(bool(f["dates"]))
        out["title"].append(f["title"])
        out["date"].append(f["dates"][0] if f["dates"] else None)
        out["message"].append(f["message"])
    return out


def extract_items(pages: DataFrame, layout: html_helpers.Layout = html_helpers.DEFAULT_LAYOUT) -> DataFrame:
    """Topic pages parsed once each: the html column is replaced by has_topic_div, has_date, title, date, message."""
    return append_columns(pages, ["html"], ITEM_COLUMNS, functools.partial(_item_lists, layout=layout), drop=("html",))


POSTS = StructType(
    [StructField("posts", ArrayType(StructType([StructField("date", StringType()), StructField("message", ArrayType(StringType()))])))]
)


def extract_posts(pages: DataFrame, layout: html_helpers.Layout = html_helpers.DEFAULT_LAYOUT) -> DataFrame:
    """One row per post of each page: the html column is replaced by position (from 1), date and message."""
    fn = functools.partial(_post_lists, layout=layout)
    found = append_columns(pages, ["html"], POSTS, fn, drop=("html",))
    others = [c for c in found.columns if c != "posts"]
    return found.select(*others, F.posexplode("posts").alias("place", "post")).select(
        *others, (F.col("place") + 1).alias("position"), "post.date", "post.message"
    )


def _post_lists(pages: list, layout: html_helpers.Layout) -> dict:
    return {"posts": [html_helpers.thread_posts(page, layout) for page in pages]}


def _links_and_items(urls: list, pages: list, layout: html_helpers.Layout) -> dict:
    parsed = [html_helpers.links_and_fields(url, page, layout) for url, page in zip(urls, pages)]
    out = {"links": [links for links, _ in parsed], "has_date": [bool(f["dates"]) for _, f in parsed]}
    out |= {"title": [f["title"] for _, f in parsed], "message": [f["message"] for _, f in parsed]}
    return out | {"date": [f["dates"][0] if f["dates"] else None for _, f in parsed]}


def extract_links_and_items(pages: DataFrame, layout: html_helpers.Layout = html_helpers.DEFAULT_LAYOUT) -> DataFrame:
    """Pages (url, html) parsed once each: html is replaced by links (of all anchors, resolved), has_date, title, date and message."""
    item = [f for f in ITEM_COLUMNS.fields if f.name != "has_topic_div"]
    fields = StructType([StructField("links", ArrayType(StringType())), *item])
    return append_columns(pages, ["url", "html"], fields, functools.partial(_links_and_items, layout=layout), drop=("html",))


def reach(seeds: DataFrame, links: DataFrame, new_path: Callable[[], str]) -> DataFrame:
    """(url, depth, seed_id) of every URL that links lead to from the seeds, however far and whatever cycles they form.

    ``seeds`` has (url, seed_id), ``links`` (src, dst). Each round follows the links of the URLs found in the last one and
    keeps those not found before, until nothing new appears. depth is the fewest links from a seed, seed_id the smallest
    of the seeds at that distance. Each round is written to a new path, so a lost executor costs one round at most.
    """
    new = write_table(seeds.groupBy("url").agg(F.min("seed_id").alias("seed_id")), new_path())
    found = new.withColumn("depth", F.lit(0))
    depth = 0
    while not new.isEmpty():
        depth += 1
        next_ = links.join(new, links["src"] == new["url"]).groupBy(F.col("dst").alias("url")).agg(F.min("seed_id").alias("seed_id"))
        new = write_table(next_.join(found.select("url"), "url", "left_anti"), new_path())
        found = found.unionByName(new.withColumn("depth", F.lit(depth)))
        if depth % 20 == 0:  # keeps the plan small, however deep the crawl goes
            found = write_table(found, new_path())
    return found.select("url", "depth", "seed_id")


def is_topic_url(url: Column) -> Column:
    return url_path(url).contains("/sujet_")


def is_listing_url(url: Column) -> Column:
    return url_path(url).contains("liste_sujet-")
