"""URL expressions: fragments, hosts, domains and listing-page numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_fragment(col: Column | str) -> Column:
    """Everything from the first '#' removed."""
    return F.substring_index(_c(col), "#", 1)


def url_host(col: Column | str) -> Column:
    """Host of an absolute URL as written, or null when it has none."""
    return F.regexp_extract(_c(col), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)", 1)


def in_domain(host: Column | str, domain: Column | str) -> Column:
    """Host equals the domain or is a subdomain of it, case-insensitively."""
    h = F.lower(_c(host))
    d = F.lower(_c(domain))
    return (h == d) | h.endswith(F.concat(F.lit("."), d))


def url_path(col: Column | str) -> Column:
    """Path part of an absolute URL (without query or fragment)."""
    return F.regexp_extract(_c(col), "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def page_kind(url: Column | str) -> Column:
    """'listing' for liste_sujet- pages, 'topic' for /sujet_ pages, else 'other' (by path)."""
    path = url_path(url)
    return (
        F.when(path.contains("liste_sujet-"), F.lit("listing"))
        .when(path.contains("/sujet_"), F.lit("topic"))
        .otherwise(F.lit("other"))
    )


def listing_page_no(col: Column | str) -> Column:
    """n of a trailing liste_sujet-n.htm, as int, or null."""
    n = F.regexp_extract(_c(col), "liste_sujet-([0-9]+)\\.htm$", 1)
    return F.when(n != F.lit(""), n.cast("int"))
