"""URL filter: host and path rules first, then the odds of two character models, one of accepted and one of rejected URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import fresh_path, write_table

ORDER = 4  # characters of the longest n-gram
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host, then path from its first slash) that fits; else null.

    A rule fits its own host and all subdomains, if the URL's path starts with the rule's path.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _symbols(url: Column) -> Column:
    """The URL in 40 symbols (a-z, one digit, marks, one for all else), behind ORDER - 1 start marks and before an end mark."""
    text = F.regexp_replace(F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER), "[0-9]", "0")
    text = F.regexp_replace(text, r"[^a-z0/.:?=&#%_+\-]", "*")
    return F.concat(F.lit("^" * (ORDER - 1)), text, F.lit("$"))


def _grams(rows: DataFrame, text: Column, *keep: str) -> DataFrame:
    """One row per symbol with the ORDER symbols that end at it."""
    at = F.explode(F.sequence(F.lit(1), F.length("_text") - (ORDER - 1))).alias("_at")
    return rows.withColumn("_text", text).select(*keep, "_text", at).select(*keep, F.substring("_text", F.col("_at"), F.lit(ORDER)).alias("gram"))


def gram_odds(grams: DataFrame) -> DataFrame:
    """(gram, odds): log ratio of the last symbol's probability given those before it, accepted over rejected.

    ``grams`` has gram, accepted and rejected: how often each gram occurs in either class; grams of
    neither class get their odds from shorter contexts. Both models blend every order with the next
    shorter one, weighted by how many different symbols follow the context (Witten-Bell smoothing).
    """
    classes = ("accepted", "rejected")
    out = grams.select("gram", *[F.lit(1 / 40).alias(c) for c in classes])
    for size in range(1, ORDER + 1):
        counts = grams.groupBy(F.substring("gram", ORDER - size + 1, size).alias("_tail")).agg(*[F.sum(c).alias(f"_n_{c}") for c in classes])
        context = F.substring("_tail", 1, size - 1)
        totals = counts.groupBy(context.alias("_context")).agg(
            *[F.sum(f"_n_{c}").alias(f"_all_{c}") for c in classes], *[F.count_if(F.col(f"_n_{c}") > 0).alias(f"_kinds_{c}") for c in classes]
        )
        known = counts.withColumn("_context", context).join(totals, "_context")
        out = out.withColumn("_tail", F.substring("gram", ORDER - size + 1, size)).join(known, "_tail")
        blend = [
            F.when(F.col(f"_all_{c}") == 0, F.col(c))
            .otherwise((F.col(f"_n_{c}") + F.col(f"_kinds_{c}") * F.col(c)) / (F.col(f"_all_{c}") + F.col(f"_kinds_{c}"))).alias(c)
            for c in classes
        ]
        out = out.select("gram", *blend)
    return out.select("gram", (F.ln("accepted") - F.ln("rejected")).alias("odds"))


def judge_urls(pages: DataFrame, id_col: str, url_col: str, allow: list[str], block: list[str]) -> DataFrame:
    """(id, host, path, rule, score, verdict) for each row of ``pages``; verdict is allow or block.

    URLs that a rule fits get its verdict. They also train the two character models: four fifths of
    their hosts give the counts, the rest the cut: the middle between the median odds of accepted and of
    rejected URLs. So a URL that looks like neither, for example under a top-level domain that no rule knows, is
    judged by what else it holds. score is the mean log odds per symbol, less this cut; other URLs are allowed
    if it is at least 0. If either class has no URL to count, every score is 0; without held-out URLs the cut is 0.
    A null URL has an empty host and path and is judged like an empty text; ids may be null or repeat.
    Counts cover all URLs. The odds table holds at most 40 ** 4 grams, whatever the number of URLs,
    so it may be broadcast.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), allow + block))
    rows = rows.withColumns({
        "ruled": F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isNotNull(), "block"),
        "held_out": F.pmod(F.xxhash64("host"), F.lit(5)) == 0,
    })
    counted = [F.count_if((F.col("ruled") == v) & ~F.col("held_out")).alias(c) for v, c in (("allow", "accepted"), ("block", "rejected"))]
    counts = write_table(_grams(rows, _symbols(F.col("url")), "ruled", "held_out").groupBy("gram").agg(*counted), fresh_path(spark, "url-grams"))
    odds = write_table(gram_odds(counts), fresh_path(spark, "url-odds"))
    scored = rows.withColumn("_row", F.monotonically_increasing_id())
    kept = ["_row", "id", "host", "path", "rule", "ruled", "held_out"]
    scored = _grams(scored, _symbols(F.col("url")), *kept).join(F.broadcast(odds), "gram")
    scored = scored.groupBy(*kept).agg(F.avg("odds").alias("mean"))
    scored = write_table(scored.drop("_row"), fresh_path(spark, "url-scores"))
    trained = counts.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).first()
    medians = scored.where("held_out and ruled is not null").groupBy("ruled").agg(F.percentile_approx("mean", 0.5, 10_000)).collect()
    cut = sum(m[1] for m in medians) / 2 if len(medians) == 2 else 0.0
    score = F.col("mean") - F.lit(cut) if trained["accepted"] and trained["rejected"] else F.lit(0.0)
    scored = scored.withColumn("score", score)
    return scored.select("id", "host", "path", "rule", "score", F.coalesce("ruled", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"))
