import math
import random
from collections import Counter

import pytest

from topicflow.llm.url_filter import gram_odds, judge_urls

PAGES = "page_id long, url string, gram string"
ALLOW, BLOCK = ["com/", "www.good.com/en/"], ["good.com/en/", "net/es/"]


def test_longest_rule_wins(spark):
    urls = {
        "http://A.Good.COM/en/1": ("a.good.com", "/en/1", "good.com/en/", "block"), "https://www.good.com/en/1?x": ("www.good.com", "/en/1", "www.good.com/en/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"), "http://notgood.com/en/": ("notgood.com", "/en/", "com/", "allow"),
        "x://b.net/es/a#b://c": ("b.net", "/es/a", "net/es/", "block"), "http://b.net?/es/": ("b.net", "", None, None),
        "no scheme.com/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None), "http://a.com": ("a.com", "", None, None),
    }
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    for row in judge_urls(spark.createDataFrame(rows, PAGES), "page_id", "url", ALLOW, BLOCK).collect():
        host, path, rule, verdict = urls[rows[row["id"]][1]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == (verdict or row["verdict"]) and row["verdict"] in ("allow", "block")


def test_models_tell_held_out_urls_apart(spark):
    rng = random.Random(14)
    name = lambda letters: "".join(rng.choices(letters, k=8))
    rows = []
    for i in range(1500):  # made-up hosts of two kinds; the rules know a part of each
        good = i % 2 == 0
        ruled = i % 3 > 0
        top = ("com" if good else "net") if ruled else "org"
        rows.append((i, f"http://{name('abcde' if good else 'vwxyz')}.{top}/{'en' if good else 'es'}/{rng.randint(1, 999)}", "x"))
    found = judge_urls(spark.createDataFrame(rows, PAGES), "page_id", "url", ["com/"], ["net/es/"]).where("rule is null").collect()
    right = sum((r["verdict"] == "allow") == (r["id"] % 2 == 0) for r in found)
    assert len(found) == 500 and right / len(found) > 0.95


def test_good_urls_under_an_unknown_domain_are_allowed(spark):
    rng = random.Random(16)
    name = lambda letters: "".join(rng.choices(letters, k=8))
    # Made-up hosts: the rules know .com and .net, the others end in .info or .dev.
    rows = [(i, f"https://{name('abcde')}.{'com' if i % 2 else 'info'}/a/{i}", "x") for i in range(600)]
    rows += [(i, f"https://{name('vwxyz')}.{'net' if i % 2 else 'dev'}/es/{i}", "x") for i in range(600, 1200)]
    found = judge_urls(spark.createDataFrame(rows, PAGES), "page_id", "url", ["com/"], ["net/"]).where("rule is null").collect()
    right = sum((r["verdict"] == "allow") == (r["id"] < 600) for r in found)
    assert len(found) == 600 and right / len(found) > 0.95


def test_odds_equal_smoothing_in_plain_python(spark):
    rng = random.Random(15)
    grams = [("".join(rng.choices("abc", k=4)), rng.randint(0, 3), rng.randint(0, 3)) for _ in range(60)]
    grams = [(g, a, r) for g, (a, r) in {g: (a, r) for g, a, r in grams}.items()]

    def probability(gram, kind, size):
        if size == 0:
            return 1 / 40
        counts = Counter()
        for row in grams:
            counts[row[0][-size:]] += row[kind]
        context = gram[len(gram) - size : -1]
        follow = [n for tail, n in counts.items() if tail[:-1] == context and n]
        shorter = probability(gram, kind, size - 1)
        return (counts[gram[-size:]] + len(follow) * shorter) / (sum(follow) + len(follow)) if follow else shorter

    for row in gram_odds(spark.createDataFrame(grams, "gram string, accepted long, rejected long")).collect():
        assert row["odds"] == pytest.approx(math.log(probability(row["gram"], 1, 4) / probability(row["gram"], 2, 4)))


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], PAGES), "page_id", "url", ALLOW, BLOCK).collect() == []
