from pyspark.sql import functions as F

from topicflow.operators.lookup import host_suffixes, path_prefixes, with_longest_key
from topicflow.sources.xml_element import parse_element


def test_longest_domain_and_section_win(spark):
    hosts = spark.createDataFrame([(h,) for h in ("a.b.example", "b.example", "xb.example", None, "", "a.b.example")], "host string")
    keys = spark.createDataFrame([("b.example", "2"), ("example", "1"), ("b.example", "3"), (None, "x")], "key string, value string")
    found = with_longest_key(hosts, F.col("host"), host_suffixes, keys, "out").collect()
    assert sorted((r["host"] or "", r["out"]) for r in found if r["out"]) == [("a.b.example", "2"), ("a.b.example", "2"), ("b.example", "2"), ("xb.example", "1")]
    assert len(found) == 6
    paths = spark.createDataFrame([("/f/g/1.htm",), ("/f/x",), ("/fg/",), ("",)], "path string")
    keys = spark.createDataFrame([("/f/", "f"), ("/f/g/", "g")], "key string, value string")
    found = {r["path"]: r["out"] for r in with_longest_key(paths, F.col("path"), path_prefixes, keys, "out").collect()}
    assert found == {"/f/g/1.htm": "g", "/f/x": "f", "/fg/": None, "": None}


def test_comments_count_only_inside_the_element():
    assert parse_element("<a b='1'><!-- in --></a>") == {"tag": "a", "b": "1"}
    for text in ("<!-- out --><a/>", "<a/><!-- out -->", "<?p?><a/>", "<?xml version='1.0'?><a/>"):
        assert parse_element(text) is None


def test_rows_of_one_frequent_text_are_dealt_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(0, 4000, 1, 4).select("id", F.lit("www.forum.example").alias("host"))
    keys = spark.createDataFrame([("forum.example", "forum"), ("example", "any")], "key string, value string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = with_longest_key(rows, F.col("host"), host_suffixes, keys, "value", 64)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id(), "value").count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 2000 and {r["value"] for r in found.select("value").distinct().collect()} == {"forum"}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
