import time

from pyspark.sql import functions as F

from topicflow.operators.sequence import assign_ids
from topicflow.sources import topic_xml
from topicflow.sources.topic_lines import decode_references, load_topic_file, quarantine_lines, trim_line
from topicflow.sources.xml_element import parse_element

# A small topic file as stored lines; the last two lines are deliberately broken.
FILE = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<forum category="food">',
    '  <topic id="" date="d1" message="riz &amp; pain" link="u1" title="Alimentation et sport" />',
    '  <topic date="d2" message="no id attribute" link="u2" title=" riz " />\r',
    '\t<topic id="99" message="un &lt;b&gt;mot&lt;/b&gt; gras&#10;x" link="u3" title="de la" />',
    "</forum>",
    "",
    '  <topic title="a & b"/>',
]


def lines_df(spark, extra=()):
    rows = [("f1.xml", i + 1, v) for i, v in enumerate(FILE)] + list(extra)
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_parse_element_rules():
    assert parse_element('<topic a="x\ty" b="&#10;"/>') == {"tag": "topic", "a": "x y", "b": "\n"}
    assert parse_element('<topic title="a & b"/>') is None
    assert parse_element("<topic/><topic/>") is None
    assert parse_element("") is None


def test_load_keeps_three_records(spark):
    # A file loaded twice repeats its rows exactly; they count once.
    df = load_topic_file(lines_df(spark, extra=[("f1.xml", 3, FILE[2])])).orderBy("line_no").collect()
    assert [r.line_no for r in df] == [3, 4, 5]
    assert df[0].message == "riz & pain" and df[0].id == "" and df[0].has_id
    assert df[1].title == " riz " and df[1].id == "" and not df[1].has_id
    assert df[2].date == "" and df[2].message == "un <b>mot</b> gras\nx"
    assert {r.category for r in df} == {"food"}


def test_quarantine_blank_and_malformed(spark):
    got = {(r.line_no, r.reason, r.raw) for r in quarantine_lines(lines_df(spark)).collect()}
    assert got == {(7, "blank", ""), (8, "malformed", '  <topic title="a & b"/>')}


def test_gap_free_ids_skip_records_without_id(spark):
    recs = load_topic_file(lines_df(spark))
    numbered = assign_ids(recs, ["link"], eligible=F.col("has_id"))
    assert [(r.link, r.id) for r in numbered.orderBy("link").collect()] == [("u1", 1), ("u2", None), ("u3", 2)]


def test_numbered_topic_files_read_back(spark, tmp_dir):
    from tests.tables import write_tables
    from topicflow.plans.topic_files import load_topic_file as load_job
    from topicflow.plans.topic_files import number_topic_records
    from topicflow.sources.lines import read_numbered_lines

    rows = [("f1.xml", i + 1, v) for i, v in enumerate(FILE)]
    d = write_tables(spark, tmp_dir + "/data", topic_lines=rows)
    got = {r.line_no: (r.old_id, r.id) for r in number_topic_records(spark, d, xml_dir=tmp_dir + "/xml").collect()}
    assert got == {3: ("", 1), 4: (None, None), 5: ("99", 2)}
    back = read_numbered_lines(spark, tmp_dir + "/xml/category=food").select(
        F.col("file_path").alias("file_name"), "line_no", "value"
    )
    reloaded = sorted((r.link, r.id, r.has_id) for r in load_topic_file(back).collect())
    assert reloaded == [("u1", "1", True), ("u2", "", False), ("u3", "2", True)]
    loaded = load_job(spark, d, quarantine_dir=tmp_dir + "/q")
    assert loaded.count() == 3
    assert {r.line_no: r.reason for r in spark.read.parquet(tmp_dir + "/q").collect()} == {7: "blank", 8: "malformed"}


def test_strict_load_fails_on_bad_line(spark):
    import pytest

    from topicflow.sources.topic_lines import require_parsable

    with pytest.raises(ValueError, match="f1.xml:7"):
        require_parsable(lines_df(spark))


def test_numbered_lines_across_file_blocks(spark, tmp_dir):
    from topicflow.sources.lines import read_numbered_lines

    lines = [f"line {i} " + "x" * (i % 37) for i in range(1, 3001)]
    with open(f"{tmp_dir}/big.txt", "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(f"{tmp_dir}/small.txt", "w") as f:
        f.write("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_numbered_lines(spark, tmp_dir)
        assert df.rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("big.txt", i + 1): v for i, v in enumerate(lines)}
    expected.update({("small.txt", 1): "a", ("small.txt", 2): "b"})
    assert got == expected


def test_references_in_a_category_are_decoded(spark, tmp_dir):
    # Made-up values as a file would write them.
    written = {
        "caf&#233;": "café", "&#x1F600; &amp;amp; &lt;b&gt;": "😀 &amp; <b>", "&#128512;&quot;": '😀"', "&#8364;&#x20AC;": "€€",
        "a&amp;lt;": "a&lt;", "&#xD800;&amp;": "&#xD800;&", "": "",  # a lone surrogate is no character
    }
    df = spark.createDataFrame(list(written.items()), "raw string, expected string")
    assert all(r.got == r.expected for r in df.select("expected", decode_references(F.col("raw")).alias("got")).collect())
    lines = ['<forum category="caf&#233;">', '<topic id="1" title="t"/>', '<!-- made up --><topic id="2"/>', "</forum>"]
    rows = spark.createDataFrame([("a", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, value string")
    assert [(r.id, r.category) for r in load_topic_file(rows).collect()] == [("1", "café")]
    with open(f"{tmp_dir}/a.xml", "w", encoding="utf-8") as f:
        f.write("\n".join([*lines[:2], lines[3]]))
    assert [(r.id, r.category) for r in topic_xml.read_topic_documents(spark, f"{tmp_dir}/a.xml").collect()] == [("1", "café")]


def test_trimming_looks_at_the_ends_of_a_line_only(spark):
    edge = "".join(map(chr, range(0x21)))
    gap = "a" + " " * 400_000 + "b"
    values = [edge + "a" + edge + "b" + edge, "\x7fa\xa0", edge, "", None, gap]
    began = time.monotonic()
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "value string").select(trim_line(F.col("value"))).collect()]
    assert got == ["a" + edge + "b", "\x7fa\xa0", "", "", None, gap]
    assert time.monotonic() - began < 20  # a search for spaces at every place of the gap takes minutes
