import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from topicflow.functions.text import clean_text, label_by_tag, tag_list, tags_of_title, word_tokens

CLEANING = [
    ("un <b>mot</b> gras", "un gras"),
    ("<i>deux mots</i>", " deux mots "),
    ("a<br/>b", "a b"),
    ("a<br />b", "a<br />b"),
    ("<a href=x>lien</a>", "<a href=x>lien "),
    ("a\n\n  b", "a b"),
    ("a\tb", "a\tb"),
    (" a ", " a "),
    ("1 < 2 > 0", "1 < 2 > 0"),
]

TAGS = [
    ("Alimentation et sport", "<Alimentation><sport>", 1.0, 0.0),
    ("mon alimentation à 20 ans ?", "<mon><alimentation><à><ans><?>", 0.0, 1.0),
    ("l'alimentation du soir", "<l'alimentation><soir>", 0.0, 1.0),
    ("Suralimentation", "<Suralimentation>", 0.0, 1.0),
    ("ALIMENTATION", "<ALIMENTATION>", 0.0, 0.0),
    ("où va le riz", "<où><riz>", 0.0, 0.0),
    ("", "<>", 0.0, 0.0),
    (" riz ", "<><riz><>", 0.0, 0.0),
    ("de la", "", 0.0, 0.0),
    ("pain <3", "<pain><", 0.0, 0.0),
    ("<b>Alimentation</b> bio", "<><bio>", 0.0, 0.0),
]


def test_cleaning(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEANING)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", clean_text(F.col("s")).alias("c")).collect()}
    assert [got[i] for i in range(len(CLEANING))] == [e for _, e in CLEANING]


def test_tags_and_labels(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(TAGS)], "i int, title string")
    tags = tags_of_title(clean_text(F.col("title")))
    out = df.select("i", tags.alias("tags")).select(
        "i", "tags", label_by_tag(F.col("tags"), "Alimentation").alias("up"), label_by_tag(F.col("tags"), "alimentation").alias("low")
    )
    got = {r.i: (r.tags, r.up, r.low) for r in out.collect()}
    assert [got[i] for i in range(len(TAGS))] == [(t, u, l) for _, t, u, l in TAGS]


def test_tag_list_keeps_empty_tags(spark):
    df = spark.createDataFrame([("<><riz><>",), ("<pain><",), ("",)], "t string")
    got = [r.x for r in df.select(tag_list(F.col("t")).alias("x")).collect()]
    assert got == [["", "riz", ""], ["pain"], []]


@pytest.mark.parametrize(
    "text,expected",
    [(" A  b ", ["", "a", "", "b"]), ("L'Été, a\tb", ["l'été,", "a", "b"]), ("a\xa0b", ["a\xa0b"]), ("", [""]), (" ", [])],
)
def test_model_tokenizer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert Tokenizer(inputCol="text", outputCol="w").transform(df).first().w == expected


def test_word_tokens_drop_empty_pieces(spark):
    df = spark.createDataFrame([(" A  b\x0bc\r\n",), (None,), ("   ",)], "t string")
    got = [r.w for r in df.select(word_tokens(F.col("t")).alias("w")).collect()]
    assert got == [["a", "b", "c"], [], []]
