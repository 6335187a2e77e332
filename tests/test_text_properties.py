"""Text expressions against Python's re on generated strings (one Spark job per property)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.functions.text import clean_text, tags_of_title, word_tokens

ALPHABET = st.sampled_from(list("ab <>/\t\n\r\x0b\x0céÀ2?'\"&"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)


def py_clean(s):
    return re.sub("[ \n]+", " ", re.sub("<[^ \t\n\x0b\x0c\r]+>", " ", s))


def py_tags(title):
    return re.sub("<[a-zA-Z0-9]{1,2}>", "", "<" + py_clean(title).replace(" ", "><") + ">")


def py_tokens(s):
    return [t for t in re.split("[ \t\n\x0b\x0c\r]+", s.lower()) if t]


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_text_expressions_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select(
        "i", clean_text(F.col("t")).alias("c"), tags_of_title(clean_text(F.col("t"))).alias("g"), word_tokens(F.col("t")).alias("w")
    ).collect()
    got = {r.i: (r.c, r.g, r.w) for r in out}
    for i, t in enumerate(texts):
        assert got[i] == (py_clean(t), py_tags(t), py_tokens(t))
