import random

from tests.llm.rows import DOCUMENTS, documents, odd_texts, sentence
from topicflow.llm.quality import judge_quality


def table(spark):
    """Made-up documents: plain text, and junk that repeats words or is full of symbols."""
    rng, texts, good = random.Random(16), [], []
    for i in range(600):
        good.append(i % 3 > 0)
        text = sentence(rng, 50)
        texts.append(text if good[-1] else rng.choice(["### ".join(text.split()), f"{text.split()[0]} " * 50]))
    return documents(spark, texts), good


def test_held_out_documents_are_judged_well(spark):
    docs, good = table(spark)
    labels = spark.createDataFrame([(i + 1, g) for i, g in enumerate(good) if i < 300] + [(None, True), (5, None)], "id long, good boolean")
    found = judge_quality(docs, labels).where("id > 300").collect()
    assert sum(r["kept"] == good[r["id"] - 1] for r in found) / len(found) > 0.97


def test_site_moves_the_probability_of_its_documents(spark):
    docs, good = table(spark)
    docs = docs.selectExpr("doc_id", "text", "lang", "case when n_chars > 0 and doc_id % 3 = 1 then 'bad' else 'fine' end source")
    labels = spark.createDataFrame([(i + 1, g) for i, g in enumerate(good)], "id long, good boolean")
    sites = {(r["site_probability"] > 0.5): r["probability"] - r["text_probability"] for r in judge_quality(docs, labels).collect() if 0.01 < r["text_probability"] < 0.99}
    assert sites.get(True, 1) > 0 and sites.get(False, -1) < 0


def test_odd_rows_and_missing_classes(spark):
    docs = documents(spark, odd_texts())
    for rows, kept in (([], True), ([(7, True)], True), ([(7, False)], False)):
        found = judge_quality(docs, spark.createDataFrame(rows, "id long, good boolean")).collect()
        assert len(found) == len(odd_texts()) and {r["kept"] for r in found} == {kept}
    mixed = spark.createDataFrame([(7, True), (12, False)], "id long, good boolean")
    assert judge_quality(docs.selectExpr("doc_id", "text", "cast(null as string) lang", "cast(null as string) source"), mixed).count() == len(odd_texts())
    assert judge_quality(spark.createDataFrame([], DOCUMENTS), mixed).collect() == []
