import random

import pytest

import corpus_pipeline
from tests.llm.rows import documents, sentence
from topicflow.session import work_dir


def test_a_long_passage_of_two_documents_stays_in_the_first(spark):
    rng = random.Random(13)
    long, short = sentence(rng, 51), sentence(rng, 50)
    own = [sentence(rng, 300) for _ in range(3)]
    texts = [f"{own[0]}\n{long}\n{short}", f"{long.upper()}\n{own[1]}\n{short}", own[2], f"{own[0]}\n{long}\n{short}"]
    docs = documents(spark, texts)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_each_group):
        docs = stage(spark, docs, "")
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    expected = {1: texts[0], 2: f"{own[1]}\n{short}", 3: texts[2]}  # the copy of the first document goes as a whole
    assert left == {k: (text, len(text)) for k, text in expected.items()}


@pytest.fixture()
def folder(spark, tmp_path):
    rng = random.Random(14)
    good = [" ".join(rng.choices("river stone house garden letter winter music table".split(), k=80)) + "." for _ in range(60)]
    junk = [" ".join(rng.choices("win $$$ click !!! casino free 777".split(), k=80)) for _ in range(60)]  # made up
    item = sentence(rng, 40)
    texts = good + junk + [f"{good[0]} {item}", good[1]]
    rows = [(k, t, "en", "s", len(t), 5, "a", 6, "b") for k, t in enumerate(texts, 1)]
    rows += [(None, good[2], "en", "s", 1, 5, "a", 6, "b"), (900, None, None, None, None, 5, "a", 6, "b"), rows[4]]
    kind = "doc_id long, text string, lang string, source string, n_chars long, _n_dropped int, _gone string, _n_lines int, _bitmap string"
    tables = {
        "documents": spark.createDataFrame(rows, kind),
        "labels": spark.createDataFrame([(k, int(k <= 60), 0) for k in range(1, 121)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_all_stages_on_odd_rows_and_clashing_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = {tuple(r)[5:] for r in docs.collect()}
    work_dir(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and {tuple(r)[5:] for r in docs.collect()} == every, name
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert left == {r["doc_id"] for r in docs.collect()}
    assert None in left and left & set(range(1, 61)) >= set(range(3, 61)) and not left & set(range(61, 122))
    assert 2 in left and 122 not in left


def test_empty_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false" if name == "documents" else "true").coalesce(1).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
