import random

from pyspark.sql import functions as F

from topicflow.llm.sharding import kd_shards

TABLE = "doc_id long, size long, lang int, shard string"


def test_shards_are_even_and_alike(spark):
    rng = random.Random(13)
    rows = [(i, rng.randint(1, 500), rng.choice([1, 1, 1, 7, None]), "x") for i in range(4000)]
    for shards in (16, 5, 1):
        found = kd_shards(spark.createDataFrame(rows, TABLE), ["doc_id"], F.col("size"), [F.col("lang")], shards).collect()
        assert sorted(r["doc_id"] for r in found) == list(range(4000))
        sizes, slots = [0] * shards, {}
        for r in found:
            sizes[r["shard"]] += r["size"]
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert max(sizes) - min(sizes) <= 2500
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    kinds = {(r["shard"], rows[r["doc_id"]][2]) for r in kd_shards(spark.createDataFrame(rows, TABLE), ["doc_id"], F.col("size"), [F.col("lang")], 16).collect()}
    assert len(kinds) <= 16 + 2 * 3


def test_few_repeated_and_no_rows(spark):
    rows = [(1, 5, 1, "x")] * 3 + [(None, 5, None, "x")]
    found = kd_shards(spark.createDataFrame(rows, TABLE), ["doc_id"], F.col("size"), [F.col("lang")], 4).collect()
    assert len(found) == 4 and {r["shard"] for r in found} == {0, 1, 2, 3}
    assert kd_shards(spark.createDataFrame([], TABLE), ["doc_id"], F.col("size"), [F.col("lang")], 4).collect() == []
