from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from topicflow.operators.sequence import assign_ids, running_sum


def test_ids_match_brute_force_under_any_partitioning(spark):
    rows = [(f"f{i % 3}", i, i % 7 != 0) for i in range(500)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, ok boolean")
    expected = {
        (r.file_name, r.line_no): r.id
        for r in df.filter("ok")
        .withColumn("id", F.row_number().over(Window.orderBy("file_name", "line_no")))
        .collect()
    }
    for parts in (1, 3, 17):
        got = assign_ids(df.repartition(parts), ["file_name", "line_no"], eligible=F.col("ok"), num_partitions=5)
        ids = {(r.file_name, r.line_no): r.id for r in got.collect()}
        assert {k: v for k, v in ids.items() if v is not None} == expected
        assert sum(v is None for v in ids.values()) == sum(1 for r in rows if not r[2])


def test_running_sum_matches_cumsum(spark):
    rows = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = {r.k: r.cum_v for r in running_sum(df, ["k"], ["v"], num_partitions=4).collect()}
    total = 0
    for k, v in rows:
        total += v
        assert got[k] == total


def test_top_k_per_group(spark):
    from topicflow.operators.ranking import top_k_per_group

    rows = [(g, f"t{i}", (i * 31 + g * 7) % 23) for g in range(3) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, item string, c long")
    order = [F.desc("c"), F.asc("item")]
    got = top_k_per_group(df, ["g"], order, 7)
    expected = []
    for g in range(3):
        best = sorted((-c, item) for group, item, c in rows if group == g)[:7]
        expected += [(g, k + 1, item, -c) for k, (c, item) in enumerate(best)]
    assert sorted(map(tuple, got.select("g", "rank", "item", "c").collect())) == expected


@settings(max_examples=4, deadline=None)
@given(
    st.sets(st.tuples(st.sampled_from(["a", "b", "é", "Z"]), st.integers(0, 10**6)), min_size=1, max_size=300),
    st.integers(1, 9),
    st.integers(1, 6),
)
def test_ids_random_inputs(spark, keys, parts, ranges):
    rows = [(f, n, (n + len(f)) % 4 != 0) for f, n in keys]
    df = spark.createDataFrame(rows, "f string, n long, ok boolean").repartition(parts)
    got = {(r.f, r.n): r.id for r in assign_ids(df, ["f", "n"], eligible=F.col("ok"), num_partitions=ranges).collect()}
    eligible = sorted(((f.encode("utf-8"), n), (f, n)) for f, n, ok in rows if ok)
    expected = {key: i + 1 for i, (_, key) in enumerate(eligible)}
    expected.update({(f, n): None for f, n, ok in rows if not ok})
    assert got == expected
