import os

from topicflow.session import fresh_path, path_committed, work_dir, write_table


def test_work_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(configured.rstrip("/") + "/x-")


def test_written_tables_are_committed_and_read_back(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    assert not path_committed(spark, path)
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    back = write_table(df, path)
    assert path_committed(spark, path)
    assert back.schema == df.schema and sorted(map(tuple, back.collect())) == [(1, "a"), (2, None)]
