import os

from topicflow import cli


def test_cli_lists_jobs_and_runs_one(spark, data_root, tmp_dir):
    jobs = cli.job_functions()
    assert {"prepare_labelled_posts", "crawl_forum_topics", "tune_topic_classifier", "ingest_pages_stream"} <= set(jobs)
    out = os.path.join(tmp_dir, "out")
    assert cli.main(["label_counts_by_category", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() >= 1
def test_cli_skips_non_table_helpers():
    assert "fixed_model" not in cli.job_functions() and "tuned" not in cli.job_functions()
def test_cli_skips_helpers_needing_more_arguments():
    assert "read_stream" not in cli.job_functions()
