"""Run one job from the command line and write its result.

    python -m topicflow.cli JOB DATA_DIR OUT_DIR [--format parquet]
    spark-submit --py-files topicflow.zip topicflow/cli.py JOB DATA_DIR OUT_DIR

JOB is the name of a job function in ``topicflow.plans`` or ``topicflow.streaming.jobs``
(for example ``prepare_labelled_posts``, ``crawl_forum_topics``, ``tune_topic_classifier``).
The job reads the tables of DATA_DIR; its result is written to OUT_DIR.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from topicflow.plans import corpus, crawl, items, topic_files, training
from topicflow.streaming import jobs as streams

MODULES = (topic_files, items, crawl, training, corpus, streams)


def job_functions() -> dict:
    """Public functions of the job modules taking (spark, data_dir, ...) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_table = sig.return_annotation in ("DataFrame", DataFrame)
            params = list(sig.parameters.values())
            defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and returns_table and defaulted:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = job_functions()
    parser = argparse.ArgumentParser(prog="topicflow", description="Run one topicflow job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"topicflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
