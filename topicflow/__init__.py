"""topicflow: turn stored forum pages into a labelled topic corpus and train topic classifiers, on Spark.

Subpackages:

- ``functions``: Column expressions (text cleaning, tags, labels, tokens, URLs, dates).
- ``sources``: typed table readers, topic-file line parsing, XML feeds and topic documents.
- ``operators``: DataFrame-to-DataFrame building blocks (crawl, ids, splits, metrics, models).
- ``plans``: whole jobs that read the tables of a data folder and return a result DataFrame.
- ``streaming``: Structured Streaming versions of the ingest, scoring and counting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
