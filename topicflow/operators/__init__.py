"""DataFrame-to-DataFrame building blocks of the corpus and training jobs."""
