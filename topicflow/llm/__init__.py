"""Preparing text corpora for language-model training: archives, filters, deduplication, chat text, shards, tokens."""
