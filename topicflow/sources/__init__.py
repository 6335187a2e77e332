"""Readers and writers: typed tables, topic-file lines, XML item feeds and topic documents."""
