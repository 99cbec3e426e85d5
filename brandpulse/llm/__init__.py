"""Preparing text corpora for training language models: deduplication, filtering, scoring, encoding."""
