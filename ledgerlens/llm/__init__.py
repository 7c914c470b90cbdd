"""Operators that prepare text corpora for training language models: filtering, deduplication, mixing and packing."""
