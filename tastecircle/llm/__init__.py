"""Preparation of text corpora for training: cleaning, deduplication, sharding, encoding."""
