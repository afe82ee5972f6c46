"""Preparation of text corpora for training language models: cleaning, filtering, deduplication, packing."""
