"""Preparing text and vectors for training language models: scoring,
deduplication, mixing, packing and search over whole tables."""
