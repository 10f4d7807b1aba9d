"""Preparing text for training language models: cleaning, deduplication, scoring and packing."""
