"""Preparing text corpora for language-model training: cleaning,
deduplication, quality scoring, mixing, tokenising and packing."""
