"""Preparation of text corpora for language-model training: detection, deduplication, scoring, tokenising, packing."""
