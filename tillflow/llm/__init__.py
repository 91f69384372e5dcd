"""Preparing text corpora for language-model training: quality, duplicates, mixing, token files and packing."""
