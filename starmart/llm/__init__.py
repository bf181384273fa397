"""Corpus preparation for language-model training: quality, duplicates, leaks, mixing, tokens."""
