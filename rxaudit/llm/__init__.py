"""Preparing text corpora for language-model training: filters, duplicates, mixing, encoding, search."""
