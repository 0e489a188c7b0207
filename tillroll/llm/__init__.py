"""Preparing text corpora for language-model training: extraction, language, deduplication, mixing, packing."""
