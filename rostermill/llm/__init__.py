"""Preparation of language-model training data: archives, filtering, deduplication, tokens, packing."""
