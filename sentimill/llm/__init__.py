"""Preparing text collections for language-model training: deduplication, filters, scores and mixing."""
