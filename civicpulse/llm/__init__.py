"""Corpus preparation for language-model training: mixing, scoring, deduplication, encoding.

Each module holds one operator with its own interface; ``jobs`` applies them to the
stored corpus tables with production parameters.
"""
