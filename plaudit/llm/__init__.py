"""LLM training data preparation: filtering, deduplication, search, tokenization, packing and archives.

Nothing else in the library imports this package.
"""
