"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Per-document operators add columns to the input, overwriting existing columns of the same name.
Cross-document operators return a separate table. Nothing else in Starflow imports this package.
"""
