"""Preparing text corpora for language-model training: filters, deduplication, scoring and mixing.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ...); ``jobs`` runs
them over the tables of an input folder. Nothing else in the library depends on this package.
"""
