"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, tokenize.

Operators read only their documented columns, usually ``doc_id`` and ``text``.
Functions that filter documents preserve all input columns, regardless of their names.
"""
