"""Prepare a text corpus for training a language model: label, scan, deduplicate, mix and encode.

Documents are rows with an integer ``doc_id`` and a string ``text``. See README.md in this package
for the operators and their shared conventions.
"""
