"""Preparation of language-model training text: cleaning, deduplication, scanning and mixing.

Operators take a DataFrame of documents (``doc_id``, ``text``, ``source`` and
any further columns) and return DataFrames; ``jobs`` applies them to a table
folder with production settings.
"""
