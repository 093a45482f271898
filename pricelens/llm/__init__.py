"""Corpus preparation for language-model training: search, deduplication, packing,
tokenisation, extraction and filtering of documents, pages and embeddings.

Each module holds one operator on DataFrames; :mod:`pricelens.llm.jobs` applies
them to the tables of a folder.
"""
