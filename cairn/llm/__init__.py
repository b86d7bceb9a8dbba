"""Preparing text corpora for training language models: filtering, language
identification, deduplication, tokenization, packing, archives and vector search.

Each module holds one operator that takes DataFrames and returns DataFrames, and the
jobs that apply it to the tables under a folder."""
