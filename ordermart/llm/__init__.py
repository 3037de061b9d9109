"""Preparation of text corpora for training language models.

Scoring, deduplication, masking, mixing and formatting of documents, pages,
vectors and conversations.  Every operator takes and returns DataFrames;
``queries`` holds one function per job over a folder of tables.
"""
