"""Preparing training text: deduplication, filtering, scoring, redaction, tokens and packing.

Each module holds one operator on DataFrames of documents, pages or vectors.
``jobs`` applies them to the tables of a folder. Work on texts runs on Arrow
batches with numpy; Spark distributes, shuffles and joins.
"""
