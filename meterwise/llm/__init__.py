"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to whole tables with production settings.
"""
