"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or web pages) and the
ready-made job that applies it to a folder of Parquet tables.  Nothing else in
the library depends on this subpackage.
"""
