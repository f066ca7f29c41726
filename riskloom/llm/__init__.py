"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with `doc_id` and `text` columns; extra columns are allowed. Nothing else in
the library depends on this subpackage.
"""
