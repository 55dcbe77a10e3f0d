"""Operators that prepare a text corpus for training a language model.

Each takes documents with `doc_id` and `text` columns. Nothing else in the library depends on them.
"""
