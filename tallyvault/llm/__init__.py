"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Other columns may have any name and
are ignored. Null text is treated as empty, text is never truncated, and empty input produces empty output.
The `jobs` module applies the operators to stored tables.
"""
