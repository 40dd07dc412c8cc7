"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Other columns never affect results, regardless
of their names, and pass through filters unchanged. Null text is treated as an empty string. Nothing
else in the library depends on this package.
"""
