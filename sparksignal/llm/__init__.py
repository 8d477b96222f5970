"""Operators that prepare a text corpus for training language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Operators that return input rows preserve all
input columns, regardless of name, except that a result column replaces an input column of the same name.
"""
