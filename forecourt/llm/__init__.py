"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only their documented
columns, so extra columns can have any name. Nothing else in the library depends on this package.
"""
