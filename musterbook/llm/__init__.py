"""Operators that turn a table of documents into training data for language models.

Operators read the ``doc_id`` and ``text`` columns. Other columns may have any name: they are
ignored by operators that profile documents and passed through by those that filter or transform
them. Rows with the same ``doc_id`` and ``text`` are considered duplicate rows. Multi-pass operators
scan their input more than once, so it should be a materialized table.

Nothing outside this package depends on it.
"""
