"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row, including duplicates, gets its own result, and empty input gives empty output;
- other columns never affect the result, and are overwritten if they share an output column's name.

``queries`` applies each operator to the tables in a data directory.
"""
