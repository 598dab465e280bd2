"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even if its id is null or duplicated, so empty input produces empty output;
- other columns are ignored, regardless of their names. Filters pass them through unchanged.
"""
