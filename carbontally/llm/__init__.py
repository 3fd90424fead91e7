"""Operators that turn a raw corpus into training data for language models.

Inputs are DataFrames with ``doc_id`` and ``text`` (or ``page_id``, ``url`` and ``html``). Operators read only those
columns and define their own output columns, so extra columns never conflict. Null text is treated as an empty string.
"""
