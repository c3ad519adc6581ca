"""Operators that prepare a text corpus for training language models.

Conversation and embedding operators document their own contracts. Every other operator takes a DataFrame with
``doc_id`` and ``text`` columns and, unless its docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and reports have one row per input row, including duplicates;
- extra columns may have any name: reports omit them, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema;
- a task holds all words of a document in memory at once, so it needs tens of times the size of the longest text.
"""
