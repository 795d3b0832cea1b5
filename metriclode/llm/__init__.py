"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames, and :mod:`metriclode.llm.jobs` applies them to a data
directory. Documents are never split or truncated, so a task needs enough memory for several copies
of the longest one.
"""
