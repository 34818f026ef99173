"""Operators that prepare text, web pages and embeddings as training data.

Nothing else in the library imports this package.  Each module holds one operator
that takes and returns DataFrames; :mod:`cartwheel.llm.jobs` applies them to the
stored tables.
"""
