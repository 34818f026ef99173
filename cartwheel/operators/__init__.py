"""Operators: DataFrame-to-DataFrame analytics on cleaned events, user summaries and requests."""
