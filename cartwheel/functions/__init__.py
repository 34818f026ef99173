"""Scalar column expressions: time, labels, parsing, RFM scoring and formatting."""
