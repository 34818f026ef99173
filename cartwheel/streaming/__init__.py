"""Structured Streaming: continuous ingest of delivered log files and live figures."""
