"""Operators that prepare text for training language models: filters, deduplication, scans, mixing and packing."""
