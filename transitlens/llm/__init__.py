"""Operators that prepare text for training language models: duplicates, filters, mixing, scoring, packing."""
