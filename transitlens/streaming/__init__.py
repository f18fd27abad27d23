"""Continuous jobs: captured arrivals responses profiled as they arrive."""
