"""Readers and writers: the raw stop export, the stored model tables, captured responses and run logs."""
