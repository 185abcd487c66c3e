"""Readers and writers: files, catalog tables, databases and shared scratch space."""
