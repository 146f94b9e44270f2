"""Readers and writers for files, stored tables, databases and search indexes."""
