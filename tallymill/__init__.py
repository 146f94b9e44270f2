"""Spark jobs that validate, clean, merge and analyse transactions, title lists, users and feeds."""

__version__ = "0.1.0"
