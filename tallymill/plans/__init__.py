"""Batch jobs that compose operators to transform inputs and write outputs."""
