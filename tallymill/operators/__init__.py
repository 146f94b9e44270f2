"""Table-level DataFrame transformations."""
