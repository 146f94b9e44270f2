"""Models trained on transaction data."""
