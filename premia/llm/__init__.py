"""Operators that prepare training text: cleaning, deduplication, mixing, encoding."""
