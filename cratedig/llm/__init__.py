"""Operators that prepare text, chat and embedding tables as training data."""
