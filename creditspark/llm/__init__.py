"""Operators that turn a raw text corpus into training data, and the vector searches beside them."""
