"""Operators that prepare text, pages and vectors as training data, one module each."""
