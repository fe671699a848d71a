"""Slow, plain-Python reference implementations of every job. They share no code or key algorithms with the library."""
