"""Executor-side kernels for the text operators, each processing one bounded batch at a time."""
