"""Short, runnable examples of common dataset operations.

The library does not wrap operations that take a single Spark call; these recipes use Spark directly.
"""
