"""Load, model, validate and stream taxi trip data with PySpark."""

__version__ = "0.1.0"
