"""Analytical reports on raw trips, the marts and the product catalogue."""
