"""Data quality checks for the models, and audits of raw trips and source files."""
