"""Idempotent jobs that ingest trip data into tables, a data lake or a database."""
