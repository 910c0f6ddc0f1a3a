"""Prepare text corpora for language model training: filtering, scanning, deduplication and mixing."""
