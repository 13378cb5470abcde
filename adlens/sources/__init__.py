"""Schemas, table reading, CSV loading and export, and committed storage."""
