"""Readers and writers: tables, the ingest topic and vector literals."""
