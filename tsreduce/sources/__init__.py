"""Readers of landed tables and files, clean ingest steps and file writers."""
