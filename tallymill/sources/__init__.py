"""Readers for tables and raw source files, and writers for job output."""
