"""Readers and writers for tables, extracts and models."""
