"""Readers and writers for tables, text files and saved models."""
