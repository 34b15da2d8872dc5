"""Readers, parsers and writers for rating files, logs, tables and stored models."""
