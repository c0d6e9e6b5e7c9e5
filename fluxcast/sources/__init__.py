"""Readers and writers: declared table schemas, locale CSV, prediction export, meta features."""
