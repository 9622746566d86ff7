"""Readers and writers: staged tables, delimited files and stored tables."""
