"""Readers and writers: stored tables, raw results files and fixture pages."""
