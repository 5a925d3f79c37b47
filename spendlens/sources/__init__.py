"""Readers and writers: landed feed rows, delimited text, and year-partitioned tables."""
