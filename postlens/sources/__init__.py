"""Readers for tables, feeds and word lists, and file sinks."""
