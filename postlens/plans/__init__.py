"""Runnable jobs: read a folder of tables, run an analysis, write its outputs."""
