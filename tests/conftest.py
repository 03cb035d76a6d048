"""Fixtures for the test suite (defined in helpers.py so other suites can reuse them)."""

from helpers import odd, sf001, sf01, spark

__all__ = ["odd", "sf001", "sf01", "spark"]
