"""Column expressions shared by every analysis."""
