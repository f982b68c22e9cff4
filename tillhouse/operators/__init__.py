"""Skew-tolerant DataFrame transforms for tables dominated by a single key or row."""
