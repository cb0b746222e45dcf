"""Metric builders, one function per metric, grouped by theme."""
