"""Synthetic tables of any size and fault injection for load and data-quality tests.

The same seed produces the same rows, regardless of partitioning.
"""
