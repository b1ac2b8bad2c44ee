"""Generic DataFrame operators with no chart-specific logic.

They are designed for skewed data, where a single key may account for a large share of the rows.
"""
