"""Exploratory analysis: the summary tables for every figure in a chart study."""
