"""Diagnostics for many monthly time series in parallel.

The chart is first resampled to one row per series and month. Series length is then bounded by the number of calendar
months, regardless of the input row count, and the work is parallelized across series.
"""
