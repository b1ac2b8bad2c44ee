"""Tests for the hitcurve library."""
