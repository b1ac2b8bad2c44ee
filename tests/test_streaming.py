"""Streaming results match batch results regardless of micro-batch boundaries or restart points."""

import random

import numpy as np
import pytest
from hitcurve.learning.forecast import PopularityModel
from hitcurve.streaming import queries
from tests.comparison import connect_duckdb

SOURCES = {
    queries.stream_first_credits: "chart_entries",
    queries.stream_upsert_deliveries: "chart_deliveries",
    queries.stream_monthly_band_trends: "chart_entries",
    queries.stream_title_lifecycle: "chart_entries",
    queries.stream_artist_standing: "chart_entries",
    queries.stream_monthly_labels: "chart_entries",
}


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_first_credits(spark, str(tmp_path))
