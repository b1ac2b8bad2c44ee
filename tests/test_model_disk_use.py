"""Test the write amplification and compression of the model queries."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from hitcurve.catalog import build_catalog
from hitcurve.features.modelling_table import prepare
from hitcurve.learning.examples import materialize_features
from tests import samples
from tests.traffic import STEADY_CHART, count_written_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write STEADY_CHART to a data directory, with every other song made popular."""
    rows = [
        row | {"points_total": 200 if row["entry_id"] % 2 else 20}
        for row in STEADY_CHART
    ]
    return samples.write_data_folder(
        tmp_path_factory.mktemp("steady"), chart_entries=rows
    )


def count_copies_written(spark, query_name, data_dir):
    """Return rows written per input row. Two copies are required: deduplicated credits and features."""
    return count_written_rows(
        spark, lambda: build_catalog()[query_name](spark, data_dir).collect()
    ) / len(STEADY_CHART)


def column_chunks(table_dir):
    footers = [pq.read_metadata(path) for path in table_dir.glob("*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]


def test_feature_vectors_use_zstd_without_dictionary_encoding(
    spark, data_dir, tmp_path
):
    build_catalog()["standardized_features"](spark, data_dir, str(tmp_path))
    chunks = column_chunks(tmp_path / "feature_vectors")
    assert {(chunk.compression, chunk.has_dictionary_page) for chunk in chunks} == {
        ("ZSTD", False)
    }
    vectors = spark.read.parquet(f"{tmp_path}/feature_vectors").collect()
    assert [tuple(map(len, row[2:])) for row in vectors] == [(15, 7, 12)] * len(
        STEADY_CHART
    )


def test_large_intermediate_tables_use_zstd_without_changing_session_codec(spark):
    prepared_df = prepare(samples.make_input_df(spark, STEADY_CHART)).rows
    files = [*prepared_df.inputFiles(), *materialize_features(prepared_df).inputFiles()]
    table_dirs = {Path(urlparse(file).path).parent for file in files}
    assert {table_dir.name.rpartition("-")[0] for table_dir in table_dirs} == {
        "credits",
        "song-months",
        "features",
    }
    assert {
        chunk.compression
        for table_dir in table_dirs
        for chunk in column_chunks(table_dir)
    } == {"ZSTD"}
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"


@pytest.mark.parametrize(
    "name", ["logistic_coefficients", "logistic_scores", "naive_bayes_scores"]
)
def test_all_folds_share_one_feature_table(spark, data_dir, name):
    assert 2 <= count_copies_written(spark, name, data_dir) < 2.3


def test_multi_step_forecast_does_not_copy_training_rows(spark, data_dir):
    assert 2 <= count_copies_written(spark, "forecast_months_ahead", data_dir) < 2.3


def test_next_month_forecast_does_not_copy_training_rows(spark, data_dir):
    assert 2 <= count_copies_written(spark, "forecast_next_month", data_dir) < 2.3
