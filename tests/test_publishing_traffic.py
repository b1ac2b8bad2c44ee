"""Test the intermediate tables written when publishing a model for streaming scoring."""

import pytest

from hitcurve.session import session_settings
from hitcurve.streaming.scoring import is_published, publish_model
from tests.samples import make_input_df
from tests.traffic import STEADY_CHART


@pytest.mark.slow
def test_publish_model_prunes_unused_columns_from_prepared_table(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/shared"}):
            publish_model(make_input_df(spark, STEADY_CHART), f"{tmp_path}/model")
    assert is_published(spark, f"{tmp_path}/model")
    column_sets = [
        set(spark.read.parquet(str(path)).columns)
        for path in tmp_path.glob("shared/hitcurve-*/*")
    ]
    (prepared_columns,) = (
        columns for columns in column_sets if {"entry_id", "popularity"} <= columns
    )
    assert not prepared_columns & {
        "chart_rank",
        "continent_flags",
        "month_label",
        "popularity_lag_3",
    }
