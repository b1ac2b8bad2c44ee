"""Test that preparation tasks that sort wide rows stay bounded in size as the chart grows."""

from hitcurve.features import modelling_table
from hitcurve.operators import clustering
from hitcurve.session import session_settings
from hitcurve.sources.tables import local_table
from hitcurve.workspace import materialize
from tests.samples import make_input_df
from tests.traffic import STEADY_CHART


def test_final_join_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_ROWS_PER_TASK", len(STEADY_CHART) // 9)
    assert (
        modelling_table.prepare(
            make_input_df(spark, STEADY_CHART)
        ).rows.rdd.getNumPartitions()
        == 9
    )


def test_max_partition_bytes_is_lowered_only_for_sorted_scan(spark, monkeypatch):
    conf_key = "spark.sql.files.maxPartitionBytes"
    partition_sizes = {}

    def materialize_spy(df, label):
        partition_sizes[label] = spark.conf.get(conf_key)
        return materialize(df, label)

    monkeypatch.setattr(modelling_table, "materialize", materialize_spy)
    with session_settings(spark, {conf_key: "1g"}):
        modelling_table.prepare(make_input_df(spark, STEADY_CHART[:40]))
    assert partition_sizes.pop("credits") == "24m" and set(
        partition_sizes.values()
    ) == {"1g"}


def test_clustered_join_is_null_safe(spark):
    keys = [("a", None), ("a", ""), (None, None)]
    df = local_table(spark, [*keys, ("b", None)], "song string, title string")
    lookup_df = local_table(
        spark,
        [(*key, n) for n, key in enumerate(keys)],
        "song string, title string, n int",
    )
    joined = clustering.join_lookup_clustered(df, lookup_df, df.columns, 4).collect()
    assert len(joined) == 4 and set(joined) == {
        ("a", None, 0),
        ("a", "", 1),
        (None, None, 2),
        ("b", None, None),
    }
