"""End-to-end job tests covering outputs, model quality and restart behaviour."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hitcurve.catalog import build_catalog
from hitcurve.cli import main
from hitcurve.definitions import has_sql_definition
from hitcurve.learning import queries, training
from hitcurve.learning.classifiers import STANDARD_MODELS
from hitcurve.learning.schemes import ALL_FEATURES, FEATURE_GROUPS, WITHOUT_ACOUSTICS
from hitcurve.plans import explore
from tests import samples
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.learning_support import mean_auc

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def popularity_auc(folded):
    """Baseline AUC from using only the current month's popularity to predict next month's."""
    return mean_auc(
        folded.rows.select("test_fold", "popularity", "target").toPandas(),
        "popularity",
        "test_fold",
    )


@pytest.fixture(scope="module")
def tiny_chart():
    """A 60-row chart where a song is popular next month if and only if it is currently a hit."""
    days = [f"2022-{month:02d}-10" for month in range(1, 11)]
    songs = [(day, f"s{song}", 10 + 30 * song) for day in days for song in range(6)]
    return [
        samples.make_entry(entry_id, song_id, day, rank)
        for entry_id, (day, song_id, rank) in enumerate(songs)
    ]


@pytest.mark.parametrize(
    "model_name, allowance",
    [("decision_tree", 0.2), ("boosted_short", 0.05), ("logistic", 0)],
)
def test_models_score_all_test_rows_and_meet_auc_threshold(
    folded, popularity_auc, model_name, allowance
):
    scores_df = training.score_holdout(
        folded.outer(ALL_FEATURES), STANDARD_MODELS[model_name]
    )
    test_df = folded.rows.where("test_fold > 0").select(
        "entry_id", "test_fold", "target"
    )
    assert_same_rows(
        scores_df.select("entry_id", "fold", "target").collect(), test_df.collect()
    )
    assert mean_auc(scores_df.toPandas(), "score") >= popularity_auc - allowance


@pytest.mark.parametrize("time_ordered", [False, True])
def test_inner_splits_cover_exactly_the_outer_training_rows(folded, time_ordered):
    examples = folded.inner(WITHOUT_ACOUSTICS, [3], time_ordered)
    sorted_pdf = (
        folded.rows.select("chart_date", "entry_id")
        .toPandas()
        .sort_values(["chart_date", "entry_id"])
    )
    pdf = examples.rows.toPandas().merge(
        sorted_pdf.assign(row_position=range(len(sorted_pdf)))
    )
    assert sorted(pdf.row_position) == list(
        range(folded.rows.where("test_fold < 3").count())
    )
    for split in examples.splits:
        train_idx, test_idx = (
            pdf.row_position[pdf.block.isin(blocks)]
            for blocks in (split.train, [split.test])
        )
        if time_ordered:
            assert (train_idx.max() + 1, len(train_idx), len(test_idx)) == (
                test_idx.min(),
                test_idx.min(),
                len(pdf) // 6,
            )
        else:
            assert sorted([*train_idx, *test_idx]) == sorted(pdf.row_position)


def test_constant_features_have_zero_importance(spark, tiny_chart, tmp_path):
    data_dir = samples.write_data_folder(tmp_path, chart_entries=tiny_chart)
    ranking = queries.random_forest_importance(spark, data_dir).collect()
    assert {row.feature: row.feature_group for row in ranking} == FEATURE_GROUPS
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    non_constant_features = {
        "points_total",
        "popularity",
        "popularity_lag_1",
        "chart_epoch",
    }
    assert {row.feature for row in ranking if row.importance} <= non_constant_features
    sorted_by_rank = sorted(ranking, key=lambda row: row.place)
    assert sorted_by_rank == sorted(
        ranking, key=lambda row: (-row.importance, row.feature)
    )


def test_exploration_output_matches_individual_queries(spark, small_dir, tmp_path):
    explore.explore_chart(spark, small_dir, str(tmp_path))
    output_tables = {path.name for path in tmp_path.iterdir()} - {
        "prepared",
        "headline_figures",
    }
    assert len(output_tables) == 27 and output_tables <= set(build_catalog())
    for name in filter(has_sql_definition, output_tables):
        assert_matches_definition(
            spark.read.parquet(f"{tmp_path}/{name}"), name, small_dir
        )


def test_cli_prepares_trains_and_runs_queries(spark, small_dir, tmp_path, capsys):
    main(
        [
            "prepare",
            f"{small_dir}/chart_entries.parquet",
            str(tmp_path),
            "--cutoff",
            "2017-01-01",
        ]
    )
    assert (
        spark.read.csv(f"{tmp_path}/prepared", header=True)
        .where(col("superstar") == "true")
        .isEmpty()
    )
    main(
        [
            "train",
            f"{tmp_path}/prepared",
            str(tmp_path),
            "--scheme",
            "2",
            "--models",
            "naive_bayes",
            "--by-days",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/model_report")
        .where("train_to < test_from")
        .count()
        == 5
    )
    main(["run", "top_appearances", small_dir, "--save", f"{tmp_path}/top"])
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/top"), "top_appearances", small_dir
    )
    capsys.readouterr()
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        build_catalog()
    )
