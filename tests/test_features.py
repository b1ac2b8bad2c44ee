"""Tests for feature preparation on charts small enough to verify by hand."""

from datetime import date

from hitcurve.features import artists, popularity
from hitcurve.features.credits import build_song_days
from hitcurve.features.modelling_table import prepare, prepare_by_month
from hitcurve.features.rules import FeatureRules
from tests.comparison import assert_same_rows
from tests.samples import make_entry, make_input_df


def three_songs():
    alpha = {
        "title": "Alpha",
        "artists": "A, B",
        "loudness": -5.0,
        "instrumentalness": 0.0,
    }
    beta = {
        "title": "Beta",
        "artists": "C",
        "artist": "C",
        "loudness": -10.0,
        "continent": "Asia",
    }
    gamma = {
        "title": "Gamma",
        "artists": "B",
        "artist": "B",
        "loudness": -15.0,
        "instrumentalness": 0.0,
    }
    return [
        make_entry(1, "s1", "2023-03-30", 3, artist="A", points_share=99.0, **alpha),
        make_entry(2, "s1", "2023-03-30", 3, artist="B", points_share=99.0, **alpha),
        make_entry(3, "s1", "2023-03-30", 3, artist="A", points_share=99.0, **alpha),
        make_entry(4, "s1", "2023-04-02", 60, artist="A", points_share=70.5, **alpha),
        make_entry(5, "s1", "2023-04-02", 60, artist="B", points_share=70.5, **alpha),
        make_entry(6, "s2", "2023-04-02", 50, **beta),
        make_entry(7, "s2", "2023-05-31", 5, **beta),
        make_entry(8, "s3", "2023-05-31", 120, continent=None, **gamma),
    ]


def test_builds_modelling_table_for_three_songs(spark):
    features_df, continents = prepare(make_input_df(spark, three_songs()))
    assert continents == ["Asia", "Europe"]
    columns = [
        "entry_id",
        "superstar",
        "top50_counts",
        "artist_points",
        "popularity",
        "popularity_lag_1",
        "target",
    ]
    columns += [
        "loudness_normalized",
        "instrumentalness_binary",
        "continent_flags",
        "chart_epoch",
    ]
    assert_same_rows(
        features_df.select(columns).collect(),
        [
            (1, True, 2, 350.4, 1, 0, 1, 1.0, 0, [False, True], 1680134400),
            (4, True, 2, 350.4, 1, 1, 0, 1.0, 0, [False, True], 1680393600),
            (6, False, 1, 347.0, 1, 0, 1, 0.5, 1, [True, False], 1680393600),
            (7, False, 1, 347.0, 1, 1, 0, 0.5, 1, [True, False], 1685491200),
            (8, True, 1, 81.0, 0, 0, 0, 0.0, 0, [False, False], 1685491200),
        ],
    )


def test_artist_stats_include_boundary_date_when_cutoff_is_advanced(spark):
    stats_df = artists.compute_artist_stats(
        make_input_df(spark, three_songs()), FeatureRules(cutoff=date(2023, 6, 1))
    )
    assert_same_rows(
        stats_df.collect(), [("A", True, 2, 1), ("B", True, 1, 1), ("C", True, 2, 1)]
    )


def test_multi_artist_value_is_superstar_only_if_a_listed_artist_is(spark):
    ranks = {"A": 1, "X, A": 90, "X, Y": 1, "X,A": 90, "X,  A": 90, None: 1}
    chart = make_input_df(
        spark,
        [
            make_entry(i, rank=rank, artist=artist)
            for i, (artist, rank) in enumerate(ranks.items())
        ],
    )
    assert {
        row.artist
        for row in artists.with_artist_stats(chart, chart).filter("superstar").collect()
    } == {"A", "X, A"}


def test_drops_title_that_appears_only_on_a_duplicate_credit(spark):
    chart = [
        make_entry(1, title="First"),
        make_entry(2, title="Repeat"),
        make_entry(3, title="Second", artist="Bo"),
    ]
    assert {
        row.title for row in build_song_days(make_input_df(spark, chart)).collect()
    } == {"First", "Second"}


def test_last_entry_determines_monthly_popularity_and_lags_cross_year_boundary(spark):
    chart = [
        make_entry(1, day="2022-12-30", title="Flop"),
        make_entry(2, day="2022-12-01", rank=1, title="Hit"),
        make_entry(3, day="2023-01-05", title="Flop"),
    ]
    monthly_df = popularity.with_popularity(
        popularity.aggregate_song_months(
            build_song_days(make_input_df(spark, chart), "points_total")
        )
    )
    assert_same_rows(
        popularity.month_lags(monthly_df).collect(),
        [
            ("s1", date(2022, 12, 1), 1, 0, 0, 0, 0),
            ("s1", date(2023, 1, 1), 0, 1, 0, 0, 0),
        ],
    )


def test_prepare_by_month_recomputes_popularity_and_excludes_last_month(spark):
    features_df = prepare_by_month(make_input_df(spark, three_songs())).select(
        "entry_id", "popularity", "popularity_lag_1", "target"
    )
    assert_same_rows(features_df.collect(), [(1, 1, 0, 0), (4, 0, 1, 0), (6, 1, 0, 1)])
