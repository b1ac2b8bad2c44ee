"""Test chart runs and survival curves against hand-computed results."""

from datetime import date, timedelta

import pytest

from hitcurve.explore.retention import chart_runs, survival_curve
from hitcurve.sources.tables import local_table


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def make_chart(spark, **day_offsets_by_song):
    rows = [
        (song_id, day(offset))
        for song_id, offsets in day_offsets_by_song.items()
        for offset in offsets
    ]
    schema = "entry_id bigint, song_id string, chart_date date, chart_rank int"
    return local_table(
        spark, [(entry_id, *row, 10) for entry_id, row in enumerate(rows)], schema
    )


def test_date_gap_starts_new_run_but_duplicate_date_does_not(spark):
    assert sorted(chart_runs(make_chart(spark, a=[0, 1, 1, 3, 10, 11])).collect()) == [
        ("a", 1, day(0), day(1), 2, 10, None),
        ("a", 2, day(3), day(3), 1, 10, 1),
        ("a", 3, day(10), day(11), 2, 10, 6),
    ]


def test_songs_still_charting_are_right_censored(spark):
    curve = sorted(
        survival_curve(
            make_chart(spark, a=[0], b=[98, 100], c=[0, 5], d=[0, 100])
        ).collect()
    )
    assert [row[1:5] for row in curve] == [
        (0, 1, 0, 4),
        (2, 0, 1, 3),
        (5, 1, 0, 2),
        (100, 0, 1, 1),
    ]
    assert [row.survival for row in curve] == pytest.approx(
        [3 / 4, 3 / 4, 3 / 8, 3 / 8]
    )
