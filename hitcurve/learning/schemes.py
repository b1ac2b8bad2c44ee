"""Three feature schemes for an ablation study of the acoustic and artist features."""

from dataclasses import dataclass

# Maps each model feature to its feature group.
FEATURE_GROUPS = {
    "danceability": "acoustic",
    "energy": "acoustic",
    "speechiness": "acoustic",
    "acousticness": "acoustic",
    "valence": "acoustic",
    "loudness_normalized": "acoustic",
    "instrumentalness_binary": "acoustic",
    "points_total": "history",
    "top50_counts": "artist",
    "artist_points": "artist",
    "popularity": "history",
    "popularity_lag_1": "history",
    "chart_epoch": "time",
    "release_epoch": "time",
    "continent": "artist",
}
NUMERIC_FEATURES = tuple(name for name in FEATURE_GROUPS if name != "continent")


@dataclass(frozen=True)
class FeatureScheme:
    """A set of numeric features, optionally with the one-hot encoded continent."""

    number: int
    numeric: tuple[str, ...]
    with_continent: bool = False


def _features_excluding(group: str) -> tuple[str, ...]:
    return tuple(name for name in NUMERIC_FEATURES if FEATURE_GROUPS[name] != group)


ALL_FEATURES = FeatureScheme(1, NUMERIC_FEATURES, with_continent=True)
WITHOUT_ACOUSTICS = FeatureScheme(2, _features_excluding("acoustic"))
WITHOUT_ARTISTS = FeatureScheme(3, _features_excluding("artist"))
SCHEMES = {
    scheme.number: scheme
    for scheme in (ALL_FEATURES, WITHOUT_ACOUSTICS, WITHOUT_ARTISTS)
}

# Variants of scheme 1 for the point-in-time table (no look-ahead leakage) and the 30-day-horizon table.
POINT_IN_TIME = FeatureScheme(
    1,
    tuple(name.removesuffix("_normalized") for name in NUMERIC_FEATURES),
    with_continent=True,
)
DAYS_AHEAD = FeatureScheme(
    1,
    (
        *(name for name in NUMERIC_FEATURES if FEATURE_GROUPS[name] == "acoustic"),
        *("points_total", "artist_points", "chart_epoch"),
        *("lag_30", "superstar", "top50_songs", "popularity", "time_gap_days"),
    ),
    with_continent=True,
)
