"""Thresholds used in feature preparation."""

from dataclasses import dataclass
from datetime import date

from hitcurve.functions.ranks import HIT_RANK, POPULAR_POINTS, STAR_RANK


@dataclass(frozen=True)
class FeatureRules:
    """Thresholds for labelling artists as stars, rows as hits and titles as popular.

    Artist stats include only chart dates strictly before ``cutoff``.
    """

    cutoff: date = date(2023, 5, 31)
    star_rank: int = STAR_RANK
    hit_rank: int = HIT_RANK
    popular_points: int = POPULAR_POINTS


STANDARD_RULES = FeatureRules()
TOP_TEN_RULES = FeatureRules(star_rank=10)
