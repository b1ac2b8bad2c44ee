"""License detection in documents, using patience alignment against license templates."""

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from hitcurve.llm.arrays import distinct, find_sorted, expand_runs
from hitcurve.llm.frames import with_arrow_columns, rebatch_by_bytes
from hitcurve.llm.license_templates import CATEGORIES, COMMON_LICENSES, LicenseTemplate
from hitcurve.llm.patience import align
from hitcurve.llm.words import Words


class LicenseMatch(NamedTuple):
    """A license detected at word offsets ``[start, end)``. ``coverage`` is the fraction of its template matched."""

    license: str
    category: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add columns describing every license occurrence found anywhere in ``text``.

    ``matches`` lists :class:`LicenseMatch` structs in document order. Coverage is the fraction of template words that
    align with the text, ignoring case and punctuation; insertions of up to a quarter of the template don't lower it.
    Overlaps are resolved in favour of the best-scoring match, with ties broken by template order.
    ``license``, ``category`` and ``coverage`` come from the most restrictive match, or are null if there is none.

    Rows are processed independently. Input columns are preserved, except that those four are overwritten. Null or
    empty text has no matches.
    """
    scanner = _LicenseScanner(templates, min_coverage)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return ((scanner.scan(texts),) for texts in rebatch_by_bytes(batches))

    fields = "license: string, category: string, coverage: double, start: bigint, end: bigint"
    scanned = with_arrow_columns(
        docs, "text", scan_batches, f"matches array<struct<{fields}>>"
    )
    ranked = transform(
        "matches",
        lambda m: struct(
            array_position(lit(list(CATEGORIES)), m.category),
            m.coverage,
            m.alias("match"),
        ),
    )
    return scanned.withColumns(
        {name: array_max(ranked)["match"][name] for name in LicenseMatch._fields[:3]}
    )


class _LicenseScanner:
    """Matches texts against templates encoded as word ids. Out-of-vocabulary words are encoded as -1."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = Words.plain(
            pa.array([template.text for template in templates], pa.string())
        )
        if not words.counts.all() or not 0 < min_coverage <= 1:
            raise ValueError(
                "every template needs words, and min_coverage must lie above 0 and up to 1"
            )
        self.templates = list(templates)
        self.vocabulary = distinct(words.hashes())
        self.words, self.counts = self._numbered(words)
        self.key_words, _ = self._numbered(
            Words.plain(pa.array([t.key_words for t in templates], pa.string()))
        )
        self.needed = np.array(
            [
                ceil(round(min_coverage * len(template_words), 9))
                for template_words in self.words
            ]
        )

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the matches for each text. Alignment is skipped when a text has too few of a template's words."""
        words, counts = self._numbered(Words.plain(texts))
        matches_by_row = [[] for _ in words]
        for row, template_idx in np.argwhere(
            (counts > 0) @ self.counts.T.astype(float) >= self.needed
        ):
            matches_by_row[row] += self._matches(words[row], template_idx)
        return [
            _drop_overlapping_matches(scored_matches)
            for scored_matches in matches_by_row
        ]

    def _numbered(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's word ids and the document-term count matrix."""
        word_ids = find_sorted(self.vocabulary, words.hashes())
        counts = np.zeros((len(words.counts), len(self.vocabulary)), np.int32)
        np.add.at(
            counts,
            (expand_runs(words.counts)[0][word_ids >= 0], word_ids[word_ids >= 0]),
            1,
        )
        return np.split(word_ids, words.offsets[1:])[:-1], counts

    def _matches(
        self, words: np.ndarray, template_idx: int
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield ``(score, match)`` pairs for one template. The score is aligned words minus missing words."""
        template = self.templates[template_idx]
        template_words = self.words[template_idx].tolist()
        for start, end in self._regions(words, template_idx):
            aligned = align(words[start:end].tolist(), template_words)
            has_key_words = {template_words[pos] for _, pos in aligned}.issuperset(
                self.key_words[template_idx].tolist()
            )
            if len(aligned) >= self.needed[template_idx] and has_key_words:
                span = start + aligned[0][0], start + aligned[-1][0] + 1
                match = LicenseMatch(
                    template.license,
                    template.category,
                    len(aligned) / len(template_words),
                    *span,
                )
                yield 2 * len(aligned) - len(template_words), match

    def _regions(
        self, words: np.ndarray, template_idx: int
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate regions to align, since a long text as a whole has too few unique words to anchor on.

        Each word that occurs exactly once in the template votes for the start offset that its position implies.
        """
        template_words = self.words[template_idx]
        unique_positions = np.flatnonzero(
            self.counts[template_idx][template_words] == 1
        )
        anchors = unique_positions if len(unique_positions) else np.arange(1)
        position_by_word = np.full(len(self.vocabulary) + 1, -1)
        position_by_word[template_words[anchors]] = anchors
        hits = np.flatnonzero(position_by_word[words] >= 0)
        starts = np.sort(hits - position_by_word[words[hits]])

        window_ends = np.searchsorted(
            starts, starts + len(template_words) // 4 + 1, "right"
        )
        votes = window_ends - np.arange(len(starts))
        candidates = np.flatnonzero(
            votes
            >= max(
                len(anchors) - (len(template_words) - self.needed[template_idx]),
                len(anchors) / 4,
            )
        )
        used = np.zeros(len(starts), bool)
        for first in candidates[np.argsort(-votes[candidates], kind="stable")]:
            if not used[first : window_ends[first]].any():
                used[first : window_ends[first]] = True
                yield max(int(starts[first]), 0), int(
                    starts[window_ends[first] - 1]
                ) + len(template_words)


def _drop_overlapping_matches(
    scored_matches: list[tuple[int, LicenseMatch]],
) -> list[LicenseMatch]:
    """Drop matches that are at least half covered by better ones, and return the rest in document order."""
    covered = np.zeros(max((match.end for _, match in scored_matches), default=0), bool)
    selected = []
    for _, match in sorted(scored_matches, key=lambda entry: -entry[0]):
        if covered[match.start : match.end].mean() < 0.5:
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
