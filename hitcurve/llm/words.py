"""Vectorized tokenization and n-gram hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitcurve.llm.arrays import (
    to_binary_array,
    distinct,
    lengths_to_offsets,
    mix64,
    text_bytes,
    expand_runs,
)

# Spark regex patterns for words and delimiters, matching the tokenization of Words.spaced.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Odd multipliers for two independent polynomial hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``k`` is ``data[starts[k]:ends[k]]``. Text ``t`` spans the word indices ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        data, byte_offsets = text_bytes(texts)
        return cls._marked(
            data, byte_offsets, (data != 0x20) & ~_between(data, 0x09, 0x0D)
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase words without punctuation, so that matching ignores typography."""
        data, byte_offsets = text_bytes(pc.utf8_lower(texts))
        word_mask = (
            (data >= 0x80)
            | _between(data, ord("a"), ord("z"))
            | _between(data, ord("0"), ord("9"))
        )
        # Exclude non-ASCII whitespace and punctuation: U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
        two_byte_idx = np.flatnonzero(data == 0xC2)
        three_byte_idx = np.flatnonzero(_between(data, 0xE2, 0xE3))
        three_byte_idx = three_byte_idx[
            np.isin(
                data[three_byte_idx].astype(int) << 8 | data[three_byte_idx + 1],
                (0xE280, 0xE281, 0xE380),
            )
        ]
        word_mask[
            np.concatenate(
                [
                    two_byte_idx,
                    two_byte_idx + 1,
                    three_byte_idx,
                    three_byte_idx + 1,
                    three_byte_idx + 2,
                ]
            )
        ] = False
        return cls._marked(data, byte_offsets, word_mask)

    @classmethod
    def _marked(
        cls, data: np.ndarray, byte_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs. Two words share an ID if and only if they are equal."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return (
            words_and_gaps.take(np.arange(len(self.starts)) * 2)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes. Hashes are stable across batches."""
        lengths = np.minimum(self.ends - self.starts, max_bytes or len(self.data))
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        word_idx, chunk_idx = expand_runs((lengths - 1) // 8)
        chunk_offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(chunks ^ mix64(chunk_offsets)))
        return mix64(hashes + lengths.view(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and batch-level first word index of each sliding window of ``size`` words in a text."""
        text_idx, positions = expand_runs(np.maximum(self.counts - size + 1, 0))
        return text_idx, self.offsets[text_idx] + positions

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in text order, and each text's offsets into them.

        A text with fewer than ``size`` words yields one shingle of all its words. A text with no words yields none.
        """
        counts = self.counts
        shingle_counts = np.maximum(counts - size + 1, counts > 0)
        text_idx, positions = expand_runs(shingle_counts)
        hashes = span_hashes(
            self.hashes(),
            self.offsets[text_idx] + positions,
            np.minimum(counts, size)[text_idx],
        )
        return hashes, lengths_to_offsets(shingle_counts)

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        hashes, offsets = self.shingles(size)
        return [
            distinct(hashes[start:end]) for start, end in pairwise(offsets.tolist())
        ]


def span_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    length: int | np.ndarray,
    base: int = FIRST_BASE,
) -> np.ndarray:
    """Compute the polynomial rolling hash of ``length`` word hashes from each start index, using prefix sums."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(base, len(hashes)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + length] - prefix_sums[starts])
        * _powers(pow(base, -1, 2**64), len(hashes))[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)
