"""Shared helpers for token counting and encoding: loading tokenizer files and splitting text at token boundaries."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hitcurve.llm.arrays import to_binary_array, text_bytes

# Bytes of text split per batch. Larger batches deduplicate more pieces, but use about ten times their size in memory.
PIECE_BATCH_BYTES = 12 << 20

_MAX_TOKENIZER_BYTES = 64 << 20

# Texts whose tokens change when split, if the tokenizer merges across words or special-cases the start of a text.
_PROBE_TEXTS = (
    *(
        "one of the best",
        "as well as in the end",
        "it is 1 000 (or 2 000) . . . isn't it?",
        "été à la mer 東 京",
    ),
    *("one\nline", "end.\nStart", "a:\n- b\n1\n2", "{\n}\n'd", "東。\n京"),
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def read_tokenizer(path: str | Path) -> bytes:
    """Read a local tokenizer file, raising ``ValueError`` if it is too large to send to every executor."""
    if Path(path).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {_MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_bytes()


class Pieces(NamedTuple):
    """Dictionary-encoded pieces: ``numbers[offsets[t]:offsets[t + 1]]`` are text ``t``'s indices into ``different``."""

    different: pa.LargeStringArray
    numbers: np.ndarray
    offsets: np.ndarray


def split_into_pieces(texts: pa.Array, separators: bytes) -> Pieces:
    """Split texts before each byte in ``separators`` that has a visible character on both sides.

    Tokenizers that pre-tokenize into words start a new word there, so splitting leaves the tokens unchanged and each
    distinct piece only needs to be encoded once. With no separators, each text is one piece. Null is treated as empty.
    """
    data, text_offsets = text_bytes(texts)
    splits = np.zeros(len(data) + 1, bool)
    splits[text_offsets] = True
    if separators:
        is_visible = (data > 0x20) & (data != 0x7F)
        # All non-ASCII whitespace starts with one of these UTF-8 lead bytes, so never split next to such a character.
        two_byte = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero((data >= 0xE1) & (data <= 0xE3))
        is_visible[
            np.concatenate([two_byte, two_byte + 1, three_byte, three_byte + 2])
        ] = False
        can_split = is_visible[:-2] & is_visible[2:] & ~splits[2:-1]
        for separator in separators:
            splits[1:-2] |= can_split & (data[1:-1] == separator)
    splits = np.flatnonzero(splits)
    encoded = to_binary_array(data, splits).view(pa.large_string()).dictionary_encode()
    return Pieces(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(splits, text_offsets),
    )


def detect_safe_separators(tokenize: Callable[[pa.Array, bytes], list]) -> bytes:
    """Return the largest separator set (space and newline, space, or none) that preserves the probe texts' tokens."""
    # Duplicate the probes, since only repeated pieces are guaranteed to be encoded separately.
    probes = pa.array(_PROBE_TEXTS * 2)
    return next(
        (
            separators
            for separators in (b" \n", b" ")
            if tokenize(probes, separators) == tokenize(probes, b"")
        ),
        b"",
    )
