"""Token counting with each tokenizer's native library, processing Arrow batches and returning only the counts."""

import os
from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from hitcurve.llm.arrays import (
    balanced_slices,
    byte_lengths,
    to_binary_array,
    lengths_to_offsets,
    text_bytes,
)
from hitcurve.llm.frames import with_arrow_columns, rebatch_by_bytes
from hitcurve.llm.pieces import (
    PIECE_BATCH_BYTES,
    split_into_pieces,
    read_tokenizer,
    detect_safe_separators,
)

# Common split pattern for byte-level tokenizers. A tiktoken ranks file doesn't include its own pattern.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Encodings use on the order of 100 times the memory of the input text, so encode in small batches.
_ENCODE_BYTES = 8 << 10
_RUN_PIECES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    batch_bytes: int = PIECE_BATCH_BYTES,
    split_pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text``, without BOS/EOS tokens, truncation or padding.

    ``tokenizer_file`` is a tokenizers (``.json``), SentencePiece (``.model``) or tiktoken ranks (``.tiktoken``) file,
    and is only needed on the driver. Special tokens in the text follow the library's default handling. Ranks files
    have no special tokens and use ``split_pattern`` for pre-tokenization.

    Texts are processed in batches of about ``batch_bytes`` and split at safe boundaries, so long texts are encoded
    in chunks and repeated pieces only once. Texts are encoded whole if splitting would change the tokenizer's counts.

    All rows and columns are preserved, except that the two output columns are overwritten. Null text counts as empty.
    """
    kind = Path(tokenizer_file).suffix
    tokenizer_bytes = read_tokenizer(tokenizer_file)
    driver_counter = _TokenCounter(kind, tokenizer_bytes, split_pattern)
    separators = detect_safe_separators(
        lambda texts, candidates: driver_counter.count(texts, candidates).tolist()
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _TokenCounter(kind, tokenizer_broadcast.value, split_pattern)
        return (
            (byte_lengths(texts), counter.count(texts, separators))
            for texts in rebatch_by_bytes(batches, batch_bytes)
        )

    return with_arrow_columns(
        docs, "text", count_batches, "n_bytes bigint, n_tokens bigint"
    )


class _TokenCounter:
    """Counts tokens using a tokenizers, SentencePiece or tiktoken backend."""

    def __init__(self, kind: str, content: bytes, split_pattern: str):
        if kind == ".json":
            self.tokenizer = Tokenizer.from_buffer(content)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        elif kind == ".model":
            self.tokenizer = SentencePieceProcessor(model_proto=content, num_threads=1)
        elif kind == ".tiktoken":
            ranks = {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, content.strip().splitlines())
            }
            self.tokenizer = Encoding(
                "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
            )
        else:
            raise ValueError(
                f"a tokenizer file must end in .json, .model or .tiktoken, not in {kind!r}"
            )

    def count(self, texts: pa.Array, separators: bytes) -> np.ndarray:
        """Return the token count of each text.

        Repeated pieces are encoded once. The remaining pieces of a text are concatenated into short runs, because
        a library's per-input overhead is about the same as the cost of encoding one word.
        """
        unique_pieces, piece_ids, offsets = split_into_pieces(texts, separators)
        is_repeated = np.bincount(piece_ids) > 1
        piece_lengths = np.zeros(len(unique_pieces), np.int32)
        piece_lengths[is_repeated] = self._lengths(
            unique_pieces.filter(is_repeated), np.zeros(is_repeated.sum(), bool)
        )
        lengths = piece_lengths[piece_ids]

        is_text_start = np.zeros(len(piece_ids) + 1, bool)
        is_text_start[offsets] = True
        remaining = np.flatnonzero(~is_repeated[piece_ids] | is_text_start[:-1])
        is_run_start = is_text_start[remaining] | (
            np.arange(len(remaining)) % _RUN_PIECES == 0
        )
        data, byte_offsets = text_bytes(unique_pieces.take(piece_ids[remaining]))
        runs = to_binary_array(data, byte_offsets[np.append(is_run_start, True)]).view(
            pa.large_string()
        )
        lengths[remaining[is_run_start]] = self._lengths(
            runs, is_text_start[remaining[is_run_start]]
        )
        return np.diff(lengths_to_offsets(lengths)[offsets])

    def _lengths(self, pieces: pa.Array, is_text_start: np.ndarray) -> np.ndarray:
        if isinstance(self.tokenizer, SentencePieceProcessor):
            # SentencePiece prepends a space to every input, so strip the leading space left by splitting.
            pieces = pc.if_else(
                is_text_start, pieces, pc.utf8_slice_codeunits(pieces, 1)
            )
        lengths = np.zeros(len(pieces), np.int32)
        for rows in balanced_slices(byte_lengths(pieces), _ENCODE_BYTES):
            texts = pieces[rows].to_numpy(zero_copy_only=False).tolist()
            if isinstance(self.tokenizer, Tokenizer):
                lengths[rows] = list(
                    map(
                        len,
                        self.tokenizer.encode_batch_fast(
                            texts, add_special_tokens=False
                        ),
                    )
                )
            elif isinstance(self.tokenizer, Encoding):
                lengths[rows] = [
                    len(self.tokenizer.encode_ordinary(text)) for text in texts
                ]
            else:
                lengths[rows] = list(map(len, self.tokenizer.encode(texts)))
        return lengths
