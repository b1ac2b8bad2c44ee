"""Byte-pair encoding and decoding that matches the tokenizers library, using batched merges in NumPy.

All three public functions take a local byte-level BPE file in that library's format. They do not add special tokens,
but do recognize and decode those already in the text, and they neither truncate nor pad. No shuffle is needed: every
row is returned with its existing columns, except those replaced by an output column of the same name. Null texts and
lists are treated as empty.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hitcurve.llm.arrays import (
    to_list_array,
    balanced_slices,
    byte_lengths,
    to_binary_array,
    list_offsets,
    lengths_to_offsets,
    text_bytes,
)
from hitcurve.llm.frames import with_arrow_columns, broadcast, rebatch_by_bytes
from hitcurve.llm.merges import MergeTable
from hitcurve.llm.pieces import (
    PIECE_BATCH_BYTES,
    split_into_pieces,
    read_tokenizer,
    detect_safe_separators,
)
from hitcurve.llm.pretokenizer import Pretokenizer, byte_alphabet

# Batch sizes: bytes of words per merge batch, and bytes of text or number of tokens per output batch.
_MERGE_BYTES = 512 << 10
_RESULT_SIZE = 1 << 20

_UNSUPPORTED_MODEL_SETTINGS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame, tokenizer_file: str | Path, batch_bytes: int = PIECE_BATCH_BYTES
) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``n_tokens`` and ``token_ids`` columns."""
    codec = _broadcast_codec(docs, tokenizer_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return (
            (np.diff(list_offsets(ids)), ids)
            for ids in codec.value.encode(rebatch_by_bytes(batches, batch_bytes))
        )

    return with_arrow_columns(
        docs, "text", encode_batches, "n_tokens bigint, token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column. Null and unknown ids are skipped."""
    codec = _broadcast_codec(df, tokenizer_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for ids in batches:
            for row_slice in balanced_slices(np.diff(list_offsets(ids)), _RESULT_SIZE):
                yield (codec.value.decode(ids[row_slice]),)

    return with_arrow_columns(
        df, col("token_ids").cast("array<bigint>"), decode_batches, "decoded string"
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str | Path, batch_bytes: int = PIECE_BATCH_BYTES
) -> DataFrame:
    """Encode and decode each ``text`` in one pass to show what a model receives after tokenization.

    Adds ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers) and the ``decoded`` text.
    """
    codec = _broadcast_codec(docs, tokenizer_file)

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for ids in codec.value.encode(rebatch_by_bytes(batches, batch_bytes)):
            offsets = list_offsets(ids)
            packed_ids = to_binary_array(
                ids.flatten().to_numpy().astype("<u4").view(np.uint8), 4 * offsets
            )
            yield np.diff(offsets), packed_ids, codec.value.decode(ids)

    return with_arrow_columns(
        docs,
        "text",
        round_trip_batches,
        "n_tokens bigint, packed_ids binary, decoded string",
    )


def _broadcast_codec(df: DataFrame, tokenizer_file: str | Path) -> Broadcast["Codec"]:
    return broadcast(df.sparkSession, Codec(json.loads(read_tokenizer(tokenizer_file))))


class Codec:
    """Array-backed BPE codec built from a tokenizer config. Rejects settings whose output it cannot reproduce."""

    def __init__(self, config: Mapping):
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = [name for name in _UNSUPPORTED_MODEL_SETTINGS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_SETTINGS
            if any(token[name] for token in added_tokens)
        ]
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel") or unsupported:
            raise ValueError(
                f"unsupported tokenizer: model {model['type']}, decoder {decoder}, settings {unsupported}"
            )

        vocab, alphabet = model["vocab"], byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T.copy())
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + (model.get("end_of_word_suffix") or "")] for char in alphabet]
        )
        self.pretokenizer = Pretokenizer(config)

        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, the tokenizers library joins the raw vocabulary entries with spaces.
        self.joiner = b"" if decoder else b" "
        char_to_byte = self.pretokenizer.byte_of if decoder else {}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (vocab | self.special_ids).items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self.cut_at = detect_safe_separators(
            lambda texts, separators: list(self._encode_batch(texts, separators))
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in batches. Each distinct piece is encoded once per input batch."""
        for texts in batches:
            yield from self._encode_batch(texts, self.cut_at)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Invalid UTF-8 sequences are replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            list_offsets(ids)
        ]
        joined = pc.binary_join(
            to_list_array(offsets, tokens.drop_null()),
            pa.scalar(self.joiner, pa.large_binary()),
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_batch(
        self, texts: pa.Array, separators: bytes
    ) -> Iterator[pa.ListArray]:
        unique_pieces, piece_indices, offsets = split_into_pieces(texts, separators)
        merge_slices = list(
            balanced_slices(byte_lengths(unique_pieces), _MERGE_BYTES)
        ) or [slice(0, 0)]
        encoded = pa.concat_arrays(
            [
                self._encode_pieces(unique_pieces[piece_slice])
                for piece_slice in merge_slices
            ]
        )
        for row_slice in balanced_slices(byte_lengths(texts), _RESULT_SIZE):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            yield _concat_lists(
                encoded.take(piece_indices[bounds[0] : bounds[-1]]), bounds - bounds[0]
            )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = []
        piece_offsets = [0]
        special_ids_by_position = {}
        for piece in pieces.to_numpy(zero_copy_only=False):
            for part in self.special.split(piece):
                if part in self.special_ids:
                    special_ids_by_position[len(words)] = [self.special_ids[part]]
                    words.append(part)
                else:
                    words += self.pretokenizer.words(part)
            piece_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.large_string()).dictionary_encode()
        data, offsets = text_bytes(dict_encoded.dictionary)
        symbols = self.byte_ids[data]
        symbols[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        tokens, lengths = self.merges.apply(symbols, np.diff(offsets))

        # Append a separate id list for each special token after the per-word lists.
        word_tokens = to_list_array(lengths_to_offsets(lengths), tokens)
        list_indices = dict_encoded.indices.to_numpy().copy()
        list_indices[list(special_ids_by_position)] = len(word_tokens) + np.arange(
            len(special_ids_by_position)
        )
        token_lists = pa.concat_arrays(
            [word_tokens, pa.array(special_ids_by_position.values(), word_tokens.type)]
        )
        return _concat_lists(token_lists.take(list_indices), np.array(piece_offsets))


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    return to_list_array(list_offsets(lists)[group_offsets], lists.flatten())
