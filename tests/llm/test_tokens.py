"""Token counts, token ids and decoded texts match the reference tokenizer libraries run on unsplit texts."""

import json
import random
import struct
from base64 import b64decode

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from hitcurve.llm import bpe
from hitcurve.llm.merges import MergeTable
from hitcurve.llm.pieces import split_into_pieces, resolve_tokenizer_path
from hitcurve.llm.token_counts import BYTE_LEVEL_PATTERN, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, executed_plan, make_df

BPE_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
TEXT_FRAGMENTS = [*"   \n\t  'sdAΣé́.1東▁", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    """Return edge-case texts, one long text, and random fragment combinations that exercise word boundaries."""
    rng = random.Random(14)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=size))
            for size in [100_000, *range(60)] + [12] * 2000
        ),
    ]


@pytest.fixture(scope="module", params=BPE_FILES)
def codec_and_library(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.Codec(json.loads(path.read_bytes())), Tokenizer.from_file(str(path))


def reference_token_ids(path, texts):
    texts = [text or "" for text in texts]
    if path.suffix == ".tiktoken":
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(str.split, path.read_text().splitlines())
        }
        tokenizer = Encoding(
            "whole",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return list(map(tokenizer.encode_ordinary, texts))
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode(texts)
    return [
        encoded.ids
        for encoded in Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@given(st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_pieces_concatenate_to_original_texts(texts):
    unique_pieces, indices, offsets = split_into_pieces(
        pa.array(texts, pa.string()), b" \n"
    )
    pieces = unique_pieces.take(indices).to_pylist()
    assert ["".join(pieces[start:end]) for start, end in zip(offsets, offsets[1:])] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize("name", [*BPE_FILES, *RANK_FILES, "piece_bpe_32k.model"])
def test_token_counts_match_reference_on_unsplit_texts(spark, texts, name):
    counts_df = count_tokens(
        make_df(spark, enumerate(texts)),
        resolve_tokenizer_path(name),
        batch_bytes=20_000,
    ).orderBy("doc_id")
    expected = zip(texts, reference_token_ids(resolve_tokenizer_path(name), texts))
    assert [row[1:] for row in counts_df.collect()] == [
        (t, len((t or "").encode()), len(ids)) for t, ids in expected
    ]


def test_falls_back_to_unsplit_texts_without_truncation_when_splitting_is_unsafe(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BPE_FILES[1])))
    tokenizer.normalizer = normalizers.Prepend("# ")
    expected = len(tokenizer.encode("one two two two"))
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    counts_df = count_tokens(
        make_df(spark, [(1, "one two two two")]), tmp_path / "prefixed.json"
    )
    assert counts_df.first().n_tokens == expected


@pytest.mark.parametrize("name", BPE_FILES)
def test_encoding_and_decoding_match_reference(spark, texts, name):
    path = resolve_tokenizer_path(name)
    docs = make_df(spark, enumerate(texts))
    ids = reference_token_ids(path, texts)
    decoded = Tokenizer.from_file(str(path)).decode_batch(
        ids, skip_special_tokens=False
    )

    two_step_df = bpe.decode(bpe.encode(docs, path, batch_bytes=20_000), path)
    assert [row[2:] for row in sorted(two_step_df.collect())] == list(
        zip(map(len, ids), ids, decoded)
    )
    packed = [struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in ids]
    round_trip_df = bpe.round_trip(docs, path)
    assert [row[2:] for row in sorted(round_trip_df.collect())] == list(
        zip(map(len, ids), packed, decoded)
    )


def test_encoding_matches_reference_across_code_points(codec_and_library):
    codec, tokenizer = codec_and_library
    code_points = [code for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        " ".join(f"A{chr(code)}̣!{chr(code)}" for code in code_points[start::500])
        for start in range(500)
    ]
    actual = [
        ids for batch in codec.encode([pa.array(texts)]) for ids in batch.to_pylist()
    ]
    assert actual == [
        expected.ids
        for expected in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 52_000)))
def test_decoding_matches_reference_for_arbitrary_ids(codec_and_library, ids):
    codec, tokenizer = codec_and_library
    id_lists = pa.array([None, [None, -1, *ids]], pa.list_(pa.int64()))
    assert codec.decode(id_lists) == [
        "",
        tokenizer.decode(ids, skip_special_tokens=False),
    ]


@pytest.mark.parametrize(
    "pattern, cut_at", [(r"\s?\S+", b" \n"), (r" ?\S+\n?", b" "), (r"\S+\s?", b"")]
)
def test_texts_are_split_only_where_pre_tokenizer_pattern_allows(pattern, cut_at):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BPE_FILES[0])))
    word_splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [word_splitter, pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    tokenizer.normalizer = None
    codec = bpe.Codec(json.loads(tokenizer.to_str()))
    text = "so ends.\nThe next line"
    assert codec.cut_at == cut_at
    assert next(codec.encode([pa.array([text])])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_merges_apply_by_rank_then_left_to_right():
    merges = MergeTable(*np.array([(1, 2, 3), (0, 0, 4), (0, 1, 5), (4, 4, 6)]).T)
    tokens, lengths = merges.apply(
        np.array([0, 1, 2] + [0] * 5 + [0] + [0, 1]), np.array([3, 5, 1, 2])
    )
    assert (tokens.tolist(), lengths.tolist()) == ([0, 3, 6, 0, 0, 5], [2, 2, 1, 1])
    with pytest.raises(ValueError):
        MergeTable(*np.array([(2, 0, 3), (0, 1, 2)]).T)


def test_rejects_unsupported_tokenizer_settings():
    settings = json.loads(resolve_tokenizer_path(BPE_FILES[1]).read_bytes())
    for override in (
        {"normalizer": {"type": "Strip"}},
        {"pre_tokenizer": None},
        {"decoder": {"type": "Fuse"}},
    ):
        with pytest.raises(ValueError, match="unsupported"):
            bpe.Codec(settings | override)


@pytest.mark.parametrize("operator", [count_tokens, bpe.encode, bpe.round_trip])
def test_preserves_extra_columns_and_uses_a_single_python_udf_step(spark, operator):
    docs = make_df(spark, [(None, "a b")] * 2).withColumns(
        {"n_tokens": lit("old"), "other": lit(1)}
    )
    result_df = operator(docs, resolve_tokenizer_path(BPE_FILES[0]))
    assert (
        result_df.select("doc_id", "n_tokens", "other").collect() == [(None, 2, 1)] * 2
    )
    assert executed_plan(result_df).count("ArrowEvalPython") == 1
