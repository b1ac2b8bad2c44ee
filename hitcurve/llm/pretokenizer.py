"""Text normalization and pre-tokenization for byte-pair encoding (BPE), as configured by a tokenizer file."""

import json
import re
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial
from itertools import groupby

import regex
from tokenizers import Tokenizer

# Default split pattern of the byte-level pre-tokenizer, used unless the tokenizer file defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, otherwise the next from U+0100 upward."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


class Pretokenizer:
    """Applies the normalizer and byte-level pre-tokenizer defined in a tokenizer file.

    Python and the tokenizers library support different Unicode versions and disagree on some recently added
    characters. Text containing any character newer than Unicode 3.2 therefore falls back to that library, which is
    several times slower.
    """

    def __init__(self, config: Mapping):
        self.normalizers = [
            _build_normalizer(step)
            for step in _get_steps(config["normalizer"], "normalizers")
        ]
        self.pattern = regex.compile(
            _word_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self.recent = re.compile(f"[^{_legacy_unicode_ranges()}]")
        pipeline = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        self.library = Tokenizer.from_str(
            json.dumps(pipeline | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.byte_of = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it into words."""
        if not text.isascii() and self.recent.search(text):
            normalized = (
                self.library.normalizer.normalize_str(text)
                if self.normalizers
                else text
            )
            pretokens = self.library.pre_tokenizer.pre_tokenize_str(normalized)
            return [
                bytes(map(self.byte_of.get, word)).decode() for word, _ in pretokens
            ]
        for normalize in self.normalizers:
            text = normalize(text)
        return self.pattern.findall(text)


def _get_steps(config: Mapping | None, steps_key: str) -> list[Mapping]:
    return [] if config is None else config.get(steps_key, [config])


def _build_normalizer(step: Mapping) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Characters are lowercased independently of context, so sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            whitespace = regex.compile(r"\s+")
            return lambda text: (
                text
                if text.isprintable() and "  " not in text
                else whitespace.sub(" ", text)
            )
    raise ValueError(f"unsupported normalizer: {step}")


def _word_pattern(steps: list[Mapping]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _legacy_unicode_ranges() -> str:
    """Return the Basic Multilingual Plane characters assigned in Unicode 3.2 as regex character class ranges."""
    runs = groupby(
        range(0x10000),
        lambda code: unicodedata.ucd_3_2_0.category(chr(code)) not in ("Cn", "Cs"),
    )
    assigned_ranges = [list(codes) for is_assigned, codes in runs if is_assigned]
    return "".join(f"\\u{codes[0]:04x}-\\u{codes[-1]:04x}" for codes in assigned_ranges)
