"""Pre-tokenize texts into words for byte-pair encoding, following a tokenizer file's config.

Texts are first split into chunks where whitespace follows a non-whitespace character, since
neither words nor normalisation cross such a boundary. Most chunks are duplicates, so only the
distinct ones are normalised and split.
"""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tidegate.llm.ragged import Ragged

# Special tokens are emitted as words prefixed with this byte, which never occurs in valid UTF-8.
SPECIAL_MARK = b"\xff"
_SEPARATOR = "\uffff"

# Split patterns for byte-level tokenizers that keep whitespace and for those that drop it.
_KEEP_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Tokenizer files map printable bytes to their own character and all other bytes to U+0100 onward.
_PRINTABLE = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True


class Pretokenizer:
    """Applies the special tokens, normaliser and word splitter defined in a tokenizer file."""

    def __init__(self, config: dict) -> None:
        added_tokens = config["added_tokens"]
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            regex.search(r"\s", token["content"]) or any(map(token.get, options))
            for token in added_tokens
        ):
            raise ValueError(
                "only special tokens that are matched as plain words are supported"
            )
        normalizers = (config["normalizer"] or {"normalizers": []}).get("normalizers")
        pattern = _split_pattern(config["pre_tokenizer"] or {})
        if normalizers != [] and (normalizers, pattern) != (
            _LOWERCASE_NORMALIZERS,
            _DROP_SPACES_PATTERN,
        ):
            raise ValueError("this tokenizer's normaliser is not supported")
        self._pattern = regex.compile(
            f"{_SEPARATOR}|{pattern.replace('[^', f'[^{_SEPARATOR}')}"
        )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._folds_case = bool(normalizers)
        self._rules = {name: config[name] for name in ("normalizer", "pre_tokenizer")}

    def split(self, texts: pa.Array) -> tuple[Ragged, pa.Array]:
        """Return each text's word indices and the dictionary of distinct words they refer to."""
        text_chunks, chunks = _dictionary_encode_chunks(texts)
        # Below the combining marks, all versions of Unicode agree and text is already normalised.
        needs_fallback = pc.match_substring_regex(
            chunks, r"[^\x00-\x{02FF}]|[\x09-\x20\x85\xA0]$"
        )
        for special_token in self.special_ids:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        # Fast path: split the other chunks in one call. Each trailing separator is its own match.
        joined = _SEPARATOR.join(
            [*chunks.filter(pc.invert(needs_fallback)).to_numpy(False), ""]
        )
        joined = joined.lower() if self._folds_case else joined
        matches = pa.array(self._pattern.findall(joined, concurrent=False), pa.binary())
        is_separator = pc.equal(matches, _SEPARATOR.encode())
        fallback_words = [
            self._split_by_the_rules(chunk)
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]
        words = [
            matches.filter(pc.invert(is_separator)),
            pa.array(chain(*fallback_words), pa.binary()),
        ]
        words = pa.concat_arrays(words).dictionary_encode()
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        counts = np.concatenate(
            [counts, np.fromiter(map(len, fallback_words), np.int64)]
        )
        inverse_order = np.argsort(
            np.argsort(needs_fallback, kind="stable"), kind="stable"
        )
        chunk_words = Ragged.of_lengths(words.indices.to_numpy(), counts).take(
            inverse_order
        )
        return text_chunks.substitute(chunk_words), words.dictionary

    def _split_by_the_rules(self, chunk: str) -> tuple[bytes, ...]:
        """Split a chunk with `tokenizers`, whose Unicode tables the tokenizer file assumes."""
        tokenizer, words = self._library_rules, []
        for index, part in enumerate(self._special_pattern.split(chunk)):
            if index % 2:
                words.append(SPECIAL_MARK + part.encode())
                continue
            part = (
                tokenizer.normalizer.normalize_str(part)
                if tokenizer.normalizer
                else part
            )
            for symbols, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part):
                words.append(bytes(map(BYTE_OF_SYMBOL.get, symbols)))
        return tuple(words)

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _library_rules(self) -> Tokenizer:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return Tokenizer.from_str(json.dumps(self._rules | {"model": empty_model}))


def _split_pattern(config: dict) -> str:
    match config.get("pretokenizers", [config]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _KEEP_SPACES_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _DROP_SPACES_PATTERN
        ):
            return pattern
    raise ValueError("this tokenizer's way of splitting words is not supported")


def _dictionary_encode_chunks(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's chunk indices and the dictionary of distinct chunks."""
    content = Ragged.from_binary(texts)
    is_boundary = np.append(
        (content.values == ord(" ")) | (content.values == ord("\n")), True
    )
    before_spaces = np.flatnonzero(is_boundary[1:-1])
    is_boundary[before_spaces[_MAY_END_SPACE[content.values[before_spaces]]] + 1] = (
        False
    )
    is_boundary[content.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = Ragged(content.values, boundaries).to_binary().dictionary_encode()
    chunk_indices = Ragged(
        chunks.indices.to_numpy(), np.searchsorted(boundaries, content.offsets)
    )
    return chunk_indices, chunks.dictionary.cast(pa.large_string())
