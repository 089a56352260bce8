"""Batch encoding and decoding with a byte-level BPE tokenizer file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from tidegate.llm.lexicon import Lexicon
from tidegate.llm.merges import MergeRules
from tidegate.llm.pretokenizer import BYTE_OF_SYMBOL, SPECIAL_MARK, Pretokenizer
from tidegate.llm.ragged import Ragged, concat_ranges

# Large enough for most words to repeat within a batch, small enough to limit worker memory.
BYTES_PER_BATCH = 3 * 2**20


class Vocabulary:
    """BPE encoder and decoder that matches the `tokenizers` library without adding special tokens.

    Special tokens already in the text are recognised. Truncation and padding are never applied.
    Other unsupported configurations are rejected rather than encoded differently.
    """

    def __init__(self, config: dict) -> None:
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} is not supported")
        self.pretokenizer = Pretokenizer(config)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = sorted(BYTE_OF_SYMBOL, key=BYTE_OF_SYMBOL.get)
        self._byte_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self._last_byte_ids = np.array(
            [vocab[symbol + suffix] for symbol in symbols], np.int32
        )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        # Without a decoder, tokens are emitted verbatim, each followed by a space.
        self._separator = b"" if decoder else b" "
        id_to_token = {
            token_id: token
            for token, token_id in (vocab | self.pretokenizer.special_ids).items()
        }
        self.size = max(id_to_token) + 1
        bytes_by_id = [b""] * self.size
        for token_id, token in id_to_token.items():
            bytes_by_id[token_id] = (
                _token_bytes(token) if decoder else token.encode() + self._separator
            )
        self._spellings = Ragged.from_binary(pa.array(bytes_by_id))

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from `directory`, which defaults to `TOKENIZER_DIR`."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise ValueError("give the tokenizer's folder, or set TOKENIZER_DIR")
        return cls(json.loads(Path(directory, filename).read_bytes()))

    def encode(self, texts: pa.Array, lexicon: Lexicon | None = None) -> Ragged:
        """Return the token IDs for each text. Nulls are treated as empty strings."""
        word_indices, words = self.pretokenizer.split(texts)
        return word_indices.substitute(self.encode_words(words, lexicon))

    def encode_words(self, words: pa.Array, lexicon: Lexicon | None = None) -> Ragged:
        """Return the token IDs for each word, falling back to BPE merges on a lexicon miss."""
        word_bytes = Ragged.from_binary(words)
        special_indices = np.flatnonzero(
            word_bytes.values[word_bytes.starts] == ord(SPECIAL_MARK)
        )
        special_tokens = (
            word_bytes[index][1:].tobytes().decode() for index in special_indices
        )
        special_ids = np.array(
            [self.pretokenizer.special_ids[token] for token in special_tokens], np.int32
        )
        parts = [
            (special_indices, Ragged(special_ids, np.arange(len(special_indices) + 1)))
        ]
        pending_indices = np.delete(np.arange(len(word_bytes)), special_indices)
        if lexicon:
            hits, ids = lexicon.look_up(word_bytes.take(pending_indices))
            parts.append((pending_indices[hits], ids))
            pending_indices = np.delete(pending_indices, hits)
        parts.append((pending_indices, self._merge(word_bytes.take(pending_indices))))
        combined = Ragged.of_lengths(
            np.concatenate([ids.values for _, ids in parts]),
            np.concatenate([ids.lengths for _, ids in parts]),
        )
        return combined.take(
            np.argsort(np.concatenate([indices for indices, _ in parts]), kind="stable")
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each sequence to text, skipping unknown IDs and replacing invalid UTF-8."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < self.size))
        texts = []
        for sequence in valid_ids:
            starts = self._spellings.offsets[sequence]
            byte_indices = concat_ranges(
                starts, self._spellings.offsets[sequence + 1] - starts
            )
            text_bytes = (
                self._spellings.values[byte_indices]
                .tobytes()
                .removesuffix(self._separator)
            )
            texts.append(text_bytes.decode(errors="replace"))
        return texts

    def _merge(self, words: Ragged) -> Ragged:
        ids = self._byte_ids[words.values]
        last_byte_indices = words.offsets[1:] - 1
        ids[last_byte_indices] = self._last_byte_ids[words.values[last_byte_indices]]
        return self._rules.apply(Ragged(ids, words.offsets))


def _token_bytes(token: str) -> bytes:
    if all(symbol in BYTE_OF_SYMBOL for symbol in token):
        return bytes(map(BYTE_OF_SYMBOL.get, token))
    return token.encode()
