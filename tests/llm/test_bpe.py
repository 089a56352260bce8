import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tidegate.llm import bpe
from tidegate.llm.jobs import PACKING_TOKENIZER, WORD_TOKENIZER
from tidegate.llm.lexicon import Lexicon, compile_lexicon
from tidegate.llm.ragged import Ragged
from tidegate.llm.vocabulary import Vocabulary

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, PACKING_TOKENIZER]
)
EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "'",
        "the",
        "ing",
        "42",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x00",
    ],
    *["ΟΔΟΣ", "İ", "e\u0301", "\u0338", "à", "😀", "½", "한", "a" * 60, "=" * 55],
]


@cache
def both_tokenizers(name):
    return Vocabulary.load(name), Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{name}"
    )


def assert_matches_reference_tokenizer(name, texts):
    vocabulary, reference = both_tokenizers(name)
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    for text, token_ids, decoded in zip(
        texts, ids, vocabulary.decode(ids), strict=True
    ):
        assert (
            token_ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        ), text
        assert decoded == reference.decode(
            token_ids.tolist(), skip_special_tokens=False
        )


def open_lexicon(directory, entries):
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


@parametrize_tokenizers
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizers
def test_latin_characters_match_reference_in_multiple_contexts(name):
    assert_matches_reference_tokenizer(
        name, [f"a{c}b {c}{c} 1{c}.{c}  {c}\n" for c in map(chr, range(0x400))]
    )


def test_invalid_utf8_replacement_matches_reference_tokenizer():
    vocabulary, reference = both_tokenizers(PACKING_TOKENIZER)
    ids = Ragged.of_lengths(
        np.random.default_rng(0).integers(0, 300, 2000), np.full(200, 10)
    )
    assert vocabulary.decode(ids) == [
        reference.decode(token_ids.tolist()) for token_ids in ids
    ]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER).read_bytes()
    )
    for override in (
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
    ):
        with pytest.raises(ValueError):
            Vocabulary(config | override)


@settings(deadline=None)
@given(st.data())
def test_lexicon_lookup_finds_exactly_the_compiled_words(tmp_path_factory, data):
    word_strategy = st.text("abé", min_size=1, max_size=5).map(str.encode)
    entries = {
        word: data.draw(st.lists(st.integers(0, 2), min_size=1, max_size=len(word)))
        for word in data.draw(st.lists(word_strategy, unique=True))
    }
    queries = [*entries, *data.draw(st.lists(word_strategy))]
    lexicon = open_lexicon(tmp_path_factory.mktemp("lexicon"), entries)
    matched_indices, ids = lexicon.look_up(
        Ragged.from_binary(pa.array(queries, pa.binary()))
    )
    assert matched_indices.tolist() == [
        i for i, word in enumerate(queries) if word in entries
    ]
    assert [token_ids.tolist() for token_ids in ids] == [
        entries[queries[i]] for i in matched_indices
    ]


def test_lexicon_shares_common_suffixes(tmp_path):
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alking": 10, b"alked": 11}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert open_lexicon(tmp_path, entries).arcs == len(
        "wtb" + "alk" + "ing" + "ed" + "$"
    )


@parametrize_tokenizers
def test_encodes_edge_case_rows_with_partial_lexicon(spark, name):
    vocabulary, reference = both_tokenizers(name)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(0, 40_000, "ba")),
        (4, "".join(EDGE_CASE_FRAGMENTS)),
        (None, "no id"),
    ]
    rows += [(5, "Twice."), (5, "Twice."), (6, "ab" * 20_000)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    encoded = bpe.encode(
        docs,
        vocabulary,
        bpe.publish_lexicon(docs, vocabulary, max_words=300),
        decoded=True,
    )
    ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    texts = [
        (doc_id, reference.decode(token_ids, skip_special_tokens=False))
        for doc_id, token_ids in ids
    ]
    assert encoded.collect() == [(*pair, text) for pair, (_, text) in zip(ids, texts)]
    assert bpe.decode(encoded, vocabulary).collect() == texts


def test_handles_empty_input_and_invalid_token_ids(spark):
    vocabulary, _ = both_tokenizers(PACKING_TOKENIZER)
    assert bpe.encode(create_documents_df(spark, []), vocabulary).collect() == []
    invalid_df = table(
        spark, [(1, None), (2, [0, None, -1, 10**6, 0])], "doc_id long, ids array<int>"
    )
    assert bpe.decode(invalid_df, vocabulary).collect() == [(1, ""), (2, "!!")]
