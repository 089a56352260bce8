from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_bpe import both_tokenizers
from tidegate.llm.deficit_round_robin import CREDITS_PER_TOKEN, Rounds, allocate_quanta
from tidegate.llm.jobs import PACKING_TOKENIZER
from tidegate.llm.packing import assemble_sequences, pack_documents

END, WINDOW = 1, 128


def reference_deficit_round_robin(totals, weights, window):
    """Return the queue index of each output token using sequential deficit round robin."""
    remaining = np.array(totals)
    deficits = np.zeros(len(totals), int)
    output = []
    while remaining.any():
        deficits += allocate_quanta(np.array(weights, float), remaining > 0, window)
        for queue in range(len(totals)):
            while remaining[queue] and deficits[queue] >= CREDITS_PER_TOKEN:
                deficits[queue] -= CREDITS_PER_TOKEN
                remaining[queue] -= 1
                output.append(queue)
    return np.array(output)


def pack(spark, rows, partitions=3, **options):
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA, partitions))
    return pack_documents(
        docs, both_tokenizers(PACKING_TOKENIZER)[0], END, WINDOW, **options
    )


def make_mixed_source_rows():
    sources = ["web"] * 6 + ["books"] * 3 + ["code"]
    return [
        (i, generate_text(i, 5 + i % 60), "aa", sources[i % 10], 0) for i in range(300)
    ]


def get_window_mixtures(chunks):
    windows = defaultdict(Counter)
    for chunk in chunks:
        windows[chunk.sequence_id][chunk.source] += chunk.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(0, 50)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
)
def test_schedule_matches_sequential_reference(queues, window):
    totals, weights = zip(*queues)
    rounds = Rounds.plan(totals, weights, window)
    expected = reference_deficit_round_robin(totals, weights, window)
    for queue, total in enumerate(totals):
        queue_ids = np.full(total, queue)
        positions = np.arange(total)
        queue_starts, _, output_starts = rounds.visits(
            queue_ids, rounds.round_of(queue_ids, positions)
        )
        assert (output_starts + positions - queue_starts).tolist() == np.flatnonzero(
            expected == queue
        ).tolist()


def test_packs_every_token_exactly_once_with_edge_case_rows(spark):
    rows = make_mixed_source_rows() + [
        (-1, None, None, None, None),
        (-2, "", "aa", "rare", 0),
        (-3, generate_text(0, 30_000), "aa", "web", 0),
        (None, "No id <|endoftext|>", "aa", "web", 0),
        *[(-4, "Twice over.", "aa", "code", 0)] * 2,
    ]
    chunks = pack(spark, rows).orderBy("sequence_id", "offset").collect()
    expected = Counter()
    reference = both_tokenizers(PACKING_TOKENIZER)[1]
    for doc_id, text, *_ in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, END]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual, global_offset = Counter(), 0
    for chunk in chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.sequence_id, chunk.offset) == divmod(global_offset, WINDOW)
        assert 0 < len(ids) == chunk.length <= WINDOW - chunk.offset
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
        global_offset += chunk.length
    assert actual == expected


def test_windows_match_corpus_mixture_regardless_of_partitioning(spark):
    chunks = pack(spark, make_mixed_source_rows()).collect()
    assert sorted(chunks) == sorted(
        pack(spark, make_mixed_source_rows()[::-1], partitions=1).collect()
    )
    windows = get_window_mixtures(chunks)
    source_totals = sum(windows, Counter())
    for source, tokens in source_totals.items():
        errors = [
            window[source] - WINDOW * tokens / source_totals.total()
            for window in windows[:-2]
        ]
        assert np.abs(errors).max() < 3
        # Deficits carry over between rounds, so errors do not accumulate.
        assert np.abs(np.cumsum(errors)).max() < 3


def test_many_small_sources_share_each_window_equally(spark):
    sources = [None, *(f"site {i}" for i in range(199))]
    rows = [
        (doc_id, generate_text(0, 20), "aa", source, 0)
        for doc_id, source in enumerate(sources)
    ]
    vocabulary = both_tokenizers(PACKING_TOKENIZER)[0]
    chunks = pack_documents(
        table(spark, rows, DOCUMENTS_SCHEMA), vocabulary, END, 1000
    ).collect()
    *full_windows, _ = get_window_mixtures(chunks)
    assert full_windows and all(
        window == dict.fromkeys(sources, 5) for window in full_windows
    )


def test_sources_with_quantum_below_one_token_are_scheduled_round_robin(spark):
    sources = [None, *(f"site {i}" for i in range(199))]
    rows = [(doc_id, "", "aa", source, 0) for doc_id, source in enumerate(sources * 4)]
    chunks = pack(spark, rows).orderBy("sequence_id", "offset").collect()
    assert [chunk.sequence_id * WINDOW + chunk.offset for chunk in chunks] == [
        *range(len(rows))
    ]
    for start in range(0, len(rows), len(sources)):
        assert len(
            {chunk.source for chunk in chunks[start : start + len(sources)]}
        ) == len(sources)


def test_explicit_weights_apply_until_source_is_exhausted(spark):
    windows = get_window_mixtures(
        pack(spark, make_mixed_source_rows(), weights={"web": 1, "books": 3}).collect()
    )
    assert windows[:20] == [{"web": 32, "books": 96}] * 20
    assert {"web": WINDOW} in windows
    assert windows[-2] == {"code": WINDOW}


@pytest.mark.parametrize(
    ("count", "last_length"), [(WINDOW + 4, 4), (WINDOW + 5, WINDOW)]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, count, last_length):
    chunks = pack(spark, [(doc_id, "", "aa", "web", 0) for doc_id in range(count)])
    first, last = (
        assemble_sequences(chunks, 258, WINDOW).orderBy("sequence_id").collect()
    )
    assert first.boundaries == list(range(WINDOW))
    ids = np.frombuffer(last.ids, "<u4").tolist()
    assert ids == [END] * last.n_tokens + [258] * (last_length - last.n_tokens)
