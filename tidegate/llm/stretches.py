"""Find variable-length near-duplicate spans between two shingle sequences.

A span of a document duplicates a span of a source if both start with the same shingle, end with the
same shingle, and meet the Jaccard similarity threshold. Because their lengths may differ, they must
also be similar as ordered sequences, counting repeated shingles; otherwise a repetitive text would
match any other text with the same vocabulary.

A span must meet the minimum passage length, and cannot bridge a passage-length gap of words missing
from the source: such a gap is a separate passage.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np

from tidegate.llm.ragged import Ragged, concat_ranges

if TYPE_CHECKING:
    from tidegate.llm.substring_dedup import PassageRule

# Above this fraction of repeated shingles, a tighter bound is worth computing.
_REPETITION_THRESHOLD = 0.1
# Sentinel penalty larger than any possible span score.
_INFINITY = 2**60


def choose_probes(
    doc: np.ndarray,
    counts: np.ndarray,
    remaining_words: np.ndarray,
    rule: "PassageRule",
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `remaining_words` that a duplicate span could cover, and the probe shingles.

    The source of any such span must contain at least one probe. `counts` gives each shingle's
    frequency, or 0 if no earlier document contains it. Probes are selected rarest first until too
    few shingles remain to form a duplicate. Words and shingles are identified by position.
    """
    if not len(remaining_words):
        return remaining_words, remaining_words
    previous = _previous_occurrences(np.unique(doc, return_inverse=True)[1])
    is_candidate = counts > 0
    max_ends = _max_span_ends(is_candidate, previous, remaining_words, rule)
    stops = np.maximum.accumulate(
        np.where(max_ends < 0, 0, max_ends + rule.shingle_words)
    )
    target_words = remaining_words[
        stops[np.minimum(remaining_words, len(doc) - 1)] > remaining_words
    ]
    positions = np.arange(len(doc))
    # Among shingles of similar frequency, prefer those covering a target word: they prune the most.
    ranks = 2 * np.frexp(counts)[1] + ~_covers_any_word(
        positions, positions, target_words, rule
    )
    while (
        is_usable := is_candidate & (np.maximum.accumulate(max_ends) >= positions)
    ).any():
        is_candidate &= ~is_usable | (ranks > ranks[is_usable].min())
        max_ends = _max_span_ends(is_candidate, previous, target_words, rule)
    return target_words, np.flatnonzero((counts > 0) & ~is_candidate)


def find_duplicate_spans(
    doc: np.ndarray, sources: Ragged, target_words: np.ndarray, rule: "PassageRule"
) -> Iterator[tuple[int, int]]:
    """Yield the first and last word positions of spans in `doc` that duplicate any of `sources`.

    Together, the spans cover every target word that lies in any duplicate span.
    """
    if len(sources) == 1:
        yield from _find_similar_spans(doc, sources[0], target_words, rule)
        return
    vocab, shingle_ids = np.unique(doc, return_inverse=True)
    vocab_indices = np.minimum(np.searchsorted(vocab, sources.values), len(vocab) - 1)
    is_match = vocab[vocab_indices] == sources.values
    has_shingle = np.zeros((len(sources), len(vocab)), bool)
    flat_indices = (sources.owners * len(vocab) + vocab_indices)[is_match]
    has_shingle.ravel()[flat_indices] = True
    candidates = np.flatnonzero(
        has_shingle[:, shingle_ids].sum(axis=1) >= rule.min_shared
    )
    if not len(candidates):
        return
    # Prune most sources at once with the `_max_span_ends` bound, minus a penalty for shingles
    # that occur only in the source.
    penalties = rule.min_percent * np.cumsum(~is_match)[is_match]
    min_penalty = np.full(has_shingle.shape, _INFINITY)
    max_penalty = np.full(has_shingle.shape, -_INFINITY)
    np.minimum.at(min_penalty.ravel(), flat_indices, penalties)
    np.maximum.at(max_penalty.ravel(), flat_indices, penalties)
    scores = _score_shingles(has_shingle[candidates].take(shingle_ids, axis=1), rule)
    prefix_sums = np.cumsum(scores, axis=1)
    end_scores = prefix_sums - min_penalty[candidates].take(shingle_ids, axis=1)
    suffix_max = np.maximum.accumulate(end_scores[:, ::-1], axis=1)[:, ::-1]
    start_scores = (
        prefix_sums - scores - max_penalty[candidates].take(shingle_ids, axis=1)
    )
    next_row = 0
    while len(target_words):
        starts = np.arange(min(target_words[-1], len(doc) - rule.tokens) + 1)
        target_shingles = (
            target_words[np.searchsorted(target_words, starts)] - rule.shingle_words + 1
        )
        min_ends = np.maximum(starts + rule.tokens - 1, target_shingles)
        may_match = (
            suffix_max[next_row:, min_ends] >= start_scores[next_row:, starts]
        ).any(axis=1)
        for row in next_row + np.flatnonzero(may_match):
            if spans := list(
                _find_similar_spans(doc, sources[candidates[row]], target_words, rule)
            ):
                break
        else:
            return
        next_row = row + 1
        for start, end in spans:
            target_words = target_words[(target_words < start) | (target_words > end)]
            yield start, end


def _find_similar_spans(
    doc: np.ndarray, source: np.ndarray, target_words: np.ndarray, rule: "PassageRule"
) -> Iterator[tuple[int, int]]:
    """Yield duplicate spans for a single source sequence. See `find_duplicate_spans`."""
    vocab, shingle_ids = np.unique(np.concatenate([doc, source]), return_inverse=True)
    doc, source = shingle_ids[: len(doc)], shingle_ids[len(doc) :]
    in_doc, in_source = (
        np.bincount(seq, minlength=len(vocab)) > 0 for seq in (doc, source)
    )
    previous = _previous_occurrences(doc)
    is_shared = in_source[doc]
    max_ends = _max_span_ends(is_shared, previous, target_words, rule)
    if max_ends.max() < 0:
        return
    # Extending a span by a shared shingle never lowers similarity, so only check run boundaries.
    reverse_starts, source_reverse_starts = _run_starts(doc[::-1], source[::-1])
    run_ends = len(doc) - 1 - reverse_starts
    source_run_ends = len(source) - 1 - source_reverse_starts
    source_previous = _previous_occurrences(source)
    covered_end = -1
    starts, source_starts = _run_starts(doc, source)
    doc_scores = _PrefixScores(is_shared, rule)
    source_scores = _PrefixScores(in_doc[source], rule)
    limits = np.minimum(
        max_ends[starts], doc_scores.furthest(starts, source_scores.best(source_starts))
    )
    source_limits = source_scores.furthest(source_starts, doc_scores.best(starts))
    end_scores = doc_scores.after[run_ends] + source_scores.after[source_run_ends]
    candidates = np.stack([starts, source_starts, limits, source_limits], axis=1)
    candidates = candidates[limits - starts + 1 >= rule.tokens]
    seen = set()
    seen_start = -1
    start_counts = np.bincount(starts)
    for start, source_start, limit, source_limit in map(np.ndarray.tolist, candidates):
        min_end = max(covered_end + 1, start + rule.tokens - 1)
        if limit < min_end:
            continue
        # Periodic text produces many identical continuations, so evaluate each only once.
        if start_counts[start] > 1:
            if start != seen_start:
                seen, seen_start = set(), start
            if (
                continuation := source[source_start : source_limit + 2].tobytes()
            ) in seen:
                continue
            seen.add(continuation)
        window = slice(
            *reverse_starts.searchsorted([len(doc) - 1 - limit, len(doc) - min_end])
        )
        is_feasible = (
            end_scores[window]
            >= doc_scores.before[start] + source_scores.before[source_start]
        )
        if not is_feasible.any():
            continue
        lengths = (
            run_ends[window] - start + 1,
            source_run_ends[window] - source_start + 1,
        )
        is_feasible &= 100 * np.minimum(*lengths) >= rule.min_percent * np.maximum(
            *lengths
        )
        if not is_feasible.any():
            continue
        ends = run_ends[window][is_feasible]
        source_ends = source_run_ends[window][is_feasible]
        distinct = start + np.flatnonzero(previous[start : limit + 1] < start)
        source_distinct = source_start + np.flatnonzero(
            source_previous[source_start:] < source_start
        )
        source_positions = np.full(len(vocab), -1)
        source_positions[source[source_distinct]] = source_distinct
        match_positions = source_positions[doc[distinct]]
        shared = distinct[match_positions >= 0]
        source_shared = match_positions[match_positions >= 0]
        # If the source span is below the minimum passage length, count the shortfall as mismatches.
        sizes = np.maximum(source_start + rule.tokens - 1 - source_ends, 0)
        sizes += _count_up_to(distinct, ends) + _count_up_to(
            source_distinct, source_ends
        )
        min_overlap = -(-rule.min_percent * sizes // (100 + rule.min_percent))
        source_shared_sorted = np.sort(source_shared, kind="stable")
        max_overlap = np.minimum(
            _count_up_to(shared, ends), _count_up_to(source_shared_sorted, source_ends)
        )
        for i in np.flatnonzero(max_overlap >= min_overlap):
            overlap = ((shared <= ends[i]) & (source_shared <= source_ends[i])).sum()
            if overlap >= min_overlap[i] and _are_similar_with_repeats(
                doc[start : ends[i] + 1],
                source[source_start : source_ends[i] + 1],
                overlap,
                rule,
            ):
                covered_end = ends[i]
                yield start, covered_end + rule.shingle_words - 1
                break


class _PrefixScores:
    """Prefix sums of shingle scores for one of two texts.

    For a duplicate, the scores of the document span and the source span sum to at least 0.
    """

    def __init__(self, is_shared: np.ndarray, rule: "PassageRule") -> None:
        # Shared shingles are scored in both texts, so unshared ones get double weight.
        scores = _score_shingles(is_shared, rule) * np.where(is_shared, 1, 2)
        self.after = np.cumsum(scores)
        self.before = self.after - scores
        self._best_ahead = np.maximum.accumulate(self.after[::-1])[::-1]

    def best(self, starts: np.ndarray) -> np.ndarray:
        """Return the maximum span score for each start position."""
        return self._best_ahead[starts] - self.before[starts]

    def furthest(self, starts: np.ndarray, other_max_scores: np.ndarray) -> np.ndarray:
        """Return the furthest feasible end for each start, given the other text's maximum score."""
        return (
            np.searchsorted(
                -self._best_ahead, other_max_scores - self.before[starts], "right"
            )
            - 1
        )


def _are_similar_with_repeats(
    span: np.ndarray, source_span: np.ndarray, overlap: int, rule: "PassageRule"
) -> bool:
    """Check whether two spans meet the similarity threshold when repeated shingles are counted.

    Uses the distinct shingle `overlap` if sufficient, otherwise the longest common subsequence.
    """
    size = len(span) + max(len(source_span), rule.tokens)
    min_overlap = -(-rule.min_percent * size // (100 + rule.min_percent))
    if overlap >= min_overlap:
        return True
    vocab_size = max(span.max(), source_span.max()) + 1
    max_overlap = np.minimum(
        *(np.bincount(seq, minlength=vocab_size) for seq in (span, source_span))
    ).sum()
    return (
        max_overlap >= min_overlap
        and _lcs_length(span.tolist(), source_span.tolist()) >= min_overlap
    )


def _lcs_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length (bit-parallel, one bit per item of `right`)."""
    position_masks = defaultdict(int)
    for position, value in enumerate(right):
        position_masks[value] |= 1 << position
    unmatched = full_mask = (1 << len(right)) - 1
    for value in left:
        matches = unmatched & position_masks[value]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - unmatched.bit_count()


def _max_span_ends(
    is_shared: np.ndarray,
    previous: np.ndarray,
    target_words: np.ndarray,
    rule: "PassageRule",
) -> np.ndarray:
    """Return an upper bound on the end of a duplicate span starting at each shingle.

    The bound is -1 where no such span can cover a target word.
    """
    max_ends = np.full(len(is_shared), -1)
    shared = np.flatnonzero(is_shared)
    scores = _score_shingles(is_shared, rule)
    gap_starts = shared[:-1][np.diff(shared) - rule.shingle_words >= rule.min_words] + 1
    scores[gap_starts] = -100 * len(scores)
    prefix_sums = np.cumsum(scores)[shared]
    suffix_max = np.maximum.accumulate(prefix_sums[::-1])
    ends = shared[::-1][np.searchsorted(suffix_max, prefix_sums - scores[shared])]
    if np.count_nonzero(previous >= 0) > _REPETITION_THRESHOLD * len(previous):
        # Repeated shingles inflate the scores, so rescore each shared run on distinct shingles.
        run_starts = np.flatnonzero(np.diff(shared, prepend=-2) > 1)
        for run_start, run_stop in zip(run_starts, [*run_starts[1:], len(shared)]):
            span = slice(shared[run_start], ends[run_start] + 1)
            set_scores = np.cumsum(
                _score_shingles(is_shared[span], rule) * (previous[span] < span.start)
            )
            end = span.start + np.flatnonzero(is_shared[span] & (set_scores >= 0))[-1]
            ends[run_start:run_stop] = np.minimum(ends[run_start:run_stop], end)
    is_valid = (ends - shared + 1 >= rule.tokens) & _covers_any_word(
        shared, ends, target_words, rule
    )
    max_ends[shared[is_valid]] = ends[is_valid]
    return max_ends


def _score_shingles(is_shared: np.ndarray, rule: "PassageRule") -> np.ndarray:
    """Score shingles so a duplicate span sums to at least 0, over distinct or all shingles."""
    return np.where(is_shared, 100 - rule.min_percent, -rule.min_percent)


def _covers_any_word(
    starts: np.ndarray, ends: np.ndarray, words: np.ndarray, rule: "PassageRule"
) -> np.ndarray:
    return np.searchsorted(words, starts) < np.searchsorted(
        words, ends + rule.shingle_words
    )


def _run_starts(doc: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position pairs where maximal matching runs start, sorted by position in `doc`."""
    base = len(doc) + len(source) + 2
    doc_bigrams = doc * base + np.concatenate([[base - 1], doc[:-1]])
    source_bigrams = source * base + np.concatenate([[base - 2], source[:-1]])
    order = np.argsort(source_bigrams)
    bounds = np.stack(
        [doc * base, doc_bigrams, doc_bigrams + 1, (doc + 1) * base], axis=1
    )
    starts, ends = np.searchsorted(source_bigrams[order], bounds).reshape(-1, 2).T
    lengths = ends - starts
    return (
        np.repeat(np.arange(len(starts)) // 2, lengths),
        order[concat_ranges(starts, lengths)],
    )


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1. Values must be small ints."""
    repeated = np.flatnonzero(np.bincount(values)[values] > 1)
    previous = np.full(len(values), -1)
    order = repeated[np.argsort(values[repeated], kind="stable")]
    same_as_next = np.flatnonzero(np.diff(values[order]) == 0)
    previous[order[same_as_next + 1]] = order[same_as_next]
    return previous


def _count_up_to(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return positions.searchsorted(limits, "right")
