"""A lexicon mapping words to token ids, stored as a minimal acyclic transducer in a flat file.

Each arc consumes a byte and emits token ids. Ids are emitted on the earliest arc that determines
them, so words with the same byte suffix and remaining output share their suffix states (Mihov and
Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001). The file is
memory-mapped, so all workers on a machine share one copy without parsing it.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby
from os.path import commonprefix

import numpy as np

from tidegate.llm.ragged import Ragged

MAX_WORD_BYTES = 64

# End-of-word sentinel, appended after a word's last byte.
_END_LABEL = 256
_NUM_LABELS = 257
_CELL_DTYPE = "<i4"


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Serialize words of at most `MAX_WORD_BYTES` bytes and their token ids as a lexicon file."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Return the state reached by the common prefix of `words`, reusing equivalent states."""
        arcs = []
        for label, group in groupby(words, key=lambda word: word[0][depth]):
            group = list(group)
            output_prefix = commonprefix([ids for _, ids in group])
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(
        sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = [
        (state, *arc) for state, state_arcs in enumerate(states) for arc in state_arcs
    ]
    sections = (
        [root, len(arcs)],
        [state * _NUM_LABELS + label for state, label, _, _ in arcs],
        [target for _, _, target, _ in arcs],
        list(accumulate((len(ids) for *_, ids in arcs), initial=0)),
        [token for *_, ids in arcs for token in ids],
    )
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


class Lexicon:
    """A compiled lexicon backed by a memory-mapped file."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        self._root, self.arcs = data[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        )
        self._outputs = Ragged(ids, offsets)

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return the indices and token ids of known words. Traversal is vectorized across words."""
        # Each word's path has one arc per byte, plus an end-of-word arc.
        labels = np.insert(words.values.astype(np.int32), words.offsets[1:], _END_LABEL)
        paths = Ragged.of_lengths(np.empty(len(labels), np.int64), words.lengths + 1)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.arcs else 0)
        states = np.full(len(active), self._root, np.int32)
        positions = paths.offsets[active]
        while len(active):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.arcs - 1)
            paths.values[positions] = arcs
            has_arc = self._keys[arcs] == keys
            is_word_end = labels[positions] == _END_LABEL
            is_known[active[has_arc & is_word_end]] = True
            pending = np.flatnonzero(has_arc & ~is_word_end)
            active = active[pending]
            states = self._targets[arcs[pending]]
            positions = positions[pending] + 1
        known_idx = np.flatnonzero(is_known)
        return known_idx, paths.take(known_idx).substitute(self._outputs)
