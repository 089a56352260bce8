"""Deficit round-robin scheduling over token queues (Shreedhar and Varghese, SIGCOMM 1995).

In each round every queue is credited its quantum, emits as many whole tokens as its deficit counter
allows, and carries over the remainder. The quanta sum to one window, so each output window mixes
the queues in their target proportions. When a queue is exhausted, its quantum is redistributed.

A deficit counter is credit minus tokens emitted, and credit grows linearly until the next queue is
exhausted. The counters for any round can therefore be derived from a small lookup table, so a task
can resume the schedule at any point with exactly the same deficits as a sequential run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Fixed-point scale for credit: the number of integer units per token.
CREDITS_PER_TOKEN = 2**16
# Number of counters computed per batch, regardless of the number of queues.
_COUNTERS_PER_STEP = 2**18


def allocate_quanta(
    weights: np.ndarray, is_active: np.ndarray, window_size: int
) -> np.ndarray:
    """Split a window among active queues. Zero-weight queues wait until all others are exhausted."""
    shares = (
        weights * is_active if (weights * is_active).any() else is_active.astype(float)
    )
    # A minimum quantum of one token guarantees progress on every visit.
    quanta = np.maximum(
        np.rint(shares / shares.sum() * window_size * CREDITS_PER_TOKEN),
        CREDITS_PER_TOKEN,
    )
    return np.where(shares > 0, quanta, 0).astype(np.int64)


@dataclass(frozen=True)
class Rounds:
    """A schedule split into phases, each ending when a queue is exhausted.

    Stores each phase's first round, initial credits and quanta.
    """

    totals: np.ndarray
    firsts: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, totals: Sequence[int], weights: Sequence[float], window_size: int
    ) -> "Rounds":
        """Build a schedule that drains queues of `totals` tokens in proportion to `weights`."""
        required_credit = np.array(
            [total * CREDITS_PER_TOKEN for total in totals], np.int64
        )
        start_round = 0
        credit = np.zeros_like(required_credit)
        phases = []
        while (credit < required_credit).any():
            quanta = allocate_quanta(
                np.array(weights, float), credit < required_credit, window_size
            )
            phases.append((start_round, credit, quanta))
            n_rounds = int(
                (-((credit - required_credit)[quanta > 0] // quanta[quanta > 0])).min()
            )
            start_round = start_round + n_rounds
            credit = credit + n_rounds * quanta
        start_rounds, credits, quanta = map(
            np.array, zip(*phases or [(0, credit, credit)])
        )
        return cls(required_credit // CREDITS_PER_TOKEN, start_rounds, credits, quanta)

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given position."""
        required_credit = (positions + 1) * CREDITS_PER_TOKEN
        phases = np.zeros(len(queues), int)
        for queue in np.unique(queues):
            mask = queues == queue
            phases[mask] = (
                np.searchsorted(self.credits[:, queue], required_credit[mask]) - 1
            )
        shortfall = required_credit - self.credits[phases, queues]
        return self.firsts[phases] + (shortfall - 1) // self.quanta[phases, queues]

    def visits(
        self, queues: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token range `[start, end)` each queue emits in the given round, and its offset.

        The third array holds the global output offset of each visit's first token.
        """
        starts, ends, output_offsets = np.zeros((3, len(queues)), np.int64)
        batch_size = max(1, _COUNTERS_PER_STEP // len(self.totals))
        for batch_start in range(0, len(queues), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            sent_before = self._sent(rounds[batch])
            sent_after = self._sent(rounds[batch] + 1)
            served_earlier = np.arange(len(self.totals)) < queues[batch, None]
            queue_indices = np.arange(len(sent_before)), queues[batch]
            starts[batch], ends[batch] = (
                sent_before[queue_indices],
                sent_after[queue_indices],
            )
            output_offsets[batch] = np.where(
                served_earlier, sent_after, sent_before
            ).sum(axis=1)
        return starts, ends, output_offsets

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return each queue's cumulative emitted token count at the start of each given round."""
        phases = np.searchsorted(self.firsts, rounds, "right") - 1
        accrued_credit = (rounds - self.firsts[phases])[:, None] * self.quanta[phases]
        return np.minimum(
            (self.credits[phases] + accrued_credit) // CREDITS_PER_TOKEN, self.totals
        )
