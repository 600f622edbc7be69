"""Deficit round-robin scheduling over token queues (Shreedhar and Varghese, 1996).

In every round each queue is credited its share of one window, and sends as many whole tokens as its
credit covers. The remainder, the deficit, carries over to the next round. Credit uses integer
arithmetic, so advancing many rounds at once gives exactly the same state as running them one by
one. This lets a task compute the deficits of all earlier partitions without waiting for them.
"""

import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

# Fixed-point scale: the number of credit units per token.
_TOKEN = 1 << 48


@dataclass(frozen=True)
class RoundRobin:
    """Scheduler state between two rounds. Each tuple has one entry per queue."""

    window: int
    lengths: tuple[int, ...]
    weights: tuple[float, ...]
    sent: tuple[int, ...]
    deficits: tuple[int, ...]

    @classmethod
    def start(
        cls, window: int, lengths: Sequence[int], weights: Sequence[float]
    ) -> "RoundRobin":
        """Return the initial state for queues with the given lengths in tokens."""
        zeros = (0,) * len(lengths)
        return cls(window, tuple(lengths), tuple(weights), zeros, zeros)

    def boundaries(self, first_window: int) -> Iterator[list[int]]:
        """Yield the tokens sent per queue before each window from ``first_window``, then totals."""
        total_tokens = sum(self.lengths)
        position = min(first_window * self.window, total_tokens)
        state = self._last_round_within(position)
        next_state = state._after(1)
        while position < total_tokens:
            while sum(next_state.sent) <= position:
                state = next_state
                next_state = next_state._after(1)
            # The window boundary falls inside this round, in which queues are served in order.
            remaining, sent = position - sum(state.sent), []
            for before, after in zip(state.sent, next_state.sent):
                sent.append(min(after, before + remaining))
                remaining -= sent[-1] - before
            yield sent
            position += self.window
        yield list(self.lengths)

    def _quanta(self) -> list[int]:
        """Return each queue's credit per round, redistributing the shares of exhausted queues."""
        active = [sent < length for sent, length in zip(self.sent, self.lengths)]
        weights = [
            weight * is_active for weight, is_active in zip(self.weights, active)
        ]
        if not any(weights):
            weights = active
        total_weight = sum(weights) or 1
        return [
            round(weight / total_weight * self.window * _TOKEN) for weight in weights
        ]

    def _after(self, rounds: int) -> "RoundRobin":
        """Return the state ``rounds`` rounds later. No queue may empty before the final round."""
        credits = [
            deficit + rounds * quantum
            for deficit, quantum in zip(self.deficits, self._quanta())
        ]
        sent = [
            min(length, before + credit // _TOKEN)
            for length, before, credit in zip(self.lengths, self.sent, credits)
        ]
        return replace(
            self,
            sent=tuple(sent),
            deficits=tuple(credit % _TOKEN for credit in credits),
        )

    def _rounds_until_one_is_dry(self) -> int:
        queues = zip(self.lengths, self.sent, self.deficits, self._quanta())
        return min(
            -((deficit - (length - sent) * _TOKEN) // quantum)
            for length, sent, deficit, quantum in queues
            if quantum
        )

    def _last_round_within(self, max_tokens: int) -> "RoundRobin":
        state = self
        while state.sent != state.lengths:
            rounds = state._rounds_until_one_is_dry()
            if state._sent_after(rounds) > max_tokens:
                upper_bound = bisect.bisect_right(
                    range(rounds), max_tokens, key=state._sent_after
                )
                return state._after(upper_bound - 1)
            state = state._after(rounds)
        return state

    def _sent_after(self, rounds: int) -> int:
        return sum(self._after(rounds).sent)
