"""Deficit round-robin (Shreedhar and Varghese, 1995) over token queues, one round per window."""

from bisect import bisect_right
from functools import lru_cache

import numpy as np

# Scheduling can resume at any multiple of this many windows.
WINDOWS_PER_CHUNK = 128


class DeficitRoundRobin:
    """Schedules how many tokens each queue contributes to each window.

    In every round a queue's deficit grows by its share of the window. It then sends as many whole
    tokens as its deficit allows and carries the rest over. An exhausted queue's share is
    redistributed to the others, so all windows but the last are full.

    Each queue's sent count and deficit after a given number of tokens can be computed directly
    from the weights. Any task can therefore resume at the start of a chunk, with the deficits
    carried over from earlier windows, without replaying those windows.
    """

    def __init__(self, lengths: np.ndarray, weights: np.ndarray, window_size: int):
        self._lengths = lengths
        self._weights = weights / weights.sum()
        self._window = window_size
        self._total = int(lengths.sum())
        self._stretches = range(-(-self._total // (window_size * WINDOWS_PER_CHUNK)))
        self._state = lru_cache(4096)(self._state_before)
        self._grants = lru_cache(256)(self._play)

    def turns(self, queue: int, start: int, stop: int) -> tuple[np.ndarray, ...]:
        """Return a queue's consecutive turns that cover its tokens from ``start`` to ``stop``.

        Each turn has a window index, a token offset in the queue, and an offset in the window.
        """
        first_chunk, last_chunk = (
            bisect_right(self._stretches, token, key=lambda n: self._state(n)[0][queue])
            - 1
            for token in (start, stop - 1)
        )
        turns = []
        for chunk in range(first_chunk, last_chunk + 1):
            sent = self._state(chunk)[0][queue]
            if sent < self._state(chunk + 1)[0][queue]:
                grants = self._grants(chunk)
                sizes = grants[:, queue]
                windows = chunk * WINDOWS_PER_CHUNK + np.arange(len(grants))
                columns = (
                    windows,
                    sent + np.cumsum(sizes) - sizes,
                    grants[:, :queue].sum(axis=1),
                )
                turns.append(np.array(columns)[:, sizes > 0])
        return tuple(np.concatenate(turns, axis=1))

    def _state_before(self, chunk: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each queue's sent token count and deficit at the start of a chunk."""
        total_sent = min(chunk * WINDOWS_PER_CHUNK * self._window, self._total)

        def compute_quotas(credit: int) -> np.ndarray:
            return np.minimum(float(credit) * self._weights, self._lengths)

        def round_quotas(credit: int) -> np.ndarray:
            return np.rint(compute_quotas(credit)).astype(np.int64)

        low = 0
        high = 2 * int((self._lengths / self._weights).max())
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high)
                if round_quotas(middle).sum() < total_sent
                else (low, middle)
            )
        sent = round_quotas(low)
        sent += _allocate_in_order(round_quotas(high) - sent, total_sent - sent.sum())
        return sent, compute_quotas(low) - sent

    def _play(self, chunk: int) -> np.ndarray:
        """Simulate a chunk's rounds and return the tokens granted, by window and queue."""
        sent, deficits = self._state(chunk)
        backlog = self._state(chunk + 1)[0] - sent
        grants = np.zeros((-(-backlog.sum() // self._window), len(backlog)), np.int64)
        for window_grants in grants:
            capacity = min(self._window, backlog.sum())
            while capacity:
                is_active = backlog > 0
                shares = self._weights * is_active
                deficits = deficits * is_active
                deficits += (capacity - deficits.sum()) / shares.sum() * shares
                quotas = np.maximum(deficits, 0).astype(np.int64)
                # Leftover capacity goes to the largest remainders and is charged to their deficits.
                priority_order = np.where(is_active, quotas - deficits, np.inf).argsort(
                    kind="stable"
                )
                quotas[priority_order[: max(capacity - quotas.sum(), 0)]] += 1
                allocated = _allocate_in_order(np.minimum(quotas, backlog), capacity)
                window_grants += allocated
                backlog -= allocated
                deficits -= allocated
                capacity -= allocated.sum()
        return grants


def _allocate_in_order(requests: np.ndarray, capacity: int) -> np.ndarray:
    """Fill requests in order until the capacity is exhausted."""
    return np.minimum(requests, np.maximum(capacity - requests.cumsum() + requests, 0))
