"""Brute-force reference implementation of periodic run detection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def find_periodic_spans(
    words: Sequence, min_words: int, min_repeats: int
) -> Iterator[tuple]:
    """Yield (start, length, period) for each maximal periodic span, across all periods."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(([False], ids[:-period] == ids[period:], [False]))
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                yield start, end + period - start, period


def reference_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return the periodic spans whose period is minimal, sorted by start and then period."""

    def has_minimal_period(start: int, length: int, period: int) -> bool:
        span = words[start : start + length]
        return all(span[shift:] != span[:-shift] for shift in range(1, period))

    runs = [
        run
        for run in find_periodic_spans(words, min_words, min_repeats)
        if has_minimal_period(*run)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]
