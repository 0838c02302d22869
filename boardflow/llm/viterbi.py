"""Viterbi decoding with a constant penalty for switching states."""

from __future__ import annotations

import numpy as np

_STEPS_PER_BATCH = 1024


def find_best_spans(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the (start, exclusive end, state) spans of the best path through integer scores[state, step].

    Uses the Viterbi recurrence, value[s, t] = max(value[s, t - 1], best[t - 1] - penalty) + scores[s, t], with
    each value split into the state's cumulative score and the gain from earlier state switches. The gain is a
    running maximum, so updates are vectorized across steps and repeated until no further switch improves it.
    `penalty` must be positive. Ties are broken by the lowest state and the earliest switch.
    """
    n_states, n_steps = scores.shape
    totals, gains = np.zeros((2, n_states, n_steps + 1), np.int64)
    np.cumsum(scores, axis=1, out=totals[:, 1:])
    for start in range(0, n_steps, _STEPS_PER_BATCH):
        total, gain = (
            values[:, start : start + _STEPS_PER_BATCH + 1]
            for values in (totals, gains)
        )
        gain[:] = gain[:, :1]
        while (
            (switch_gain := (total + gain).max(axis=0) - penalty - total) > gain
        ).any():
            np.maximum.accumulate(np.maximum(gain, switch_gain), axis=1, out=gain)

    spans, end = [], n_steps
    while end:
        state = int((totals[:, end] + gains[:, end]).argmax())
        start = int(gains[state].searchsorted(gains[state, end]))
        spans.append((start, end, state))
        end = start
    return spans[::-1]
