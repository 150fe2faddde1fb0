"""Anchored windows: a way to find equal passages without comparing every word.

Of the short word groups inside a window of words, the one with the least hash is
the window's anchor. Equal windows have equal anchors at the same place.
Neighbouring windows mostly share an anchor; together they form a run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from noctua.llm.words import Words, mix, window_hashes


@dataclass
class Runs:
    """Runs of windows with one anchor, in text order.

    ``anchor`` and ``run`` are hashes of the anchor and of all the run's windows.
    ``first:first + n`` are its windows in ``starts`` (first word of each window)
    and ``windows`` (hash of each window).
    """

    anchor: np.ndarray
    run: np.ndarray
    first: np.ndarray
    n: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    @property
    def begin(self) -> np.ndarray:
        return self.starts[self.first]


def find_runs(words: Words, group: int, window: int) -> Runs:
    """Runs of all windows of ``window`` words, anchored on groups of ``group``."""
    starts = words.windows(window)
    none = np.empty(0, dtype=np.uint64)
    if not len(starts):
        empty = np.empty(0, dtype=np.int64)
        return Runs(none, none, empty, empty, empty, none)
    hashes = words.hashes()
    groups = window_hashes(hashes, group)
    inside = np.lib.stride_tricks.sliding_window_view(groups, window - group + 1)
    anchor_at = inside.argmin(axis=1)[starts] + starts
    first = np.flatnonzero(np.concatenate(([True], anchor_at[1:] != anchor_at[:-1])))
    windows = window_hashes(hashes, window)[starts]
    n = np.diff(np.append(first, len(starts)))
    run = mix(np.add.reduceat(windows, first) + n.astype(np.uint64))
    return Runs(groups[anchor_at[first]], run, first, n, starts, windows)


def covered(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """Whether each word lies in one of the windows that begin at ``starts``."""
    edges = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def expand(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + n[i] - 1`` of every i."""
    ends = np.cumsum(n)
    return np.arange(n.sum()) + np.repeat(first - (ends - n), n)
