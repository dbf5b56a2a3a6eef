"""Partition a text's sliding windows by content within a task, so equal windows get equal keys.

The *anchor* (minimizer) of a window is the minimum hash of its substrings of a fixed shorter length.
See S. Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).
Adjacent windows usually share an anchor, and a run of such windows is called a *stretch*.
"""

from typing import NamedTuple

import numpy as np

# Small enough for all working arrays to fit in the CPU cache.
_WINDOWS_PER_SLICE = 1 << 14
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_WORD_BYTES = 8


class Stretches(NamedTuple):
    """Window runs. ``uses`` is 2 if the anchor recurs in a run, which may then contain repeats."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Stretches":
        """Select stretches by index array, boolean mask or slice."""
        return Stretches(*(column[selection] for column in self))


def _hash_multiplier(seed: int) -> np.uint64:
    return np.uint64(pow(_GOLDEN_RATIO, seed + 1, 1 << 64))


def _substring_hashes(text: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining pairs of shorter ones."""
    span = min(_WORD_BYTES, length)
    padded = np.append(text, np.zeros(_WORD_BYTES, np.uint8))
    words = np.ndarray(len(text) - span + 1, "<u8", padded, strides=(1,))
    hashes = words * (_hash_multiplier(seed) << np.uint64(8 * (_WORD_BYTES - span)))
    hashes ^= hashes >> 32
    while step := min(span, length - span):
        hashes = hashes[:-step] * _hash_multiplier(span) + hashes[step:]
        span = span + step
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while step := min(span, window_size - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def stretches(
    text: np.ndarray, is_window: np.ndarray, width: int, anchor_bytes: int, seed: int
) -> Stretches:
    """Group the ``width``-byte windows flagged by ``is_window`` into runs that share an anchor."""
    results = [np.empty((len(Stretches._fields), 0), np.int64)]
    for offset in range(0, len(text) - width + 1, _WINDOWS_PER_SLICE):
        mask = is_window[
            offset : min(offset + _WINDOWS_PER_SLICE, len(text) - width + 1)
        ]
        if not mask.any():
            continue
        hashes = _substring_hashes(
            text[offset : offset + len(mask) + width - 1], anchor_bytes, seed
        )
        minima = _sliding_minima(hashes, width - anchor_bytes + 1)
        same_run = (minima[1:] == minima[:-1]) & (mask[1:] == mask[:-1])
        starts = np.flatnonzero(np.append(True, ~same_run))
        # If the anchor is unchanged after its substring leaves the window, that substring repeats.
        anchor_repeats = np.append(
            same_run & (hashes[: len(same_run)] == minima[:-1]), False
        )
        uses = 1 + np.logical_or.reduceat(anchor_repeats, starts)
        columns = (
            offset + starts,
            np.diff(starts, append=len(mask)),
            minima[starts].view("i8"),
            uses,
        )
        results.append(np.array(columns)[:, mask[starts]])
    return Stretches(*np.hstack(results))
