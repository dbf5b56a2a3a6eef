"""Build suffix arrays (by two-stage sorting) and longest common prefix (LCP) arrays within a task.

See H. Itoh and H. Tanaka, "An Efficient Method for In Memory Construction of Suffix Arrays" (SPIRE
1999). Suffixes are only compared up to a given depth, as longer matches need not be distinguished.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reqsift.llm.arrays import positions_in_runs, find_runs

_BYTE_VALUES = 256
_BYTES_PER_COMPARISON = 1 << 18


def sort_suffixes(text: np.ndarray, is_selected: np.ndarray, depth: int) -> np.ndarray:
    """Return the selected positions, sorted by the first ``depth`` bytes of their suffixes.

    Only suffixes smaller than their successor are sorted directly. The order of the rest is induced
    from their successors, so any successors they depend on are sorted as well.
    """
    padded = np.concatenate(
        [text, np.zeros(depth, np.uint8), np.uint8([_BYTE_VALUES - 1])]
    )
    starts, sizes = find_runs(padded)
    run_bytes = padded[starts]
    is_smaller = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], True), sizes)
    is_selected = np.append(is_selected, np.zeros(depth + 1, bool))
    is_required = is_selected.copy()
    is_required[1:] |= (
        _last_flagged_positions(is_selected) > _last_flagged_positions(is_smaller)
    )[:-1]

    direct = np.flatnonzero(is_required & is_smaller)
    prefixes = sliding_window_view(padded, depth)[direct].view(f"V{depth}").ravel()
    direct = direct[np.argsort(prefixes, kind="stable")]
    order = _induced_sort(
        padded, direct, is_required & ~is_smaller, np.repeat(starts, sizes)
    )
    return order[is_selected[order]]


def _last_flagged_positions(flags: np.ndarray) -> np.ndarray:
    """Return the 1-based index of the last set flag at or before each position, or 0 if none."""
    return np.maximum.accumulate(flags * np.arange(1, len(flags) + 1, dtype=np.uint32))


def _induced_sort(
    text: np.ndarray, direct: np.ndarray, is_induced: np.ndarray, run_start: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in order, inducing each suffix's predecessor into a later bucket.

    Within a bucket, induced suffixes precede directly sorted ones.
    """
    queues = [[direct[:0]] for _ in range(_BYTE_VALUES)]
    order = [direct[:0]]
    bounds = np.searchsorted(text[direct], np.arange(_BYTE_VALUES + 1))
    for byte, queue in enumerate(queues):
        induced = np.concatenate(queue)
        presorted = direct[bounds[byte] : bounds[byte + 1]]
        if not len(induced) and not len(presorted):
            continue
        # A run of identical bytes induces into its own bucket, one position back per scan step.
        steps = positions_in_runs(run_offsets := induced - run_start[induced]) + 1
        in_runs = (np.repeat(induced, run_offsets) - steps)[
            np.argsort(steps, kind="stable")
        ]
        order.append(
            bucket := np.concatenate([induced, in_runs[is_induced[in_runs]], presorted])
        )

        predecessors = bucket[is_induced[bucket - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        starts, sizes = find_runs(first_bytes := text[predecessors])
        for target, start, size in zip(
            first_bytes[starts].tolist(), starts, sizes, strict=True
        ):
            if target > byte:
                queues[target].append(predecessors[start : start + size])
    return np.concatenate(order)


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes, capped at ``depth``.

    Every suffix must be at least ``depth`` bytes long.
    """
    prefixes = sliding_window_view(text, depth)
    chunk_size = _BYTES_PER_COMPARISON // depth + 1
    lengths = np.empty(max(0, len(order) - 1), np.int64)
    for start in range(0, len(lengths), chunk_size):
        rows = prefixes[order[start : start + chunk_size + 1]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lengths[start : start + chunk_size] = np.where(
            (first_diff > 0) | differs[:, 0], first_diff, depth
        )
    return lengths
