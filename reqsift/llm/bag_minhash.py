"""Compute word shingle multisets (bags), BagMinHash signatures and exact overlap within a task.

The signature follows O. Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (KDD
2018). The weighted Jaccard similarity of two bags is the sum of the minimum counts divided by the
sum of the maximum counts, and each signature value matches with exactly that probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reqsift.llm.arrays import offsets, owners, positions_in_runs, find_runs, splitmix64
from reqsift.llm.words import split_lowercase_words

# Leaves room in a 64-bit key for a text's index within its chunk, or for a tier index.
SHINGLE_BITS = 48

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_PRODUCT = 1_024


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles and their counts per text; ``sizes`` holds each text's total count."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Return a distinct hash for each occurrence of a shingle, converting bags to sets."""
        occurrence_idx = positions_in_runs(self.counts).astype(np.uint64)
        return np.repeat(self.shingles, self.counts) + occurrence_idx * _GOLDEN_RATIO


def shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count the lowercase ``width``-word shingles in a chunk. A shorter text is one shingle."""
    words = split_lowercase_words(texts)
    padded = np.zeros(len(words.codes) + width * len(texts), dtype=np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = words.hashes()
    rolling = padded
    for step in range(1, width):
        rolling = rolling[:-1] * _GOLDEN_RATIO + padded[step:]
    sizes = np.maximum(words.counts - width + 1, 1)
    bag_ids = owners(sizes)
    hashes = splitmix64(
        rolling[offsets(words.counts + width)[bag_ids] + positions_in_runs(sizes)]
    )
    keys = np.sort(
        bag_ids.astype(np.uint64) << SHINGLE_BITS | hashes >> (64 - SHINGLE_BITS)
    )
    starts, counts = find_runs(keys)
    bag_ids, shingles = np.divmod(keys[starts], np.uint64(1 << SHINGLE_BITS))
    return ShingleBags(bag_ids.astype(np.intp), shingles, counts, sizes)


def minhash_signatures(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute each bag's signature: the earliest Poisson arrival time in each of ``length`` slots.

    Weights are discretised into the levels 1, 2, 3, ..., and each level of each shingle emits
    points at rate 1. Levels are grouped into the tiers {1}, {2}, {3, 4}, {5..8}, ... with one
    Poisson process per tier. Each point is assigned a random level in its tier and accepted only if
    the shingle's count is at least that level, so the cost per shingle is logarithmic in its count.
    A process stops once it exceeds its signature's maximum, usually at the first point for long texts.
    """
    tier_counts = np.frexp(bags.counts - 1)[1] + 1
    shingle_idx = owners(tier_counts)
    tier = positions_in_runs(tier_counts)
    levels_below = (1 << tier) >> 1
    rate = np.maximum(levels_below, 1)
    residual = bags.counts[shingle_idx] - levels_below
    seed = splitmix64(
        bags.shingles[shingle_idx] | tier.astype(np.uint64) << SHINGLE_BITS
    )
    bag_ids = bags.owners[shingle_idx]
    elapsed = np.zeros(len(seed))
    num_draws = 0

    signature = np.full((len(bags.sizes), length), np.inf)
    while len(seed):
        draw_ids = (
            np.arange(num_draws, num_draws + max(1, num_draws // 2), dtype=np.uint64)[
                :, None
            ]
            + 1
        )
        bits = splitmix64(seed + draw_ids * _GOLDEN_RATIO)
        wait_times = -np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53)
        times = elapsed + np.cumsum(wait_times, axis=0) / rate
        samples = (splitmix64(bits) >> 1).view(np.int64)
        slot = ((samples >> 31) * length) >> 32
        accepted = (samples & (rate - 1)) < residual
        np.minimum.at(
            signature.ravel(), (bag_ids * length + slot)[accepted], times[accepted]
        )

        active = np.flatnonzero(times[-1] < signature.max(axis=1)[bag_ids])
        seed = seed[active]
        bag_ids = bag_ids[active]
        rate = rate[active]
        residual = residual[active]
        elapsed = times[-1, active]
        num_draws = num_draws + len(draw_ids)
    return signature


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per bag and band. Keys match when all of the band's values match."""
    values = signature.view(np.uint64).reshape(len(signature), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(values.shape[2]):
        keys = splitmix64(keys * _GOLDEN_RATIO + values[:, :, row])
    return keys.view(np.int64)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the matrix of pairwise intersection sizes for up to a few thousand sets.

    Elements that occur in the same sets are merged into one weighted column before multiplying.
    """
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = owners(sizes)[order]
    starts, counts = find_runs(elements[order])
    membership_hash = np.add.reduceat(splitmix64(set_ids.astype(np.uint64) + 1), starts)
    shared = np.flatnonzero(counts > 1)
    _, first_idx, weights = np.unique(
        membership_hash[shared], return_index=True, return_counts=True
    )

    exact_dtype = np.float32 if sizes.max() < 1 << 24 else np.float64
    overlap = np.zeros((len(sets), len(sets)), exact_dtype)
    for offset in range(0, len(first_idx), _COLUMNS_PER_PRODUCT):
        columns = shared[first_idx[offset : offset + _COLUMNS_PER_PRODUCT]]
        col_idx = owners(counts[columns])
        incidence = np.zeros((len(sets), len(columns)), exact_dtype)
        incidence[
            set_ids[starts[columns][col_idx] + positions_in_runs(counts[columns])],
            col_idx,
        ] = 1
        overlap += (
            incidence
            * weights[offset : offset + _COLUMNS_PER_PRODUCT].astype(exact_dtype)
        ) @ incidence.T
    np.fill_diagonal(overlap, sizes)
    return overlap


def cluster_by_similarity(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Label each set with the lowest index in its connected component (Jaccard >= ``threshold``)."""
    overlap = pairwise_intersection_sizes(sets)
    sizes = overlap.diagonal().astype(np.float64)
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            row = stack.pop()
            is_similar = overlap[row] / (sizes[row] + sizes - overlap[row]) >= threshold
            neighbours = np.flatnonzero(is_similar & (labels < 0))
            labels[neighbours] = root
            stack += neighbours[neighbours != row].tolist()
    return labels
