"""Exact, deterministic stratified splitting without sorting or shuffling the rows.

Each request id gets a seeded 64-bit hash, and the lowest hashes of each label are held out. The
hash is one-to-one on ids, so there are no ties. The cutoff is found by radix selection, resolving
12 bits per scan of two narrow columns; the split is then a per-row comparison against it.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.functions.numeric import rounded_ratio
from reqsift.operators import metrics
from reqsift.sources.tables import create_literal_table

DEFAULT_HOLDOUT_FRACTION = 0.2
DEFAULT_SEED = 42

# Low-order hash bits ignored by each scan, so at most 4,096 counts per label reach the driver.
_IGNORED_BITS = (52, 40, 28, 16, 4, 0)


def _lookup_by_label(values: dict[int, int]) -> Column:
    pairs = [F.lit(number).cast("long") for pair in values.items() for number in pair]
    lookup = F.create_map(*pairs).cast("map<long, long>")
    return F.try_element_at(lookup, F.col("label").cast("long"))


def _find_holdout_cutoffs(
    rows: DataFrame, id_hash: Column, share: Fraction
) -> dict[int, int]:
    """Find each label's inclusive holdout cutoff by refining a histogram of hash prefixes."""
    cutoffs = {}
    remaining_counts = {}
    candidates = rows
    for shift in _IGNORED_BITS:
        prefix = F.shiftright(id_hash, shift)
        histogram = (
            candidates.groupBy("label", prefix.alias("prefix"))
            .count()
            .toArrow()
            .to_pandas()
        )
        unresolved_prefixes = {}
        for label, buckets in histogram.sort_values("prefix").groupby("label"):
            label = int(label)
            cumulative_counts = buckets["count"].cumsum().to_numpy()
            target = remaining_counts.setdefault(
                label, int(share * int(cumulative_counts[-1]) + Fraction(1, 2))
            )
            if target == 0:
                continue
            cutoff_index = int(np.searchsorted(cumulative_counts, target))
            cutoff_prefix = int(buckets["prefix"].iloc[cutoff_index])
            cutoffs[label] = ((cutoff_prefix + 1) << shift) - 1
            if cumulative_counts[cutoff_index] > target:
                unresolved_prefixes[label] = cutoff_prefix
                remaining_counts[label] -= (
                    int(cumulative_counts[cutoff_index - 1]) if cutoff_index else 0
                )
        if not unresolved_prefixes:
            return cutoffs
        candidates = rows.where(prefix == _lookup_by_label(unresolved_prefixes))
    raise ValueError("Cannot split exactly: request_id is not unique")


def stratified(
    rows: DataFrame,
    share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    held_out: str = "test",
) -> DataFrame:
    """Return the labelled rows with a ``split`` column: ``held_out`` for the fraction ``share`` of
    each label, rounded to the nearest row, and 'train' for the rest."""
    if not 0 <= share <= 1:
        raise ValueError(f"The held-out share must be between 0 and 1, not {share}")
    rows = metrics.filter_labelled(rows)
    id_hash = F.xxhash64(F.lit(seed).cast("long"), F.col("request_id").cast("long"))
    cutoffs = _find_holdout_cutoffs(rows, id_hash, Fraction(str(share)))
    return rows.withColumn(
        "split",
        F.when(id_hash <= _lookup_by_label(cutoffs), held_out).otherwise("train"),
    )


def class_balance(rows: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Compute the size, class counts and attack ratio of each named split, including empty ones."""
    split_names = create_literal_table(rows.sparkSession, zip(splits), "split string")
    counts = metrics.fill_missing_counts(
        split_names, rows.groupBy("split").agg(*metrics.row_counts()), ["split"]
    )
    return counts.withColumn(
        "attack_ratio", rounded_ratio("attack_rows", "row_count", 4)
    )


def select_split(rows: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the ``split`` column."""
    return rows.where(F.col("split") == split).drop("split")
