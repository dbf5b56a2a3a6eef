"""Key range filters that enable data skipping when scanning sorted files."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

MAX_RANGES = 64

_NUM_BUCKETS = 1 << 16


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter of at most ``MAX_RANGES`` ranges covering every value of a non-null column.

    The ranges exclude the widest gaps between values, so an outlier does not force a scan of
    everything between it and the other values. Strings have no distance metric and get one range.
    """
    key = F.col(column)
    is_numeric_or_timestamp = isinstance(
        df.schema[column].dataType, NumericType | TimestampType
    )
    numeric_key = key.cast("double") if is_numeric_or_timestamp else F.lit(0.0)
    min_key, max_key = df.agg(F.min(numeric_key), F.max(numeric_key)).first()
    if min_key is None:
        return F.lit(False)
    bucket_id = F.floor(
        (numeric_key - min_key) / ((max_key - min_key) or 1) * _NUM_BUCKETS
    ).alias("slice")
    bounds = df.groupBy(bucket_id).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    # Collect via Arrow to keep timestamps exact when local time is ambiguous.
    buckets = bounds.toArrow().sort_by("slice")
    split_points = _choose_split_points(buckets["slice"].to_numpy())
    lower_bounds = (
        buckets["low"].take([0, *(index + 1 for index in split_points)]).to_pylist()
    )
    upper_bounds = buckets["high"].take([*split_points, len(buckets) - 1]).to_pylist()
    return _combine_with_or(
        [
            key.between(low, high)
            for low, high in zip(lower_bounds, upper_bounds, strict=True)
        ]
    )


def _choose_split_points(bucket_ids: np.ndarray) -> list[int]:
    """Choose the fewest split points that keep coverage within 25% of ``MAX_RANGES`` ranges."""
    gaps = np.diff(bucket_ids) - 1
    widest_gap_indices = np.argsort(-gaps, kind="stable")[: MAX_RANGES - 1]
    coverage = bucket_ids[-1] + 1 - np.cumsum([0, *gaps[widest_gap_indices]])
    return sorted(widest_gap_indices[: np.argmax(coverage <= 1.25 * coverage[-1])])


def _combine_with_or(conditions: list[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _combine_with_or(conditions[:mid]) | _combine_with_or(conditions[mid:])
        if mid
        else conditions[0]
    )
