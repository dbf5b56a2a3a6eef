"""Literals, ratios and percentiles with well-defined edge cases."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def typed_literal(value: Sequence | Mapping, ddl: str) -> Column:
    """Convert a nested Python value of any size to a single literal of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the quotient rounded half to even, or null if the denominator is 0."""
    return F.bround(F.try_divide(numerator, denominator), decimals)


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum ``count`` over the rows that satisfy ``where``, returning 0 if there are none."""
    count = F.col(count) if isinstance(count, str) else count
    return F.coalesce(F.sum(count if where is None else F.when(where, count)), F.lit(0))


def histogram_percentile(
    value_col: str, count_col: str, percent: int, window: WindowSpec | None = None
) -> Column:
    """Aggregate a histogram into an exact, linearly interpolated percentile.

    Each row holds a distinct ``value_col``, its ``count_col``, and the columns
    ``<count_col>_below`` and ``<count_col>_total``. Ranks are kept as integers scaled by 100, so a
    percentile that falls on a value returns exactly that value.
    """
    target_rank = (F.col(f"{count_col}_total") - 1) * percent
    start_rank = F.col(f"{count_col}_below") * 100

    def aggregate_max(column: Column) -> Column:
        return F.max(column) if window is None else F.max(column).over(window)

    has_rows = F.col(count_col) > 0
    lower = aggregate_max(
        F.when(has_rows & (start_rank <= target_rank), F.col(value_col))
    )
    upper = aggregate_max(
        F.when(has_rows & (start_rank < target_rank + 100), F.col(value_col))
    )
    return lower + (upper - lower) * aggregate_max(target_rank % 100 / 100)
