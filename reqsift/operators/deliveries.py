"""Deduplicate repeated deliveries of a request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.operators.ranking import top_per_group

# The columns that identify a delivery. Rows with the same key are duplicates.
DELIVERY_KEY = ("request_id", "delivered_at")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, preserving nulls in other columns.

    Each task drops older versions locally before the shuffle, so hot keys do not cause
    skew.
    """
    return top_per_group(df, key_cols, [F.desc(version_col)], 1).drop("position")


def latest_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id`` and the given columns from each request's latest delivery.

    Derive flags and counts from text columns first, so that only narrow columns are shuffled.
    """
    projected = deliveries.select(*DELIVERY_KEY, *columns)
    return latest_per_key(projected, ["request_id"], "delivered_at").drop(
        "delivered_at"
    )
