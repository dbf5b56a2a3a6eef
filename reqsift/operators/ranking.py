"""Per-group ranking and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.sources.workspace import materialize


def top_per_group(
    df: DataFrame, by: Sequence[Column | str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark pushes limits of up to 1,000 below the shuffle, so each task shuffles at most ``n`` rows
    per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_running_totals(
    histogram: DataFrame, by: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """For each count column, add ``<count>_below`` (sum over lower values) and ``<count>_total``.

    ``histogram`` has one row per group and value, and a group may have billions of values. Rows
    are therefore range-partitioned and summed per partition, and only the subtotals are combined
    across partitions. The checkpoint ensures both sides of the join see the same partitioning.
    """
    partitioned = histogram.repartitionByRange(*by, value_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)

    def preceding_rows(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_over(count_col, window):
        return F.coalesce(F.sum(count_col).over(window), F.lit(0))

    group_window = Window.partitionBy(*by)
    prior_ranges = preceding_rows(group_window.orderBy("_range"))
    prior_in_range = preceding_rows(
        Window.partitionBy(*by, "_range").orderBy(value_col)
    )
    subtotals = partitioned.groupBy(*by, "_range").agg(
        *[F.sum(c).alias(c) for c in count_cols]
    )
    offsets = subtotals.select(
        *by,
        "_range",
        *[sum_over(c, prior_ranges).alias(f"{c}_below") for c in count_cols],
        *[sum_over(c, group_window).alias(f"{c}_total") for c in count_cols],
    )
    running_totals = {
        f"{c}_below": F.col(f"{c}_below") + sum_over(c, prior_in_range)
        for c in count_cols
    }
    return (
        partitioned.join(offsets, [*by, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
