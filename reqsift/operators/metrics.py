"""Evaluation metrics for attack detectors.

Metrics are computed from a *counts table* with ``normal_rows`` and ``attack_rows`` for each
detector outcome. Requests are scanned once to build it; all metrics are derived from the counts.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.functions.numeric import ratio, total
from reqsift.operators.ranking import with_running_totals
from reqsift.sources.tables import create_literal_table

NORMAL, ATTACK = 0, 1
CLASS_COUNTS = ("normal_rows", "attack_rows")
CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
RATES = ("accuracy", "precision", "recall", "f1", "fpr", "fnr")


def filter_labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Keep only the rows labelled as normal or attack."""
    return df.filter(F.col(label).isin(NORMAL, ATTACK))


def class_counts(label: str = "label") -> list[Column]:
    """Return aggregates for ``normal_rows`` and ``attack_rows``, ignoring other labels."""
    return [
        F.count_if(F.col(label) == NORMAL).alias("normal_rows"),
        F.count_if(F.col(label) == ATTACK).alias("attack_rows"),
    ]


def row_counts(label: str = "label") -> list[Column]:
    """Return aggregates for the total ``row_count`` and the two class counts."""
    return [F.count(F.lit(1)).alias("row_count"), *class_counts(label)]


def count_by_class(
    df: DataFrame, *group_cols: Column | str, label: str = "label"
) -> DataFrame:
    """Count normal and attack rows, grouped by ``group_cols``."""
    return df.groupBy(*group_cols).agg(*class_counts(label))


def roll_up_counts(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum class counts up to the coarser grain given by ``group_cols``."""
    return counts.groupBy(*group_cols).agg(
        *[total(name).alias(name) for name in CLASS_COUNTS]
    )


def fill_missing_counts(
    all_keys: DataFrame, counts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``counts`` onto ``all_keys``, filling missing counts with 0."""
    count_cols = [name for name in counts.columns if name not in on]
    return all_keys.join(counts, list(on), "left").fillna(0, count_cols)


def confusion_matrix(
    counts: DataFrame, is_alarm: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix per group, where ``is_alarm`` marks predicted attacks."""
    return counts.groupBy(*by).agg(
        total("normal_rows", ~is_alarm).alias("tn"),
        total("normal_rows", is_alarm).alias("fp"),
        total("attack_rows", ~is_alarm).alias("fn"),
        total("attack_rows", is_alarm).alias("tp"),
    )


def compare_detectors(
    df: DataFrame, alarms: Mapping[str, Column], name_col: str
) -> DataFrame:
    """Compute each detector's confusion matrix in one scan, with its name in ``name_col``."""
    counts = count_by_class(df.withColumns(dict(alarms)), *alarms)
    outcomes = counts.unpivot(CLASS_COUNTS, list(alarms), name_col, "alarm")
    names = create_literal_table(df.sparkSession, zip(alarms), f"{name_col} string")
    return fill_missing_counts(
        names, confusion_matrix(outcomes, F.col("alarm"), [name_col]), [name_col]
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def with_rates(confusion: DataFrame) -> DataFrame:
    """Add the ``RATES`` columns, with attack as the positive class. A zero denominator gives 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNTS)
    return confusion.withColumns(
        {
            "accuracy": ratio(tn + tp, tn + fp + fn + tp),
            **_class_metrics(tp, fp, fn),
            "fpr": ratio(fp, fp + tn),
            "fnr": ratio(fn, fn + tp),
        }
    )


def class_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNTS)
    normal = _class_metrics(tn, fn, fp)
    attack = _class_metrics(tp, fp, fn)
    n_normal = tn + fp
    n_attack = fn + tp
    n_total = tn + fp + fn + tp
    undefined = F.lit(None).cast("double")
    entries = {
        "normal": (normal, n_normal),
        "attack": (attack, n_attack),
        "accuracy": (
            dict.fromkeys(normal, undefined) | {"f1": ratio(tn + tp, n_total)},
            n_total,
        ),
        "macro avg": ({m: (normal[m] + attack[m]) / 2 for m in normal}, n_total),
        "weighted avg": (
            {
                m: ratio(normal[m] * n_normal + attack[m] * n_attack, n_total)
                for m in normal
            },
            n_total,
        ),
    }
    report_rows = [
        F.struct(
            F.lit(entry).alias("entry"),
            *[value.alias(metric) for metric, value in metrics.items()],
            support.alias("support"),
        )
        for entry, (metrics, support) in entries.items()
    ]
    return confusion.select(*by, F.inline(F.array(*report_rows)))


def sweep_thresholds(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix at each integer ``threshold`` from 0 to max ``score`` + 1.

    ``normal_rows`` and ``attack_rows`` count the rows whose score equals the threshold. Group size
    is bounded by the total weight of the group's rules, regardless of traffic volume.
    """
    score = F.col("score")
    threshold = F.col("threshold")
    exploded = roll_up_counts(counts, *by, "score").withColumn(
        "threshold", F.explode(F.sequence(F.lit(0), score + 1))
    )
    alarm_counts = exploded.groupBy(*by, "threshold").agg(
        *[total(name, score == threshold).alias(name) for name in CLASS_COUNTS],
        total("normal_rows", score >= threshold).alias("fp"),
        total("attack_rows", score >= threshold).alias("tp"),
    )
    window = Window.partitionBy(*by)
    return alarm_counts.withColumns(
        {
            "tn": F.max("fp").over(window) - F.col("fp"),
            "fn": F.max("tp").over(window) - F.col("tp"),
        }
    )


def with_best_f1(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add rates to a sweep and flag each group's best F1, breaking ties by lowest threshold."""
    window = Window.partitionBy(*by).orderBy(F.desc("f1"), "threshold")
    return with_rates(sweep).withColumn("is_best", F.row_number().over(window) == 1)


def sweep_report(counts: DataFrame) -> DataFrame:
    """Report precision, recall, F1, accuracy and ``is_best`` for each score threshold."""
    sweep = with_best_f1(sweep_thresholds(counts))
    return sweep.select("threshold", "precision", "recall", "f1", "accuracy", "is_best")


def probability_sweep(counts: DataFrame, probability_col: str) -> DataFrame:
    """Compute the confusion matrix at each ``threshold`` from 0 to 100 percent.

    A probability strictly above the threshold raises an alarm. Counts are first bucketed by the
    highest threshold that each probability exceeds, which reduces them to 101 rows.
    """
    percent = F.round(F.col(probability_col) * 100).cast("int")
    bucket = F.when(F.col(probability_col) > percent / 100, percent).otherwise(
        percent - 1
    )
    thresholds = create_literal_table(
        counts.sparkSession, zip(range(-1, 101)), "threshold int"
    )
    histogram = fill_missing_counts(
        thresholds, roll_up_counts(counts, bucket.alias("threshold")), ["threshold"]
    )
    above = Window.orderBy(F.desc("threshold"))
    below = above.rowsBetween(1, Window.unboundedFollowing)
    specs = {
        "tn": ("normal_rows", below),
        "fp": ("normal_rows", above),
        "fn": ("attack_rows", below),
        "tp": ("attack_rows", above),
    }
    sums = [
        F.zeroifnull(F.sum(col).over(window)).alias(c)
        for c, (col, window) in specs.items()
    ]
    return histogram.select("threshold", *sums).filter(F.col("threshold") >= 0)


def with_budgets(sweep: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Add ``budget_percents``: the false positive budgets met at a threshold but not below it."""
    normal_rows = F.col("tn") + F.col("fp")
    budgets = F.lit(sorted(set(percents))).cast("array<int>")
    met_budgets = F.filter(
        budgets, lambda budget: 100 * F.col("fp") <= budget * normal_rows
    )
    previous = F.coalesce(
        F.lag("budget_percents").over(Window.orderBy("threshold")), F.array()
    )
    annotated = sweep.withColumn("budget_percents", met_budgets)
    return annotated.withColumn(
        "budget_percents", F.array_except("budget_percents", previous)
    )


def verdict_crosstab(counts: DataFrame, col1: str, col2: str) -> DataFrame:
    """Return class counts for all four combinations of two verdicts, with totals per ``col2``."""
    pairs = product((NORMAL, ATTACK), repeat=2)
    grid = create_literal_table(counts.sparkSession, pairs, f"{col1} int, {col2} int")
    crosstab = fill_missing_counts(
        grid, roll_up_counts(counts, col1, col2), [col1, col2]
    )
    window = Window.partitionBy(col2)
    return crosstab.withColumns(
        {f"{col2}_{c}": F.sum(c).over(window) for c in CLASS_COUNTS}
    )


def score_histogram(counts: DataFrame) -> DataFrame:
    """Return class counts for every score from 0 to the maximum + 1, filling gaps with 0."""
    return sweep_thresholds(counts).select(
        F.col("threshold").alias("score"), *CLASS_COUNTS
    )


def area_under_roc(normal_below_col: str) -> list[Column]:
    """Return aggregates for the class counts and ``roc_auc``. Expects one input row per score.

    The AUC is the fraction of (attack, normal) pairs that the score ranks correctly, with ties
    counted as half. It is null if either class is missing.
    """
    concordant = F.sum(
        F.col("attack_rows") * (F.col(normal_below_col) + F.col("normal_rows") / 2)
    )
    total_pairs = total("normal_rows").cast("double") * total("attack_rows")
    counts = [total(name).alias(name) for name in CLASS_COUNTS]
    return [*counts, F.try_divide(concordant, total_pairs).alias("roc_auc")]


def roc_auc(counts: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, for scores of any cardinality."""
    cumulative = with_running_totals(counts, by, score_col, ["normal_rows"])
    return cumulative.groupBy(*by).agg(*area_under_roc("normal_rows_below"))
