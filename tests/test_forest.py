"""Random forest tests: holdout performance with the full model, behavior with a few trees."""

import pandas as pd
import pytest

from reqsift.operators import metrics
from reqsift.sources.schemas import FEATURES
from reqsift.sources.tables import read_table
from tests.comparing import report, collect_sorted_tuples
from tests.traffic import make_vector


def make_separable_vectors(num_rows):
    """Build vectors where attacks have high URL entropy and two features are always missing."""
    return [
        make_vector(n, int(n % 4 == 0), url_entropy=3.0 * (n % 4 == 0) + n % 3 / 10)
        | {"url_length": None, "body_length": float("nan")}
        for n in range(num_rows)
    ]


def generate_vectors(spark, num_rows, label_expr, **feature_exprs):
    """Generate labels and features from SQL expressions over ``id``. Features default to 0."""
    columns = [f"double({feature_exprs.get(name, 0)}) AS {name}" for name in FEATURES]
    return spark.range(num_rows).selectExpr(
        "id AS request_id", f"int({label_expr}) AS label", *columns
    )


def test_probability_equal_to_cutoff_is_classified_as_normal(spark):
    schema = "probability double, normal_rows long, attack_rows long"
    counts_df = spark.createDataFrame([(n / 100, 1, 2) for n in range(101)], schema)
    sweep_df = metrics.probability_sweep(counts_df, "probability")
    assert collect_sorted_tuples(sweep_df) == [
        (n, n + 1, 100 - n, 2 * n + 2, 200 - 2 * n) for n in range(101)
    ]
    empty_input_sweep_df = metrics.probability_sweep(counts_df.limit(0), "probability")
    budgets = [
        row[-1]
        for row in collect_sorted_tuples(
            metrics.with_budgets(empty_input_sweep_df, [5, 1])
        )
    ]
    assert budgets == [[1, 5]] + [[]] * 100
