"""Helpers for comparing results with DuckDB and reading job reports."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        cells = zip(actual.columns, actual_row, expected_row, strict=True)
        mismatches = {
            name: (left, right)
            for name, left, right in cells
            if not _values_equal(left, right)
        }
        assert (
            not mismatches
        ), f"Row {actual_row[:2]} differs (actual, expected): {str(mismatches)[:500]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_rows(actual, run_sql(sql, str(data_dir)))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(c is None, c) for c in row]
    )


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over plan nodes whose name starts with ``node_prefix``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def report(folder: Path, name: str):
    return json.loads((folder / f"{name}.json").read_text())
