"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from patronage.plans import sql


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def get_expected_rows(data_dir: str, query_name: str) -> list[dict]:
    """Return the result rows of the named reference query."""
    return run_sql(data_dir, sql.build_query(query_name))


def collect_rows(frame: DataFrame) -> list[dict]:
    return [row.asDict() for row in frame.collect()]


def get_single_row(frame: DataFrame) -> dict:
    (row,) = collect_rows(frame)
    return row


def index_by_key(rows: DataFrame | Iterable[dict], *key: str) -> dict:
    """Index rows by the key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    rows_by_key = {
        tuple(row[k] for k in key) if len(key) > 1 else row[key[0]]: row for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a relative tolerance."""
    actual, expected = (
        collect_rows(t) if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched = [
            name
            for name in actual_row
            if not is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n got  {actual_row}\n want {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [
        v for v in row.values() if v is not None and not isinstance(v, float)
    ]
    return (
        [f"{v:.4f}" if isinstance(v, Decimal) else str(v) for v in exact_values],
        [v is None for v in row.values()],
        [v for v in row.values() if isinstance(v, float)],
    )


def is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected


def rows_scanned(frame: DataFrame) -> int:
    """Execute a DataFrame and return the number of rows its Parquet scans actually decode."""

    def visit(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return visit(node.plan())
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        return sum(
            visit(node.children().apply(i)) for i in range(node.children().size())
        )

    frame.collect()
    return visit(frame._jdf.queryExecution().executedPlan())


def measure_rows_per_task(frame: DataFrame) -> float:
    """Execute a DataFrame and return the highest mean rows per reduce task of any shuffle."""

    def visit(node, coalesced_partitions: int | None = None) -> float:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if node_type == "AQEShuffleReadExec":
            return visit(node.child(), node.partitionSpecs().size())
        if node_type.endswith("QueryStageExec"):
            return visit(node.plan(), coalesced_partitions)
        rows_per_task = [
            visit(node.children().apply(i)) for i in range(node.children().size())
        ]
        if node_type == "ShuffleExchangeExec":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            rows_per_task.append(
                row_count / (coalesced_partitions or node.numPartitions())
            )
        return max(rows_per_task, default=0)

    frame.collect()
    return visit(frame._jdf.queryExecution().executedPlan())


def rows_shuffled(frame: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def visit(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return visit(node.plan())
        row_count = sum(
            visit(node.children().apply(i)) for i in range(node.children().size())
        )
        if node_type == "ShuffleExchangeExec":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    frame.collect()
    return visit(frame._jdf.queryExecution().executedPlan())
