"""Assertion helpers and brute-force reference implementations for the tests."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.sources.schemas import TABLE_TYPES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        for table_name in TABLE_TYPES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and within float tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    sort_fields = [
        field for field in tables[0].schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    left, right = (
        t.sort_by([(field.name, "ascending") for field in sort_fields]) for t in tables
    )
    for name in left.column_names:
        _assert_same_values(name, left[name], right[name])


def _assert_same_values(
    name: str, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(left.is_null(), right.is_null(), f"nulls of {name}")
    if pa.types.is_nested(left.type):
        _assert_same_values(
            name, pc.list_value_length(left), pc.list_value_length(right)
        )
        _assert_same_values(name, pc.list_flatten(left), pc.list_flatten(right))
    elif pa.types.is_floating(left.type):
        values = [
            side.drop_null().cast(pa.float64()).to_numpy() for side in (left, right)
        ]
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-10, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            left.drop_null(), right.drop_null().cast(left.type), name
        )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small DataFrame into pandas for local assertions."""
    return df.toArrow().to_pandas()


def collect_values(df: DataFrame, expression: str) -> list:
    """Evaluate a SQL expression and collect its values in row order."""
    return [value for (value,) in df.selectExpr(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows scanned from Parquet files."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def _sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    stack, total = [execution.executedPlan()], 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().strip() == node_name:
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return total


def pairwise_auc(labels, scores) -> float:
    """Compute the exact ROC AUC by comparing every defaulted loan with every repaid loan."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def brute_force_neighbours(ids, vectors, k: int = 5) -> pa.Table:
    """Find each point's k nearest neighbours, excluding itself, from all pairwise distances."""
    ids = np.asarray(ids)
    vectors = np.asarray(list(vectors))
    rows = []
    for query_id, vector in zip(ids, vectors):
        distances = np.sqrt(np.square(vectors - vector).sum(axis=1))
        order = np.lexsort((ids, distances))
        for rank, neighbour_idx in enumerate(
            order[ids[order] != query_id][:k], start=1
        ):
            rows.append((query_id, rank, ids[neighbour_idx], distances[neighbour_idx]))
    columns = ["id", "neighbour_rank", "neighbour_id", "distance"]
    return pa.table(dict(zip(columns, map(np.array, zip(*rows)))))
