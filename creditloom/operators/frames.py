"""Helpers for wide DataFrames: projection, union, schema alignment and per-column aggregation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.numeric import nan_to_null
from creditloom.functions.sqltext import array_of, literal, quoted


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns by their literal, unquoted names."""
    return df.selectExpr(*map(quoted, columns))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection, using SQL expressions over the input."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, by: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by zero or more columns and compute named SQL aggregates."""
    agg_exprs = [
        F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregations.items()
    ]
    return df.groupBy(*by).agg(*agg_exprs)


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return with_expressions(
        df, {name: nan_to_null(quoted(name)) for name in double_columns}
    )


def union_tables(dfs: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union tables by column name, recording each row's source table in the `tag` column."""
    union_df, *other_dfs = (
        df.selectExpr(f"{literal(name)} AS {tag}", "*") for name, df in dfs.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df


def align_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns of `schema` in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({quoted(name) if name in existing_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def pack_features(
    df: DataFrame, features: Sequence[str], into: str = "features"
) -> DataFrame:
    """Replace the feature columns with one array column at the position of the first."""
    array_expr = f"{array_of(map(quoted, features))} AS {into}"
    feature_names = set(features)
    other_columns = [quoted(name) for name in df.columns if name not in feature_names]
    position = min(map(df.columns.index, features), default=len(other_columns))
    return df.selectExpr(
        *other_columns[:position], array_expr, *other_columns[position:]
    )


def unpack_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the `features` array with one named column per element."""
    columns = list(map(quoted, df.columns))
    position = df.columns.index("features")
    elements = [
        f"get(features, {i}) AS {quoted(name)}" for i, name in enumerate(features)
    ]
    return df.selectExpr(*columns[:position], *elements, *columns[position + 1 :])


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that null-skipping aggregates return results for empty input."""
    null_row_df = df.sparkSession.sql(f"SELECT NULL AS {quoted(df.columns[0])}")
    return df.unionByName(null_row_df, allowMissingColumns=True)


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    value_type: str = "double",
    **aggregations: str,
) -> DataFrame:
    """Apply the same aggregates to many columns in one scan.

    Columns are unpivoted into `value`, which the aggregates and `by` can reference. The result has
    a row per `column_name` and group. Map-side partial aggregation prevents skew from hot values.
    """
    values = array_of(f"try_cast({quoted(name)} AS {value_type})" for name in columns)
    unpivoted_df = df.selectExpr("*", f"posexplode({values}) AS (column_no, value)")
    names = array_of(map(literal, columns))
    return aggregate(unpivoted_df, ["column_no", *by], **aggregations).selectExpr(
        f"{names}[column_no] AS column_name", *map(quoted, [*by, *aggregations])
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising `ValueError` if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


def collect_column_statistics(
    df: DataFrame, columns: Sequence[str], **aggregations: str
) -> dict[str, Row]:
    """Collect aggregates of `value` for each column in one wide aggregation, keyed by column."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregations.items())
    template_parts = re.split(r"\bvalue\b", f"struct({fields})")
    agg_exprs = {
        name: f"try_cast({quoted(name)} AS double)".join(template_parts)
        for name in columns
    }
    return aggregate(df, [], **agg_exprs).first().asDict()
