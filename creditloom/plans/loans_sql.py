"""DuckDB SQL fragments and helpers shared by the reference queries."""

from collections.abc import Iterable

from creditloom.sources.schemas import (
    INTERNET,
    LOAN_SOURCES,
    PUBLIC,
    UNLABELLED,
    get_measure_columns,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results."""
    return separator.join(template.replace("{0}", name) for name in names)


def cells(relation: str, columns: Iterable[str], data_type: str = "DOUBLE") -> str:
    """Build a subquery that unpivots `columns` into `column_name` and value `v`, keeping all columns."""
    name_value_structs = format_each(
        f"""{{column_name: '{{0}}', v: "{{0}}"::{data_type}}}""", columns
    )
    return (
        f"(SELECT *, unnest([{name_value_structs}], recursive := true) FROM {relation})"
    )


# Each loan table, tagged with its source and with NaN replaced by null. Use `isfinite` because
# DuckDB would evaluate `isnan` from Parquet statistics, which exclude NaN.
SOURCE_ROWS = {
    source: f"""(SELECT '{source}' AS source, * REPLACE (
        {format_each("IF(isfinite({0}), {0}, NULL) AS {0}", get_measure_columns(source))}) FROM {source})"""
    for source in LOAN_SOURCES
}
PUBLIC_LOANS = SOURCE_ROWS[PUBLIC]
INTERNET_LOANS = SOURCE_ROWS[INTERNET]
UNLABELLED_LOANS = SOURCE_ROWS[UNLABELLED]
ALL_LOANS = f"({' UNION ALL BY NAME '.join(SOURCE_ROWS.values())})"
TRAINING_LOANS = f"(FROM {ALL_LOANS} WHERE source != 'test_public')"
