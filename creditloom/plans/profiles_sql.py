"""DuckDB SQL for the results of the profiling jobs."""

from collections.abc import Callable, Iterable

from creditloom.plans.conversion_sql import CLEANED_COLUMNS, cleaned_rows_sql
from creditloom.plans.encoding_sql import DICTIONARY_FIELDS
from creditloom.plans.loans_sql import (
    ALL_LOANS,
    SOURCE_ROWS,
    TRAINING_LOANS,
    cells,
    format_each,
)
from creditloom.sources.schemas import (
    INTERNET,
    LOAN_SOURCES,
    TABLE_TYPES,
    UNLABELLED,
    numeric_columns,
)


def _per_column_sql(
    select_template: str,
    get_columns: Callable[[str], Iterable[str]],
    sources: Iterable[str] = LOAN_SOURCES,
) -> str:
    """Build a query with one row per source and column; `{0}` is the column, `{source}` the table."""
    return " UNION ALL ".join(
        format_each(
            f"(SELECT '{source}' AS source, '{{0}}' AS column_name, {select_template})",
            get_columns(source),
            " UNION ALL ",
        ).replace("{source}", source)
        for source in sources
    )


_NAN_FREE_CTES = "WITH " + ", ".join(
    f"{source}_rows AS {rows_sql}" for source, rows_sql in SOURCE_ROWS.items()
)

COLUMN_DESCRIPTIONS = _NAN_FREE_CTES + _per_column_sql(
    """count(v) AS n, avg(v) AS mean_val, stddev_samp(v) AS std_val, min(v) AS min_val,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, max(v) AS max_val
    FROM (SELECT "{0}"::DOUBLE AS v FROM {source}_rows)""",
    numeric_columns,
)

_CATEGORY_COLUMNS = """class sub_class work_year work_type employer_type industry use post_code region title
    is_default""".split()
VALUE_COUNTS = f"""SELECT column_name, v AS category, count(*) AS loans,
        count(*) / (SELECT count(*) FROM train_internet) AS share,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS count_rank
    FROM {cells(INTERNET, _CATEGORY_COLUMNS, "VARCHAR")} WHERE v IS NOT NULL GROUP BY column_name, v"""

DISTINCT_COUNTS = _NAN_FREE_CTES + _per_column_sql(
    """count(DISTINCT "{0}") AS distinct_values, distinct_values < 20 AS low_cardinality
    FROM {source}_rows""",
    TABLE_TYPES.get,
)

MISSING_VALUES = _per_column_sql(
    """count(*) AS loans, count(*) - count("{0}") AS "nulls",
        count(*) FILTER (typeof("{0}") = 'DOUBLE' AND "{0}"::VARCHAR LIKE '%nan') AS nans,
        ("nulls" + nans) / nullif(loans, 0) AS missing_share, "nulls" + nans > 0 AS has_missing
    FROM {source}""",
    TABLE_TYPES.get,
)

_LOANS_WITH_RAW_COLUMNS = (
    f"(SELECT *, {format_each('{0} AS raw_{0}', CLEANED_COLUMNS)} FROM {ALL_LOANS})"
)
CLEANING_OUTCOMES = (
    f"WITH both_forms AS MATERIALIZED {cleaned_rows_sql(_LOANS_WITH_RAW_COLUMNS)}"
    + _per_column_sql(
        """count(*) FILTER ({0} = raw_{0}) AS kept, count(*) FILTER ({0} < raw_{0}) AS lowered,
        count(*) FILTER ({0} > raw_{0}) AS raised,
        count(raw_{0}) FILTER ({0} IS NULL) AS emptied,
        count({0}) FILTER (raw_{0} IS NULL) AS filled,
        count(*) FILTER (coalesce({0}, raw_{0}) IS NULL) AS still_missing
    FROM both_forms WHERE source = '{source}'""",
        lambda source: [
            name for name in CLEANED_COLUMNS if name in TABLE_TYPES[source]
        ],
    )
)

CATEGORY_COVERAGE = _per_column_sql(
    """count(*) FILTER (seen) AS seen_loans, count(v) FILTER (NOT seen) AS unseen_loans,
        count(*) - count(v) AS null_loans, count(DISTINCT v) FILTER (NOT seen) AS unseen_values,
        seen_loans / nullif(count(*), 0) AS covered_share,
        first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL AND NOT seen) AS top_unseen
    FROM (SELECT {0}::BIGINT AS v, count(*) OVER (PARTITION BY {0}) AS n,
              coalesce({0} IN (SELECT {0} FROM train_public), false) AS seen FROM {source})""",
    lambda _: DICTIONARY_FIELDS,
    [INTERNET, UNLABELLED],
)

GRADE_SUMMARY = f"""
    SELECT source, IF(regexp_full_match(class, '[A-G]'), class, 'other') AS grade,
        count(*) AS loans, count(*) FILTER (is_default = 1) AS defaults,
        defaults / loans AS default_share, avg(income) AS mean_income,
        median(income) AS median_income
    FROM (SELECT *, monthly_payment * year_of_loan / debt_loan_ratio AS amount,
              ln(1 + IF(amount > -1, amount, NULL)) AS income FROM {cleaned_rows_sql(TRAINING_LOANS)})
    GROUP BY source, grade"""
