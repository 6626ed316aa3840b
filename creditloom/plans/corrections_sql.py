"""DuckDB reference queries for the correction tracking jobs."""

from creditloom.plans.encoding_sql import category_scores_sql
from creditloom.plans.ingestion_sql import MERGED_LOANS
from creditloom.plans.loans_sql import PUBLIC_LOANS, format_each
from creditloom.sources.schemas import PUBLIC, TABLE_TYPES

_MERGED_CTE = f"WITH merged AS MATERIALIZED ({MERGED_LOANS})"

MERGED_LOAN_DICTIONARIES = f"{_MERGED_CTE} {category_scores_sql('merged')}"


def _changed_cells_sql(columns: list[str], value_exprs: str) -> str:
    select_template = f"""SELECT loan_id, file_name, '{{0}}' AS column_name,
            CASE WHEN a."{{0}}" IS NULL THEN 'filled' WHEN b."{{0}}" IS NULL THEN 'emptied'
                ELSE 'changed' END AS change, {value_exprs}
        FROM {PUBLIC_LOANS} a JOIN merged b USING (loan_id)
        WHERE a."{{0}}" IS DISTINCT FROM b."{{0}}" """
    return format_each(select_template, columns, " UNION ALL BY NAME ")


_STRING_COLUMNS = [
    name for name, dtype in TABLE_TYPES[PUBLIC].items() if dtype == "string"
]
_NUMERIC_COLUMNS = [name for name in TABLE_TYPES[PUBLIC] if name not in _STRING_COLUMNS]
CORRECTED_CELLS = f"""{_MERGED_CTE}
    {_changed_cells_sql(_NUMERIC_COLUMNS, 'a."{0}"::DOUBLE AS old_number, b."{0}"::DOUBLE AS new_number')}
    UNION ALL BY NAME {_changed_cells_sql(_STRING_COLUMNS, 'a."{0}" AS old_text, b."{0}" AS new_text')}"""
