"""DuckDB reference queries for the ingestion jobs."""

from creditloom.plans.conversion_sql import ISSUE_DATE_EXPR
from creditloom.plans.loans_sql import ALL_LOANS, PUBLIC_LOANS, format_each
from creditloom.sources.schemas import LOAN_SOURCES, LOAN_TYPES, PUBLIC, TABLE_TYPES

_TEXTS, _INTS, _BIGINTS, _DOUBLES = (
    [name for name in LOAN_TYPES if LOAN_TYPES[name] == data_type]
    for data_type in ("string", "int", "bigint", "double")
)
_SOURCE_COLUMNS = " ".join(
    f"WHEN '{source}' THEN {list(TABLE_TYPES[source])}" for source in LOAN_SOURCES
)
_FIELD = """IF(list_contains(known, '{0}'), nullif(fields[list_position(names, '{0}')], ''), NULL)
    AS "{0}" """
_IS_INVALID_NUMBER = """("{0}" != 'NaN' AND NOT coalesce(regexp_full_match("{0}", '%s')
    AND isfinite(TRY_CAST("{0}" AS %s)), false))"""
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TYPED_COLUMNS = ", ".join(
    (
        f"""IF(status = 'ok', "{name}", NULL) AS "{name}" """
        if data_type == "string"
        else f"""IF(status = 'ok', nullif("{name}", 'NaN'), NULL)::{data_type} AS "{name}" """
    )
    for name, data_type in LOAN_TYPES.items()
)

_CHECKED_LINES = f"""(
    WITH split AS (
        SELECT *, IF(len(string_split(line_text, '"')) % 2 = 1, list_transform(
            regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,"])*),', 1),
            lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)), NULL) AS fields
        FROM (SELECT DISTINCT * FROM loan_csv_lines)),
    headed AS (
        SELECT line.*, header.fields AS names, CASE line.source {_SOURCE_COLUMNS} END AS known
        FROM split line LEFT JOIN (FROM split WHERE line_no = 1) header USING (file_name)
        WHERE line.line_no > 1),
    named AS (SELECT *, {format_each(_FIELD, LOAN_TYPES)} FROM headed),
    judged AS (
        SELECT *, CASE WHEN NOT coalesce(len(fields) = len(names), false) THEN 'shape'
            WHEN nullif(loan_id, 'NaN') IS NULL
                OR {format_each(_IS_INVALID_NUMBER % ("-?[0-9]+", "INT"), _INTS, " OR ")}
                OR {format_each(_IS_INVALID_NUMBER % ("-?[0-9]+", "BIGINT"), _BIGINTS, " OR ")}
                OR {format_each(_IS_INVALID_NUMBER % (_DECIMAL_PATTERN, "DOUBLE"), _DOUBLES, " OR ")} THEN 'type'
            WHEN issue_date IS NOT NULL AND {ISSUE_DATE_EXPR} IS NULL THEN 'date' ELSE 'ok' END AS status
        FROM named)
    SELECT file_name, line_no, source, sent_at, status, {_TYPED_COLUMNS} FROM judged)"""

VALIDATED_LINES = f"""SELECT * EXCLUDE (sent_at) REPLACE ({ISSUE_DATE_EXPR} AS issue_date)
    FROM {_CHECKED_LINES}"""

_PUBLIC_COLUMNS = format_each('"{0}"', TABLE_TYPES[PUBLIC])


def _upsert_sql(lines_sql: str) -> str:
    return f"""
    WITH winners AS (
        FROM {lines_sql} WHERE status = 'ok'
        QUALIFY row_number() OVER (
            PARTITION BY loan_id ORDER BY sent_at DESC, file_name DESC, line_no DESC) = 1)
    SELECT {_PUBLIC_COLUMNS},
        IF(loan_id IN (SELECT loan_id FROM train_public), 'updated', 'inserted') AS outcome,
        file_name
    FROM winners
    UNION ALL
    SELECT {_PUBLIC_COLUMNS}, 'kept', NULL FROM {PUBLIC_LOANS} ANTI JOIN winners USING (loan_id)"""


_PUBLIC_LINES = f"(FROM {_CHECKED_LINES} WHERE source = 'train_public')"
MERGED_LOANS = _upsert_sql(_PUBLIC_LINES)
MERGED_LOANS_FROM_TRUSTED_FILES = _upsert_sql(
    f"""(FROM {_PUBLIC_LINES} WINDOW file AS (PARTITION BY file_name)
        QUALIFY 100 * sum((status != 'ok')::INT) OVER file <= 3 * count(*) OVER file)"""
)

STACKED_LOANS = f"""SELECT source, {format_each('"{0}"', LOAN_TYPES)}
    FROM (SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", _TEXTS)}) FROM {ALL_LOANS})"""
