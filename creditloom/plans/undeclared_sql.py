"""DuckDB SQL for schema inference and drift detection on delivered files."""

from creditloom.sources.schemas import LOAN_SOURCES, TABLE_TYPES

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
IS_WELL_QUOTED = f"regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')"
FIELDS = """list_transform(regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,"])*),', 1),
    lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""

# Aggregate expression that infers the type of string column `v`. Missing values must be null.
INFERRED_TYPE = r"""CASE WHEN count(v) = 0 THEN NULL
    WHEN bool_and(v IS NULL OR regexp_full_match(v, '[+-]?[0-9]+')
        AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(v IS NULL
        OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(v AS DOUBLE)) IS TRUE) THEN 'double'
    ELSE 'string' END"""

_DECLARED_SCHEMA_VALUES = ", ".join(
    str((source, name, "bigint" if data_type == "int" else data_type))
    for source in LOAN_SOURCES
    for name, data_type in TABLE_TYPES[source].items()
)

SCHEMA_DRIFT = f"""
    WITH split AS (
        SELECT *, {FIELDS} AS fields FROM (SELECT DISTINCT * FROM loan_csv_lines)
        WHERE {IS_WELL_QUOTED}),
    headers AS (SELECT file_name, source, fields AS names FROM split WHERE line_no = 1),
    named AS (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers),
    cells AS (
        SELECT named.*, nullif(nullif(fields[list_position(names, column_name)], ''), 'NaN') AS v
        FROM named LEFT JOIN split ON split.file_name = named.file_name
            AND line_no > 1 AND len(fields) = len(names) AND fields != names),
    found AS (
        SELECT file_name, column_name, source, count(v) AS n, {INFERRED_TYPE} AS inferred_type
        FROM cells GROUP BY ALL),
    declared AS (
        SELECT file_name, column_name, source, declared_type
        FROM headers JOIN (VALUES {_DECLARED_SCHEMA_VALUES}) d(source, column_name, declared_type) USING (source))
    SELECT file_name, column_name, source, coalesce(n, 0) AS present, inferred_type, declared_type,
        CASE WHEN declared_type IS NULL THEN 'added' WHEN n IS NULL THEN 'missing'
            WHEN n = 0 THEN 'empty' WHEN inferred_type != declared_type THEN 'retyped'
            ELSE 'same' END AS drift
    FROM found FULL JOIN declared USING (file_name, column_name, source)"""
