"""DuckDB reference queries for the scaling and imputation jobs."""

from creditloom.plans.loans_sql import (
    ALL_LOANS,
    INTERNET_LOANS,
    PUBLIC_LOANS,
    UNLABELLED_LOANS,
    cells,
    format_each,
)
from creditloom.sources.schemas import (
    INTERNET,
    PUBLIC,
    get_measure_columns,
    numeric_columns,
)

_MEASURE_COLUMNS = get_measure_columns(PUBLIC)
_SCALED_COLUMNS = [*_MEASURE_COLUMNS, "policy_code"]

_TRAINING_WINDOW = "({0}::DOUBLE) FILTER (source != 'test_public') OVER ()"
_LOW = f"min{_TRAINING_WINDOW}"
_HIGH = f"max{_TRAINING_WINDOW}"
_MINMAX = f"""CASE WHEN {_HIGH} = {_LOW} THEN 0 WHEN {{0}} < {_LOW} THEN 0
    ELSE IF({{0}} > {_HIGH}, {_LOW}, {{0}} - {_LOW}) / ({_HIGH} - {_LOW}) END AS {{0}}"""
MINMAX_SCALED = (
    f"SELECT source, loan_id, {format_each(_MINMAX, _SCALED_COLUMNS)} FROM {ALL_LOANS}"
)

_PADDED_RANGE = f"({_HIGH} - {_LOW} + 1e-6)"
_CLAMPED = f"IF({{0}} IS NULL, NULL, (least(greatest({{0}}, {_LOW}), {_HIGH}) - {_LOW}) / {_PADDED_RANGE})"
CLAMPED_AND_RESTORED = f"""SELECT source, loan_id, {format_each(_CLAMPED + " AS {0}", _MEASURE_COLUMNS)},
        {format_each(f"{_CLAMPED} * {_PADDED_RANGE} + {_LOW} AS {{0}}_restored", _MEASURE_COLUMNS)}
    FROM {ALL_LOANS} WHERE source != 'train_internet'"""

_PUBLIC_WINDOW = "({0}) FILTER (source = 'train_public') OVER ()"
_Z_SCORE = f"""CASE WHEN count{_PUBLIC_WINDOW} < 2 THEN NULL WHEN min{_PUBLIC_WINDOW} = max{_PUBLIC_WINDOW} THEN 0
    ELSE ({{0}} - avg{_PUBLIC_WINDOW}) / stddev_samp{_PUBLIC_WINDOW} END AS {{0}}"""
STANDARDISED = (
    f"SELECT source, loan_id, {format_each(_Z_SCORE, _SCALED_COLUMNS)} FROM {ALL_LOANS}"
)

CONSTANT_FILLED = f"""SELECT loan_id, {format_each('coalesce("{0}", -1) AS "{0}"', numeric_columns(INTERNET))}
    FROM {INTERNET_LOANS}"""

MEDIAN_FILL = 'coalesce("{0}"::DOUBLE, median("{0}"::DOUBLE) OVER ()) AS "{0}"'
MEDIAN_FILLED = f"""SELECT loan_id, {format_each(MEDIAN_FILL, numeric_columns(INTERNET))}
    FROM {INTERNET_LOANS}"""

_MEAN_FILL = "coalesce({0}, avg({0}) OVER ())"
_ROUNDED_MEAN_FILL = f"""IF((SELECT count(DISTINCT {{0}}) FROM {INTERNET_LOANS}) < 20,
    round_even({_MEAN_FILL}, 0), {_MEAN_FILL}) AS {{0}}"""
MEAN_FILLED_WITH_ROUNDED_CODES = f"""SELECT loan_id, {format_each(_ROUNDED_MEAN_FILL, get_measure_columns(INTERNET))}
    FROM {INTERNET_LOANS}"""

_REGRESSION_FILLS = ", ".join(
    f"""coalesce({y}, IF(
        {x} IS NOT NULL
            AND (SELECT count(DISTINCT {x}) FROM {INTERNET_LOANS} WHERE {y} IS NOT NULL) > 1,
        least(greatest(regr_intercept({y}, {x}) OVER () + regr_slope({y}, {x}) OVER () * {x},
                       min({y}) OVER ()), max({y}) OVER ()),
        avg({y}) OVER ())) AS {y}"""
    for y, x in [
        ("monthly_payment", "total_loan"),
        ("scoring_high", "scoring_low"),
        ("recircle_b", "total_loan"),
    ]
)
REGRESSION_FILLED = f"""SELECT loan_id, {_REGRESSION_FILLS},
        (list_count([max(monthly_payment) OVER (), max(scoring_high) OVER (),
                     max(recircle_b) OVER ()])
         - list_count([monthly_payment, scoring_high, recircle_b]))::INT AS filled
    FROM {INTERNET_LOANS}"""

FILL_ERRORS = f"""
    WITH fitted AS (
        SELECT column_name, avg(v) AS mean, median(v) AS median
        FROM {cells(PUBLIC_LOANS, _MEASURE_COLUMNS)} GROUP BY ALL),
    fills AS (
        SELECT column_name, unnest(['zero', 'minus_one', 'mean', 'median']) AS method,
            unnest([0, -1, mean, median]) AS fill
        FROM (SELECT unnest({_MEASURE_COLUMNS}) AS column_name) LEFT JOIN fitted USING (column_name)),
    known AS (
        SELECT column_name, v, min(v) OVER w AS lo, max(v) OVER w AS hi
        FROM {cells(UNLABELLED_LOANS, _MEASURE_COLUMNS)} WINDOW w AS (PARTITION BY column_name)),
    errors AS (
        SELECT method, column_name,
            IF(fill IS NULL, NULL, (least(greatest(fill, lo), hi) - v) / (hi - lo + 1e-6)) AS e
        FROM fills LEFT JOIN known USING (column_name))
    SELECT method, coalesce(column_name, 'all') AS column_name, count(e) AS cells,
        sqrt(avg(e * e)) AS rmse
    FROM errors GROUP BY method, ROLLUP (column_name)"""
