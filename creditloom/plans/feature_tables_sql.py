"""DuckDB reference queries for the feature table jobs."""

from creditloom.plans.conversion_sql import (
    CLASS_CODE_POINT,
    DERIVED_FEATURES,
    EXTRACT_DIGITS_TEMPLATE,
    ISSUE_DATE_EXPR,
    LABEL_TEXT_FIELDS,
    SIGNATURE_TEMPLATE,
)
from creditloom.plans.encoding_sql import (
    ASSIGNED_BINS,
    DICTIONARY_FIELDS,
    ONE_HOT_FIELDS,
    SCORED_GROUPS,
    VOCABULARY,
)
from creditloom.plans.loans_sql import TRAINING_LOANS, cells, format_each
from creditloom.plans.measures_sql import MEDIAN_FILL
from creditloom.sources.schemas import LOAN_TYPES

_PLAIN_COLUMNS = (
    """total_loan year_of_loan interest monthly_payment class work_year house_exist
    debt_loan_ratio del_in_18month scoring_low scoring_high known_outstanding_loan known_dero
    pub_dero_bankrup recircle_b recircle_u initial_list_status app_type earlies_credit_mon f0 f1 f2
    f3 f4 early_return early_return_amount early_return_amount_3mon house_loan_status offsprings f5
    issue_year work_over_10ys havent_springs income""".split()
)
_PUBLIC_ONLY_COLUMNS = ("known_outstanding_loan", "known_dero", "app_type")
_INTERNET_ONLY_COLUMNS = tuple(
    "work_type house_loan_status marriage offsprings f5 havent_springs".split()
)
_TREE_ONE_HOT_COLUMNS = [
    "employer_type",
    "industry",
    "censor_status",
    "use",
    "issue_dayofweek",
]
_FLAG_COLUMNS = ("initial_list_status", "app_type", "early_return", "work_over_10ys")


def forward_pass_sql(model_name: str, relation: str) -> str:
    """Build a subquery that replaces the input vector `x` with a saved network's outputs."""
    for layer, activation in enumerate(
        ["greatest(0, z)"] * 2 + ["1 / (1 + exp(-z))"], start=1
    ):
        z = "(unit.bias + list_dot_product(unit.weights, x))"
        relation = f"""(SELECT * REPLACE (list_transform(
            (SELECT list({{bias: bias, weights: weights}} ORDER BY unit) FROM model_weights
             WHERE model_name = '{model_name}' AND layer = {layer}),
            lambda unit: {activation.replace("z", z)}) AS x) FROM {relation})"""
    return relation


def _preparation_ctes(
    loans_sql: str,
    plain_columns: list[str],
    one_hot_columns: list[str],
    vocabulary_sql: str,
) -> str:
    """Build the feature preparation CTEs.

    `scaled` has one row per loan and feature; `row_no` distinguishes duplicate loans.
    """
    return f"""
    WITH loan AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({loans_sql})),
    scored_groups AS MATERIALIZED ({SCORED_GROUPS}),
    group_counts AS (
        SELECT column_name, coalesce(max(group_count), 1) AS n
        FROM (SELECT unnest({DICTIONARY_FIELDS}) AS column_name)
        LEFT JOIN scored_groups USING (column_name) GROUP BY ALL),
    features AS MATERIALIZED (
        SELECT *, concat_ws('_', column_name, code) AS feature,
            column_name NOT IN {_INTERNET_ONLY_COLUMNS} AS in_public,
            column_name NOT IN {_PUBLIC_ONLY_COLUMNS} AS in_internet
        FROM (SELECT column_name, code FROM ({vocabulary_sql})
              UNION ALL SELECT column_name, unnest(generate_series(1, n)) FROM group_counts
              UNION ALL SELECT unnest({plain_columns}), NULL)),
    unscaled AS MATERIALIZED (
        SELECT row_no, source, loan_id, is_default, feature,
            CASE WHEN NOT IF(source = 'train_internet', in_internet, in_public) THEN NULL
                 WHEN f.column_name IN {tuple(DICTIONARY_FIELDS)} THEN IF(group_no = code, score, 0)
                 WHEN code IS NOT NULL THEN (v IS NOT DISTINCT FROM code)::INT ELSE v END AS x
        FROM {cells("loan", plain_columns + one_hot_columns + DICTIONARY_FIELDS)} cell
        LEFT JOIN scored_groups g ON g.column_name = cell.column_name AND g.category = cell.v
        JOIN features f ON f.column_name = cell.column_name),
    layout AS MATERIALIZED (
        SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS slot,
            coalesce(min(x), IF(column_name IN {tuple(DICTIONARY_FIELDS)}, 0, NULL)) AS min_val,
            coalesce(max(x), 0) - min_val AS range_val, in_public, in_internet
        FROM features LEFT JOIN (FROM unscaled WHERE source != 'test_public') USING (feature)
        GROUP BY feature, column_name, in_public, in_internet),
    scaled AS (
        SELECT *, CASE WHEN range_val = 0 THEN 0 WHEN x < min_val THEN 0
            ELSE IF(x - min_val > range_val, min_val, x - min_val) / range_val END AS y
        FROM unscaled JOIN layout USING (feature)),
    prepared AS MATERIALIZED (
        SELECT source, loan_id, list(y ORDER BY slot) AS features, is_default FROM scaled
        GROUP BY row_no, source, loan_id, is_default)"""


_PREPARED_CTES = _preparation_ctes(
    DERIVED_FEATURES, _PLAIN_COLUMNS, ONE_HOT_FIELDS, VOCABULARY
)

_BIN_COLUMNS = ["issue_year_bin", "house_exist_bin", "earlies_credit_mon_bin"]
_BINNED_CTES = _preparation_ctes(
    f"""FROM ({DERIVED_FEATURES})
        JOIN (SELECT DISTINCT * FROM ({ASSIGNED_BINS})) USING (source, loan_id)""",
    [
        f"{name}_bin" if name == "class" else name
        for name in _PLAIN_COLUMNS
        if f"{name}_bin" not in _BIN_COLUMNS
    ],
    ONE_HOT_FIELDS + _BIN_COLUMNS,
    f"""SELECT column_name, code FROM ({VOCABULARY})
        UNION SELECT column_name, v::INT FROM {cells("loan", _BIN_COLUMNS)}
        WHERE source != 'test_public' AND v IS NOT NULL""",
)
BINNED_ROWS = f"{_BINNED_CTES} FROM prepared"


def imputation_ctes(masked_features: tuple[str, ...] = ()) -> str:
    """Build a WITH clause ending in `imputed`, with list columns `known`, `given` and `filled`."""
    slots_template = """(SELECT list(layout.slot + 1 ORDER BY input.slot) FROM model_inputs input
        LEFT JOIN layout ON layout.feature = input.feature AND %s WHERE model_name = 'imputer')"""
    unmasked_condition = f"NOT list_contains({list(masked_features)}, layout.feature)"
    inputs_sql = f"""(SELECT *, list_transform(given, lambda v: coalesce(v, 0.005))
            || list_transform(given, lambda v: (v IS NOT NULL)::DOUBLE) AS x
        FROM (SELECT * EXCLUDE (features),
                  list_transform({slots_template % "true"}, lambda i: features[i]) AS known,
                  list_transform({slots_template % unmasked_condition}, lambda i: features[i]) AS given
              FROM prepared))"""
    return f"""{_PREPARED_CTES}, imputed AS (
        SELECT * EXCLUDE (x), list_transform(given, lambda v, i: coalesce(v, x[i])) AS filled
        FROM {forward_pass_sql("imputer", inputs_sql)})"""


def filled_features_sql(model_name: str, condition: str = "true") -> str:
    """Build SQL selecting a model's features matching `condition` from `filled`, in input order."""
    return f"""list_select(filled, (
        SELECT list(imputer.slot + 1 ORDER BY wanted.slot)
        FROM model_inputs wanted JOIN model_inputs imputer USING (feature)
        WHERE wanted.model_name = '{model_name}' AND imputer.model_name = 'imputer' AND {condition}))"""


def _one_hot_feature_condition(columns: list[str]) -> str:
    return f"regexp_full_match(feature, '({'|'.join(columns)})_-?[0-9]+')"


_ONE_HOT_VALUES = filled_features_sql("scorer", _one_hot_feature_condition(["{0}"]))
_ONE_HOT_DECODE = f"""(SELECT list(regexp_extract(feature, '-?[0-9]+$')::INT ORDER BY slot)
    FROM model_inputs WHERE model_name = 'scorer' AND {_one_hot_feature_condition(["{0}"])}
    )[list_position({_ONE_HOT_VALUES}, list_max({_ONE_HOT_VALUES}))]"""

PREPARED_TRAINING_ROWS = f"{_PREPARED_CTES} FROM prepared WHERE source != 'test_public'"

FEATURE_LAYOUT = f"{_PREPARED_CTES} FROM layout"

PREPARED_NEW_ROWS = f"""{_PREPARED_CTES}
    SELECT loan_id, features FROM prepared WHERE source = 'test_public'"""

FILLED_TRAINING_ROWS = f"""{imputation_ctes()}
    SELECT source, loan_id, {filled_features_sql("scorer")} AS features, is_default
    FROM imputed WHERE source != 'test_public'"""

TREE_INPUTS = f"""{imputation_ctes()}
    SELECT source, loan_id, {format_each(_ONE_HOT_DECODE + ' AS "{0}"', _TREE_ONE_HOT_COLUMNS)},
        {filled_features_sql("scorer", "NOT " + _one_hot_feature_condition(_TREE_ONE_HOT_COLUMNS))} AS others, is_default
    FROM imputed WHERE source != 'test_public'"""

_ROUNDED_FLAG = (
    "round_even("
    + filled_features_sql("scorer", "feature = '{0}'")
    + "[1], 0)::INT AS {0}"
)
_IS_CONTINUOUS = f"NOT {_one_hot_feature_condition(_TREE_ONE_HOT_COLUMNS + DICTIONARY_FIELDS)} AND feature NOT IN {_FLAG_COLUMNS}"
ATTENTION_INPUTS = f"""{imputation_ctes()},
    coded AS MATERIALIZED (
        SELECT source, loan_id, {format_each(_ONE_HOT_DECODE + ' AS "{0}"', _TREE_ONE_HOT_COLUMNS)},
            {format_each(_ONE_HOT_DECODE + " - 1 AS {0}", DICTIONARY_FIELDS)}, {format_each(_ROUNDED_FLAG, _FLAG_COLUMNS)},
            {filled_features_sql("scorer", _IS_CONTINUOUS)} AS xs
        FROM imputed WHERE source != 'train_internet'),
    standard AS (
        SELECT source, loan_id, i,
            IF(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS z
        FROM (SELECT source, loan_id, unnest(xs) AS x, generate_subscripts(xs, 1) AS i FROM coded)
        WINDOW w AS (PARTITION BY source, i))
    SELECT * EXCLUDE (xs) FROM coded
    JOIN (SELECT source, loan_id, list(z ORDER BY i) AS continuous FROM standard GROUP BY ALL)
    USING (source, loan_id)"""

_SIGNATURE_LIST = """list_transform(
    (SELECT coalesce(list(DISTINCT {0} ORDER BY {0}), []) FROM coded WHERE {0} IS NOT NULL),
    lambda s: (s IS NOT DISTINCT FROM {0})::INT) AS {0}"""
_SIMPLE_COLUMNS = ", ".join(
    format_each(_SIGNATURE_LIST if name in LABEL_TEXT_FIELDS else MEDIAN_FILL, [name])
    for name in LOAN_TYPES
    if name not in ("loan_id", "user_id", "earlies_credit_mon")
)
BASELINE_PREPARED_ROWS = f"""
    WITH coded AS MATERIALIZED (
        SELECT * REPLACE ({ISSUE_DATE_EXPR} - DATE '1970-01-01' AS issue_date, {CLASS_CODE_POINT} AS class,
            {format_each(EXTRACT_DIGITS_TEMPLATE + " AS {0}", ["work_year", "sub_class"])},
            {format_each(SIGNATURE_TEMPLATE + " AS {0}", LABEL_TEXT_FIELDS)})
        FROM {TRAINING_LOANS})
    SELECT source, loan_id, {_SIMPLE_COLUMNS} FROM coded"""
