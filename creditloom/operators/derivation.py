"""Derive numeric features from raw loans. Every step is a projection and skips absent columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.dates import (
    credit_month_index,
    parse_date,
    within_issue_period,
)
from creditloom.functions.numeric import positive_flag
from creditloom.functions.text import (
    code_point,
    dictionary_code,
    extract_digits,
    plus_flag,
)
from creditloom.operators.cleaning import (
    OPTIONAL_RULES,
    STANDARD_RULES,
    clean_loan_columns,
)
from creditloom.operators.frames import with_expressions
from creditloom.sources.schemas import DATE_SEPARATORS, LABEL, LOAN_TYPES
from creditloom.sources.tables import LabelCodes

LABEL_TEXT_COLUMNS = ("employer_type", "industry", "work_type")

# Long-tailed amounts and counts, which are replaced by ln(1 + x).
LOG_SCALED_COLUMNS = """
    total_loan interest monthly_payment debt_loan_ratio del_in_18month known_outstanding_loan
    recircle_b recircle_u f0 f2 f3 f4 f5 early_return_amount early_return_amount_3mon income
""".split()

# Raw columns that do not predict risk or are already captured by other columns.
_DROPPED_COLUMNS = ("user_id", "policy_code", "issue_date", "sub_class")

# The numeric columns that `derive_loan_features` returns when all raw columns are present.
DERIVED_TYPES = {
    **{
        name: dtype
        for name, dtype in LOAN_TYPES.items()
        if name not in ("loan_id", LABEL, *_DROPPED_COLUMNS)
    },
    **dict.fromkeys(LABEL_TEXT_COLUMNS, "int"),
    **dict.fromkeys(
        ["issue_year", "issue_dayofweek", "work_over_10ys", "havent_springs"], "int"
    ),
    **dict.fromkeys(
        ["class", "work_year", "earlies_credit_mon", *LOG_SCALED_COLUMNS], "double"
    ),
}


def parse_issue_date(loans: DataFrame, source: str) -> DataFrame:
    """Add `issued` and `epoch_day`, plus `issue_year` and `issue_dayofweek` for in-range dates."""
    parsed_df = with_expressions(
        loans, {"issued": parse_date("issue_date", DATE_SEPARATORS[source])}
    )
    valid_date = within_issue_period("issued")
    return with_expressions(
        parsed_df,
        {
            "epoch_day": "unix_date(issued)",
            "issue_year": f"year({valid_date})",
            "issue_dayofweek": f"weekday({valid_date})",
        },
    )


def encode_labels(loans: DataFrame, label_codes: LabelCodes) -> DataFrame:
    """Encode the text labels using the fixed `label_codes` mapping."""
    columns = [name for name in LABEL_TEXT_COLUMNS if name in loans.columns]
    return with_expressions(
        loans,
        {name: dictionary_code(name, label_codes.get(name, {})) for name in columns},
    )


def parse_numeric_fields(loans: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Parse the grades, employment length and earliest credit month from text into numbers."""
    parse_exprs = {
        "class": code_point("class"),
        "sub_class": extract_digits("sub_class"),
        "work_year": extract_digits("work_year"),
        "earlies_credit_mon": credit_month_index("earlies_credit_mon"),
    }
    column_exprs = {
        name: parse_exprs[name] for name in loans.columns if name in parse_exprs
    }
    if "work_year" in column_exprs:
        column_exprs["work_over_10ys"] = plus_flag("work_year", keep_missing)
    return with_expressions(loans, column_exprs)


def extend(cleaned_df: DataFrame) -> DataFrame:
    """Estimate income, combine grade and subgrade into one scale, and log-scale the amounts."""
    subgrade = "coalesce(sub_class, 0D)" if "sub_class" in cleaned_df.columns else "0D"
    feature_exprs = {
        "income": "try_divide(monthly_payment * year_of_loan, debt_loan_ratio)",
        "class": f"(class - {ord('A')}) * 6 + {subgrade}",
    }
    if "offsprings" in cleaned_df.columns:
        feature_exprs["havent_springs"] = positive_flag("offsprings")
    log_columns = [
        name for name in [*cleaned_df.columns, "income"] if name in LOG_SCALED_COLUMNS
    ]
    features_df = with_expressions(cleaned_df, feature_exprs)
    return with_expressions(
        features_df, {name: f"log1p({name})" for name in log_columns}
    )


def derive_loan_features(
    loans: DataFrame,
    source: str,
    label_codes: LabelCodes | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse and clean one source's raw loans, then derive features. Other columns pass through.

    Without `label_codes`, labels stay as text. With `strict`, the optional cleaning rules also
    apply, and missing values stay null instead of being filled with their column's cap.
    """
    if label_codes is not None:
        loans = encode_labels(loans, label_codes)
    parsed_df = parse_numeric_fields(
        parse_issue_date(loans, source), keep_missing=strict
    )
    rules = STANDARD_RULES | OPTIONAL_RULES if strict else STANDARD_RULES
    features_df = extend(clean_loan_columns(parsed_df, rules, keep_missing=strict))
    return features_df.drop(*_DROPPED_COLUMNS, "issued", "epoch_day")
