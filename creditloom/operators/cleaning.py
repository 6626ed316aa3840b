"""Rule-based cleaning of out-of-range loan values, and an audit of what the rules change."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import quoted
from creditloom.operators.frames import (
    aggregate_columns,
    select_columns,
    with_null_row,
    with_expressions,
)


@dataclass(frozen=True)
class RangeRule:
    """A column's valid range and the replacements for values below and above it (None for null)."""

    low: int
    high: int
    below: int | None = None
    above: int | None = None
    low_is_valid: bool = True

    def apply(self, value: str, keep_missing: bool = False) -> str:
        """Return SQL for the cleaned value. Null counts as too high unless `keep_missing` is set."""
        too_high = f"{value} > {self.high}" + (
            "" if keep_missing else f" OR {value} IS NULL"
        )
        too_low = f"{value} {'<' if self.low_is_valid else '<='} {self.low}"
        above, below = (
            "NULL" if replacement is None else replacement
            for replacement in (self.above, self.below)
        )
        return f"CASE WHEN {too_high} THEN {above} WHEN {too_low} THEN {below} ELSE {value} END"


def capped_positive_rule(cap: int) -> RangeRule:
    """Build a rule that caps high values and sets zero and negative values to null."""
    return RangeRule(0, cap, above=cap, low_is_valid=False)


def capped_count_rule(cap: int) -> RangeRule:
    """Build a rule that caps high values and sets negative values to null."""
    return RangeRule(0, cap, above=cap)


def clamp_rule(floor: int, cap: int) -> RangeRule:
    """Build a rule that clamps values to the range."""
    return RangeRule(floor, cap, below=floor, above=cap)


def valid_range_rule(low: int, high: int) -> RangeRule:
    """Build a rule that sets out-of-range values to null."""
    return RangeRule(low, high)


# The limits used in standard preprocessing, which saved models therefore expect.
STANDARD_RULES = {
    "interest": capped_positive_rule(50),
    "monthly_payment": capped_positive_rule(2_000),
    "known_outstanding_loan": capped_positive_rule(60),
    "early_return_amount": capped_positive_rule(20_000),
    "early_return_amount_3mon": capped_positive_rule(5_000),
    "del_in_18month": capped_count_rule(20),
    "f0": capped_count_rule(50),
    "f1": capped_count_rule(3),
    "f2": capped_count_rule(80),
    "f3": capped_count_rule(50),
    "f4": capped_count_rule(50),
    "f5": capped_count_rule(20),
    "debt_loan_ratio": clamp_rule(4, 100),
    "scoring_low": clamp_rule(500, 1_000),
    "scoring_high": clamp_rule(500, 1_500),
    "known_dero": clamp_rule(0, 12),
    "pub_dero_bankrup": clamp_rule(0, 5),
    "recircle_b": clamp_rule(500, 1_000_000),
    "recircle_u": clamp_rule(20, 150),
    "initial_list_status": valid_range_rule(0, 1),
    "app_type": valid_range_rule(0, 1),
    "early_return": valid_range_rule(0, 1),
    "house_loan_status": valid_range_rule(1, 2),
}

# Additional opt-in limits. Those for class, sub_class and work_year apply to the encoded values.
OPTIONAL_RULES = {
    "total_loan": capped_positive_rule(50_000),
    "year_of_loan": capped_positive_rule(5),
    "work_year": capped_count_rule(10),
    "house_exist": capped_count_rule(5),
    "marriage": capped_count_rule(3),
    "class": valid_range_rule(ord("A"), ord("G")),
    "sub_class": valid_range_rule(1, 5),
    "censor_status": valid_range_rule(0, 2),
    "use": valid_range_rule(0, 14),
    "region": valid_range_rule(1, 50),
    "offsprings": valid_range_rule(0, 5),
}

EARLY_RETURN_AMOUNTS = ("early_return_amount", "early_return_amount_3mon")

# Each cleaning outcome, mapped to its SQL condition on the old and new value.
OUTCOME_CONDITIONS = {
    "kept": "{new} = {old}",
    "lowered": "{new} < {old}",
    "raised": "{new} > {old}",
    "emptied": "{old} IS NOT NULL AND {new} IS NULL",
    "filled": "{old} IS NULL AND {new} IS NOT NULL",
    "still_missing": "{old} IS NULL AND {new} IS NULL",
}


def apply_rules(
    loans: DataFrame, rules: Mapping[str, RangeRule], keep_missing: bool = False
) -> DataFrame:
    """Apply the rules to the columns present in `loans`. NaN must already be converted to null."""
    columns = [name for name in loans.columns if name in rules]
    return with_expressions(
        loans, {name: rules[name].apply(quoted(name), keep_missing) for name in columns}
    )


def clean_loan_columns(
    loans: DataFrame,
    rules: Mapping[str, RangeRule] = STANDARD_RULES,
    keep_missing: bool = False,
) -> DataFrame:
    """Apply the rules, then set `early_return` where a cleaned early repayment is positive."""
    cleaned_df = apply_rules(loans, rules, keep_missing)
    repayment_conditions = [
        f"{name} > 0" for name in EARLY_RETURN_AMOUNTS if name in loans.columns
    ]
    if not repayment_conditions or "early_return" not in loans.columns:
        return cleaned_df
    return with_expressions(
        cleaned_df,
        {"early_return": f"IF({' OR '.join(repayment_conditions)}, 1, early_return)"},
    )


def audit_cleaning(
    loans: DataFrame, rules: Mapping[str, RangeRule] = STANDARD_RULES
) -> DataFrame:
    """Count the values matching each of the `OUTCOME_CONDITIONS`, per cleaned column."""
    columns = [name for name in loans.columns if name in rules]
    comparison_df = clean_loan_columns(
        with_expressions(loans, {f"raw_{name}": quoted(name) for name in columns}),
        rules,
    )
    cases = " ".join(
        f"WHEN {condition} THEN {code}"
        for code, condition in enumerate(OUTCOME_CONDITIONS.values())
    )
    outcome_exprs = {
        name: f"CASE {cases.format(old=quoted(f'raw_{name}'), new=quoted(name))} END"
        for name in columns
    }
    outcomes_df = with_null_row(
        select_columns(with_expressions(comparison_df, outcome_exprs), *columns)
    )
    count_exprs = {
        outcome: f"count_if(value = {code})"
        for code, outcome in enumerate(OUTCOME_CONDITIONS)
    }
    return aggregate_columns(outcomes_df, columns, value_type="int", **count_exprs)
