"""DuckDB reference queries for the conversion jobs."""

from creditloom.plans.loans_sql import ALL_LOANS, INTERNET_LOANS, format_each

LABEL_TEXT_FIELDS = ("employer_type", "industry", "work_type")

ISSUE_DATE_EXPR = """CASE WHEN NOT starts_with(issue_date, '0000') AND regexp_full_match(issue_date,
        IF(source = 'train_internet', '[0-9]{4}(-[0-9]{1,2}){2}', '[0-9]{4}(/[0-9]{1,2}){2}'))
    THEN try_strptime(replace(issue_date, '/', '-'), '%Y-%m-%d')::DATE END"""
_ISSUE_DATE_IN_RANGE = "issued BETWEEN DATE '2007-01-02' AND DATE '2018-12-31'"

EXTRACT_DIGITS_TEMPLATE = "TRY_CAST(regexp_replace({0}, '[^0-9]', '', 'g') AS DOUBLE)"
CLASS_CODE_POINT = "IF(length(class) = 1, unicode(class), NULL)"
SIGNATURE_TEMPLATE = """CASE WHEN {0} IS NULL THEN 'dfas'
    WHEN length({0}) >= 2 AND least(unicode({0}), unicode(substr({0}, 2))) >= 10
    THEN translate(left(unicode({0})::VARCHAR, 2) || left(unicode(substr({0}, 2))::VARCHAR, 2),
                   '0123456789', 'abcdefghij') END"""

_LABEL_CODE = """coalesce(
    (SELECT any_value(code) FROM label_codes WHERE column_name = '{0}' AND label_text = {0}), -1)"""
_CREDIT_YEAR = (
    "TRY_CAST(regexp_extract(earlies_credit_mon, '[A-Za-z]-([0-9]+)', 1) AS DOUBLE)"
)
_CREDIT_MONTH = f"""12 * CASE WHEN {_CREDIT_YEAR} < 20 THEN {_CREDIT_YEAR} + 100
        WHEN {_CREDIT_YEAR} > 1900 THEN {_CREDIT_YEAR} - 1900 ELSE {_CREDIT_YEAR} END
    + coalesce(list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '),
                             regexp_extract(earlies_credit_mon, '[A-Za-z]+')) - 1, 0)"""

_LOANS_WITH_DATES = f"""(SELECT *, {ISSUE_DATE_EXPR} AS issued, (issued - DATE '1970-01-01')::INT AS epoch_day,
    IF({_ISSUE_DATE_IN_RANGE}, year(issued), NULL)::INT AS issue_year,
    IF({_ISSUE_DATE_IN_RANGE}, isodow(issued) - 1, NULL)::INT AS issue_dayofweek FROM {ALL_LOANS})"""

_CONVERTED_LOANS = f"""(SELECT * REPLACE (
        {format_each(_LABEL_CODE + " AS {0}", LABEL_TEXT_FIELDS[:2])},
        IF(source = 'train_internet', {format_each(_LABEL_CODE, ["work_type"])}, NULL) AS work_type,
        {format_each(EXTRACT_DIGITS_TEMPLATE + " AS {0}", ["work_year", "sub_class"])},
        {CLASS_CODE_POINT} AS class, {_CREDIT_MONTH} AS earlies_credit_mon),
    work_year AS work_year_text,
    (work_year IS NULL OR contains(work_year, '+'))::INT AS work_over_10ys FROM {_LOANS_WITH_DATES})"""

# Column -> (cap, condition matching values that are too low, replacement for those values).
_CAP_RULES = {
    "interest": (50, "<= 0", "NULL"),
    "monthly_payment": (2000, "<= 0", "NULL"),
    "known_outstanding_loan": (60, "<= 0", "NULL"),
    "early_return_amount": (20000, "<= 0", "NULL"),
    "early_return_amount_3mon": (5000, "<= 0", "NULL"),
    "del_in_18month": (20, "< 0", "NULL"),
    "f0": (50, "< 0", "NULL"),
    "f1": (3, "< 0", "NULL"),
    "f2": (80, "< 0", "NULL"),
    "f3": (50, "< 0", "NULL"),
    "f4": (50, "< 0", "NULL"),
    "f5": (20, "< 0", "NULL"),
    "debt_loan_ratio": (100, "< 4", 4),
    "scoring_low": (1000, "< 500", 500),
    "scoring_high": (1500, "< 500", 500),
    "known_dero": (12, "< 0", 0),
    "pub_dero_bankrup": (5, "< 0", 0),
    "recircle_b": (1000000, "< 500", 500),
    "recircle_u": (150, "< 20", 20),
}
_VALID_RANGES = {
    "initial_list_status": (0, 1),
    "app_type": (0, 1),
    "early_return": (0, 1),
    "house_loan_status": (1, 2),
}
_OPTIONAL_CAP_RULES = {
    "total_loan": (50000, "<= 0", "NULL"),
    "year_of_loan": (5, "<= 0", "NULL"),
    "work_year": (10, "< 0", "NULL"),
    "house_exist": (5, "< 0", "NULL"),
    "marriage": (3, "< 0", "NULL"),
}
_OPTIONAL_VALID_RANGES = {
    "class": (65, 71),
    "sub_class": (1, 5),
    "censor_status": (0, 2),
    "use": (0, 14),
    "region": (1, 50),
    "offsprings": (0, 5),
}
_COLUMN_ABSENT_CONDITIONS = {
    "known_outstanding_loan": "source = 'train_internet'",
    "known_dero": "source = 'train_internet'",
    "f5": "source != 'train_internet'",
}
CLEANED_COLUMNS = [*_CAP_RULES, *_VALID_RANGES]


def _cleaning_rules_sql(
    cap_rules: dict, valid_ranges: dict, keep_gaps: bool = False
) -> str:
    cap_exprs = [
        f"""CASE WHEN {_COLUMN_ABSENT_CONDITIONS.get(c, "false")} OR "{c}" IS NULL AND {keep_gaps} THEN NULL
            WHEN "{c}" {low_condition} THEN {replacement} ELSE least(coalesce("{c}", {cap}), {cap}) END AS "{c}"
        """
        for c, (cap, low_condition, replacement) in cap_rules.items()
    ]
    range_exprs = [
        f'IF("{c}" BETWEEN {lower} AND {upper}, "{c}", NULL) AS "{c}"'
        for c, (lower, upper) in valid_ranges.items()
    ]
    return ", ".join(cap_exprs + range_exprs)


_STANDARD_RULES = _cleaning_rules_sql(_CAP_RULES, _VALID_RANGES)


def cleaned_rows_sql(relation: str, rules: str = _STANDARD_RULES) -> str:
    """Build a subquery that applies the cleaning rules to `relation`, keeping all raw columns."""
    return f"""(SELECT * REPLACE (IF(early_return_amount > 0 OR early_return_amount_3mon > 0,
                                     1, early_return) AS early_return)
        FROM (SELECT * REPLACE ({rules}) FROM {relation}))"""


ISSUE_DATES = f"""SELECT source, loan_id, issued, epoch_day, issue_year, issue_dayofweek
    FROM {_LOANS_WITH_DATES}"""

CREDIT_MONTHS = (
    f"SELECT source, loan_id, {_CREDIT_MONTH} AS earlies_credit_mon FROM {ALL_LOANS}"
)

ENCODED_TEXT_FIELDS = f"""SELECT source, loan_id, employer_type, industry, work_type, work_year,
    work_over_10ys, class, sub_class FROM {_CONVERTED_LOANS}"""

_LEADING_DIGIT = "IF({0} IS NULL, 0, (unicode(nullif({0}, ''))::VARCHAR)[1]::INT)"
LABEL_SIGNATURES = f"""SELECT loan_id,
    {format_each(SIGNATURE_TEMPLATE + " AS {0}_signature, " + _LEADING_DIGIT + " AS {0}_digit", LABEL_TEXT_FIELDS)}
    FROM train_internet"""

CLEAN_LOANS = f"SELECT source, loan_id, {', '.join(CLEANED_COLUMNS)} FROM {cleaned_rows_sql(ALL_LOANS)}"

LOANS_WITH_OPTIONAL_CLEANING = f"""SELECT loan_id, {_cleaning_rules_sql(_OPTIONAL_CAP_RULES, _OPTIONAL_VALID_RANGES)}
    FROM (SELECT * REPLACE ({format_each(EXTRACT_DIGITS_TEMPLATE + " AS {0}", ["work_year", "sub_class"])},
                            {CLASS_CODE_POINT} AS class) FROM {INTERNET_LOANS})"""

_LOG_SCALED_COLUMNS = (
    """total_loan interest monthly_payment debt_loan_ratio del_in_18month
    known_outstanding_loan recircle_b recircle_u f0 f2 f3 f4 f5 early_return_amount
    early_return_amount_3mon income""".split()
)


def _derived_features_sql(relation: str) -> str:
    return f"""
    SELECT * EXCLUDE (user_id, policy_code, issue_date, sub_class, issued, epoch_day,
                      work_year_text, is_default)
             REPLACE ({format_each("ln(1 + IF({0} > -1, {0}, NULL)) AS {0}", _LOG_SCALED_COLUMNS)}), is_default
    FROM (SELECT * REPLACE ((class - 65) * 6 + coalesce(sub_class, 0) AS class),
              IF(offsprings > 0, 1, offsprings) AS havent_springs,
              monthly_payment * year_of_loan / debt_loan_ratio AS income
          FROM {relation})"""


DERIVED_FEATURES = _derived_features_sql(cleaned_rows_sql(_CONVERTED_LOANS))

DERIVED_FEATURES_WITH_NULLS = _derived_features_sql(
    cleaned_rows_sql(
        f"""(SELECT * REPLACE (contains(work_year_text, '+')::INT AS work_over_10ys)
            FROM {_CONVERTED_LOANS})""",
        _cleaning_rules_sql(
            _CAP_RULES | _OPTIONAL_CAP_RULES,
            _VALID_RANGES | _OPTIONAL_VALID_RANGES,
            keep_gaps=True,
        ),
    )
)
