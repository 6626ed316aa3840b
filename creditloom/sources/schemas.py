"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

PUBLIC = "train_public"
INTERNET = "train_internet"
UNLABELLED = "test_public"
TRAINING_SOURCES = (PUBLIC, INTERNET)
LOAN_SOURCES = (PUBLIC, INTERNET, UNLABELLED)

LABEL = "is_default"
IS_LABELLED = f"{LABEL} IN (0, 1)"
ID_COLUMNS = ("loan_id", "user_id")

# Separator between the year, month and day of `issue_date` in each source.
DATE_SEPARATORS = {PUBLIC: "/", INTERNET: "-", UNLABELLED: "/"}

# Known labels of each categorical column. A label is encoded as its index, unless the data
# directory provides its own `label_codes` table.
KNOWN_LABELS = {
    "employer_type": "政府机构 世界五百强 幼教与中小学校 高等教育机构 普通企业 上市企业".split(),
    "industry": """
        金融业 公共服务、社会组织 文化和体育业 信息传输、软件和信息技术服务业 制造业 住宿和餐饮业
        建筑业 电力、热力生产供应业 房地产业 交通运输、仓储和邮政业 批发和零售业 农、林、牧、渔业
        采矿业 国际组织
    """.split(),
    "work_type": "职员 其他 工人 工程师 公务员".split(),
}

# Every raw loan column with its type, in the column order of the union of all sources.
LOAN_TYPES = {
    "loan_id": "bigint",
    "user_id": "bigint",
    "total_loan": "double",
    "year_of_loan": "int",
    "interest": "double",
    "monthly_payment": "double",
    "class": "string",
    "employer_type": "string",
    "industry": "string",
    "work_year": "string",
    "house_exist": "int",
    "censor_status": "int",
    "issue_date": "string",
    "use": "int",
    "post_code": "bigint",
    "region": "int",
    "debt_loan_ratio": "double",
    "del_in_18month": "double",
    "scoring_low": "double",
    "scoring_high": "double",
    "known_outstanding_loan": "int",
    "known_dero": "int",
    "pub_dero_bankrup": "double",
    "recircle_b": "double",
    "recircle_u": "double",
    "initial_list_status": "int",
    "app_type": "int",
    "earlies_credit_mon": "string",
    "title": "bigint",
    "policy_code": "int",
    "f0": "double",
    "f1": "double",
    "f2": "double",
    "f3": "double",
    "f4": "double",
    "early_return": "int",
    "early_return_amount": "double",
    "early_return_amount_3mon": "double",
    "sub_class": "string",
    "work_type": "string",
    "house_loan_status": "int",
    "marriage": "int",
    "offsprings": "int",
    "f5": "double",
    LABEL: "int",
}

_INTERNET_ONLY = (
    "sub_class",
    "work_type",
    "house_loan_status",
    "marriage",
    "offsprings",
    "f5",
)
_PUBLIC_COLUMNS = [name for name in LOAN_TYPES if name not in _INTERNET_ONLY]
_INTERNET_COLUMNS = """
    loan_id user_id total_loan year_of_loan interest monthly_payment class sub_class work_type
    employer_type industry work_year house_exist house_loan_status censor_status marriage
    offsprings issue_date use post_code region debt_loan_ratio del_in_18month scoring_low
    scoring_high pub_dero_bankrup early_return early_return_amount early_return_amount_3mon
    recircle_b recircle_u initial_list_status earlies_credit_mon title policy_code
    f0 f1 f2 f3 f4 f5 is_default
""".split()


def get_loan_types(columns: Iterable[str]) -> dict[str, str]:
    """Return the declared types of the given raw loan columns, preserving their order."""
    return {name: LOAN_TYPES[name] for name in columns}


TABLE_TYPES = {
    PUBLIC: get_loan_types(_PUBLIC_COLUMNS),
    INTERNET: get_loan_types(_INTERNET_COLUMNS),
    UNLABELLED: get_loan_types(name for name in _PUBLIC_COLUMNS if name != LABEL),
    "loan_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "source": "string",
        "sent_at": "timestamp",
        "line_text": "string",
    },
    "score_log": {
        "loan_id": "bigint",
        "run_name": "string",
        "epoch": "int",
        "score": "double",
        "logged_at": "timestamp",
    },
    "label_codes": {"label_text": "string", "column_name": "string", "code": "int"},
    "model_inputs": {
        "model_name": "string",
        "slot": "int",
        "feature": "string",
        "min_val": "double",
        "range_val": "double",
    },
    "model_weights": {
        "model_name": "string",
        "layer": "int",
        "unit": "int",
        "bias": "double",
        "weights": "array<double>",
    },
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def get_measure_columns(source: str) -> list[str]:
    """Return a source's double columns: amounts, rates and counts, but not categorical codes."""
    return [name for name, dtype in TABLE_TYPES[source].items() if dtype == "double"]


def numeric_columns(source: str) -> list[str]:
    """Return a source's numeric columns (measures, codes and label), excluding IDs."""
    types = TABLE_TYPES[source]
    return [
        name for name in types if types[name] != "string" and name not in ID_COLUMNS
    ]
