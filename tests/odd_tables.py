"""Small loan tables full of awkward values. Every row and text here is made up for the tests."""

from __future__ import annotations

import csv
import io
import math
import random
import shutil
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.schemas import (
    DATE_SEPARATORS,
    INTERNET,
    LOAN_SOURCES,
    PUBLIC,
    TABLE_TYPES,
    UNLABELLED,
)

STATIC_TABLES = ("label_codes", "model_inputs", "model_weights")
BASE_TIMESTAMP = datetime(2019, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_BOUNDARY_VALUES = [
    0,
    1,
    3,
    4,
    5,
    20,
    50,
    80,
    100,
    150,
    500,
    1000,
    1500,
    2000,
    5000,
    20000,
    50000,
    1e6,
]
_DOUBLES = [None, math.nan, -0.0, -1.0, -2.5, 0.5, 1.5, 2.5, 1 / 3, 1e9] + [
    boundary + offset
    for boundary in _BOUNDARY_VALUES
    for offset in (-0.001, 0.0, 0.001)
]
_CODES = [None, -3, -1, 0, 0, 1, 1, 2, 3, 5, 6, 12, 13, 14, 15, 50, 51, 60, 61]
_GENERIC_TEXTS = [
    None,
    "",
    " ",
    "x",
    "n/a",
    "NaN",
    'a,"b"',
    "\t\t",
    "𠮷野家",
    "é",
    "长" * 3000,
]
_TEXTS_BY_COLUMN = {
    "class": [*"ABCDEFG", "H", "b", " C", "AA", "𠮷"],
    "sub_class": ["A1", "B3", "G5", "C0", "D12", "Ｂ３"],
    "employer_type": ["政府机构", "普通企业", "上市企业", "普通企业 ", "金融业"],
    "industry": ["金融业", "制造业", "国际组织", "农、林、牧、渔业", "ab"],
    "work_type": ["职员", "其他", "公务员", "工"],
    "work_year": [
        "10+ years",
        "< 1 year",
        "1-2 years",
        "2.5 years",
        "10＋ years",
        "５ years",
    ],
    "earlies_credit_mon": [
        *[
            "Dec-01",
            "Jan-20",
            "Jan-19",
            "Apr-1996",
            "dec-98",
            "96-Apr",
            "Sept-04",
            "Feb-1900",
        ],
        *["since Jun-02", "Mar-1901", "Oct-０３", "1999-07"],
    ],
    "issue_date": [
        *[
            "2007-01-01",
            "2007-1-2",
            "2018-12-31",
            "2019-01-01",
            "2016-2-29",
            "2015-02-29",
        ],
        *[
            "2012-6-15",
            "2014-03-09",
            "2010-10-04",
            "1969-12-31",
            "0000-01-01",
            "1500-3-1",
        ],
        *[
            "2016-13-01",
            "2016-03-05\n",
            " 2013-08-12",
            "16-04-09",
            "２０１６-1-1",
            "2016.3.5",
        ],
    ],
}


def make_edge_case_loan(rng: random.Random, source: str, loan_id: int) -> dict:
    """Generate a loan record with values at or near rule boundaries."""
    loan = {}
    for column, dtype in TABLE_TYPES[source].items():
        candidates = (
            _TEXTS_BY_COLUMN[column] * 3 + _GENERIC_TEXTS
            if dtype == "string"
            else _CODES
        )
        loan[column] = rng.choice(_DOUBLES if dtype == "double" else candidates)
    loan |= {"loan_id": loan_id, "user_id": 2**60 + rng.randrange(40)}
    loan["title"] = rng.choice([7, 7, None, rng.randrange(30), rng.randrange(10**12)])
    loan["f1"] = rng.choice([None, math.nan, -0.0, 0.0, 0.5, 1.5, 2.5, 4.0])
    if loan["issue_date"] and rng.random() < 0.95:
        loan["issue_date"] = loan["issue_date"].replace("-", DATE_SEPARATORS[source])
    if "is_default" in loan:
        loan["is_default"] = rng.choice([0, 0, 0, 0, 0, 1, 1, None])
    return loan


def format_csv_line(fields: Sequence) -> str:
    """Format fields as a single CSV line, quoting where needed."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        "NaN" if f != f else f for f in fields
    )
    return buffer.getvalue()


def make_file_rows(
    file_name: str, source: str, lines: Sequence[str | None], hours: int = 0
) -> list[dict]:
    """Build one row per line of a delivered file. None marks a missing line."""
    metadata = {
        "file_name": file_name,
        "source": source,
        "sent_at": BASE_TIMESTAMP + timedelta(hours=hours),
    }
    numbered_lines = enumerate(lines, start=1)
    return [
        {**metadata, "line_no": n, "line_text": text}
        for n, text in numbered_lines
        if text is not None
    ]


def _make_edge_case_csv_lines(rng: random.Random) -> list[dict]:
    rows = []
    for batch_no in range(9):
        source = LOAN_SOURCES[batch_no % 3]
        header = rng.sample([*TABLE_TYPES[source], "remark", "f5", "interest"], 38)
        loans = [
            make_edge_case_loan(rng, source, rng.randrange(140, 170)) for _ in range(25)
        ]
        lines = [
            format_csv_line([loan.get(column, 'so "to" say') for column in header])
            for loan in loans
        ]
        rows += make_file_rows(
            f"batch_{batch_no}.csv",
            source,
            [format_csv_line(header), *lines],
            batch_no // 6,
        )
    corrupted_lines = [
        *["", "1", "1,2,3,4,5", ",3,1.5,", "NaN,3,1.5,", "loan_id,use,interest,class"],
        *[
            "1,+3,1,",
            "1,3.0,1,",
            "1, 3,1,",
            "1,３,1,",
            "1,2147483648,1,",
            "1,-2147483648,1,",
        ],
        *[
            "2,NaN,NaN,NaN",
            "3,1,1e999,",
            "3,1,1E-3,",
            "4,1,.5,",
            "5,1,5.,",
            "6,1,1.5d,",
        ],
        *[
            "6,1,Infinity,",
            "6,1,0x10,",
            "6,1,nan,",
            "9223372036854775808,1,1,",
            "007,-0,-0.0,",
        ],
        *['"8","","2.5",""""', '8,1,1,"open', '8,1,"1,5",', '9,1,1," a,""b"" "'],
    ]
    rows += make_file_rows(
        "corrupted.csv", PUBLIC, ["loan_id,use,interest,class", *corrupted_lines], 5
    )
    rows += make_file_rows(
        "late.csv", PUBLIC, ['"loan_id",class', "2,Z", "9000,Y"], -50
    )
    rows += make_file_rows("headless.csv", INTERNET, [None, "1,2", "3,4"])
    rows += make_file_rows("open_header.csv", INTERNET, ['loan_id,"use', "1,2"])
    rows += make_file_rows("header_only.csv", UNLABELLED, ["loan_id,use"])
    return rows + rng.sample(rows, 30) + rows[:1]


def _make_edge_case_scores(rng: random.Random) -> list[dict]:
    def make_score_row(
        run_name: str, epoch: int, loan_id: int, score: float | None
    ) -> dict:
        return dict(
            run_name=run_name,
            epoch=epoch,
            loan_id=loan_id,
            score=score,
            logged_at=BASE_TIMESTAMP,
        )

    candidates = [None, math.nan, 0.0, 0.5, 1.0, 0.25, 1e-12, 1 - 1e-12]
    scores = [
        make_score_row(
            "mixed",
            epoch,
            loan_id,
            rng.choice([*candidates, rng.random(), rng.random()]),
        )
        for epoch in (1, 2, 3)
        for loan_id in range(170)
    ]
    scores += [
        make_score_row("tied", epoch, i, 0.7)
        for epoch in (1, 2)
        for i in range(40 * epoch)
    ]
    scores += [
        make_score_row("dense_small", epoch, i, 0.3)
        for epoch in (1, 2)
        for i in range(-9, 180, 9)
    ]
    scores += [
        make_score_row("lonely", 1, 3, 0.9),
        make_score_row("unusable", 1, -5, 0.2),
    ]
    return scores + rng.sample(scores, 40)


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Build all non-static tables with nulls, duplicates (same or different id) and title skew."""
    rng = random.Random(seed)
    public_loans = [make_edge_case_loan(rng, PUBLIC, loan_id) for loan_id in range(150)]
    public_loans += [
        {**loan, "loan_id": 150 + loan["loan_id"]} for loan in public_loans[:10]
    ]
    internet_loans = [
        make_edge_case_loan(rng, INTERNET, loan_id) for loan_id in range(1000, 1200)
    ]
    return {
        PUBLIC: public_loans,
        INTERNET: internet_loans + internet_loans[:5] + internet_loans[7:8] * 20,
        UNLABELLED: [
            make_edge_case_loan(rng, UNLABELLED, loan_id)
            for loan_id in range(2000, 2060)
        ]
        + [
            {"loan_id": 2060},
            {"loan_id": 2061, "total_loan": 1e15, "year_of_loan": -99},
        ],
        "loan_csv_lines": _make_edge_case_csv_lines(rng),
        "score_log": _make_edge_case_scores(rng),
    }


def make_degenerate_tables() -> dict[str, list[dict]]:
    """Build tables whose columns are constant, have one non-null value or are entirely null."""
    constant_fields = {
        "title": 7,
        "use": 3,
        "total_loan": 0.1,
        "house_exist": 2,
        "employer_type": "普通企业",
    }
    public_loans = [
        {"loan_id": i, "is_default": i % 2, "region": 4, **constant_fields}
        for i in range(7)
    ]
    public_loans[0] |= {"interest": 9.0}
    return {
        PUBLIC: public_loans,
        INTERNET: [
            {"loan_id": 50, "marriage": 1, "monthly_payment": 3.0, **constant_fields}
        ]
        * 2
        + [{"loan_id": 51, "marriage": 1, "is_default": 0, **constant_fields}],
        UNLABELLED: make_edge_case_tables()[UNLABELLED],
        "loan_csv_lines": make_file_rows("header_only.csv", PUBLIC, ["loan_id"]),
        "score_log": make_edge_case_tables()["score_log"][-3:],
    }


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file using the table's declared schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_folder(
    folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]], static_dir: str
) -> str:
    """Write the given tables to a data folder and copy in the static label and model tables."""
    for table_name, rows in rows_by_table.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    for table_name in STATIC_TABLES:
        shutil.copyfile(
            Path(static_dir) / f"{table_name}.parquet", folder / f"{table_name}.parquet"
        )
    return str(folder)
