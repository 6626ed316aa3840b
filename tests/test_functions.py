"""The scalar rules on hand-picked edge values. All texts are made up for the tests."""

import math
import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.functions import dates, numeric, text
from creditloom.functions.sqltext import array_of, literal, quoted
from tests.support import collect_values


def check(spark, expression, cases, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"x": pa.array(list(cases), data_type)}))
    assert dict(zip(cases, collect_values(df, expression))) == cases


def test_credit_month_index(spark):
    cases = {
        "Dec-01": 1223,
        "Jan-20": 240,
        "Jan-19": 1428,
        "Apr-1996": 1155,
        "dec-98": 1176,
    }
    cases |= {
        "Feb-00": 1201,
        "since Jun-02": 1224,
        "96-Apr": None,
        "": None,
        None: None,
    }
    check(spark, dates.credit_month_index("x"), cases | {"May-" + "9" * 400: None})


def test_parse_date_requires_exact_format_and_valid_date(spark):
    valid = {"2016/3/5": date(2016, 3, 5), "2016/02/29": date(2016, 2, 29)}
    invalid = [
        "2015/2/29",
        "2016-3-5",
        "2016/3/5 ",
        "2016/3/5\n",
        "16/3/5",
        "0000/1/1",
        "２０１６/1/1",
    ]
    check(spark, dates.parse_date("x", "/"), valid | dict.fromkeys(invalid))


def test_issue_period_bounds_are_exclusive(spark):
    inside = [date(2007, 1, 2), date(2018, 12, 31)]
    outside = [date(2007, 1, 1), date(2019, 1, 1)]
    cases = {day: day for day in inside} | dict.fromkeys(outside)
    check(spark, dates.within_issue_period("x"), cases, pa.date32())


def test_extract_digits(spark):
    cases = {
        "10+ years": 10,
        "< 1 year": 1,
        "a1b22": 122,
        "５ years": None,
        "9" * 400: None,
    }
    check(spark, text.extract_digits("x"), cases)


def test_plus_flag_is_set_for_null_unless_keep_missing(spark):
    check(spark, text.plus_flag("x"), {"10+": 1, "10＋": 0, "": 0, None: 1})
    check(spark, text.plus_flag("x", keep_missing=True), {"10+": 1, "9": 0, None: None})


def test_signature_and_leading_digit(spark):
    check(
        spark,
        text.signature("x"),
        {"ab": "jhji", "𠮷野": "bddh", "a": None, None: "dfas"},
    )
    check(
        spark, text.leading_digit("x"), {"ab": 9, "金": 3, "𠮷": 1, "": None, None: 0}
    )


def test_dictionary_code_matches_exact_text_only(spark):
    codes = {"it's": 0, "a\\b": 1, "${env:HOME}": 2}
    check(
        spark,
        text.dictionary_code("x", codes),
        codes | {"IT'S": -1, "it's ": -1, None: -1},
    )


def test_clamp_preserves_null(spark):
    check(
        spark,
        numeric.clamp("x", -1.0, 2.0),
        {-5.0: -1, 0.5: 0.5, 9.0: 2, None: None},
        "double",
    )


def test_log_loss_is_finite_for_probabilities_of_zero_and_one(spark):
    losses = [numeric.log_loss("0D", "1"), numeric.log_loss("1D", "0")]
    expected = [23 * math.log(2), 24 * math.log(2)]
    assert collect_values(spark.range(1), array_of(losses)) == [pytest.approx(expected)]


def test_keyed_draws_are_uniform_and_independent(spark):
    draws = array_of(numeric.keyed_uniform(7, "id", str(stream)) for stream in range(2))
    values = np.array(collect_values(spark.range(20_000), draws))
    assert 0 <= values.min() and values.max() < 1
    assert np.histogram(values, bins=10)[0] == pytest.approx(4_000, rel=0.06)
    assert abs(np.corrcoef(values.T)[0, 1]) < 0.03


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.text(), min_size=1), st.lists(st.floats(allow_nan=False), min_size=1)
)
def test_sql_literals_round_trip(spark, strings, numbers):
    row = (
        spark.range(1)
        .selectExpr(*(array_of(map(literal, v)) for v in (strings, numbers)))
        .first()
    )
    assert list(row) == [strings, numbers]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("019５.+- ab\n𠮷", max_size=12), min_size=1))
def test_extract_digits_matches_regex_reference(spark, strings):
    digits = {value: re.sub("[^0-9]", "", value) for value in strings}
    check(
        spark,
        text.extract_digits("x"),
        {t: float(d) if d else None for t, d in digits.items()},
    )


def test_column_names_with_special_characters_are_quoted(spark):
    assert collect_values(
        spark.range(1).toDF("use_-1 `a`.b"), quoted("use_-1 `a`.b")
    ) == [0]
