"""Pseudonyms keep formats and links. All personal data here is made up for the test."""

import re
from calendar import monthrange
from datetime import date, datetime, timedelta
from hashlib import sha256
from ipaddress import IPv4Address, IPv6Address

import pytest

from creditloom.llm.pseudonyms import (
    DATE_LAYOUTS,
    FEISTEL_ROUNDS,
    feistel_permute,
    pseudonymise,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_values

VALUES = {
    "Jo.Doe+7@mail.example.org": "email",
    f"{'long.' * 4_000}name@{'a' * 70}.{'b.' * 20}{'x' * 30}": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "gb82 west 1234 5698 7654 32": "iban",
    "MT84MALT011000012345MTLCAST001S": "iban",
    "BE68 5390 0754 7034": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "123-45-6789": "ssn",
    "192.0.2.55": "ip",
    "2024-02-29": "date",
    "29-02-2024": "date",
    "2024/02/29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "202 555 0143": "phone",
    "+44 20 7946 0958": "phone",
}

PII_NEAR_MISSES = [
    "4111111111111112",
    "a4111111111111111",
    "0.4111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789 123-00-6789 123-45-0000",
    "256.0.2.55 1.2.3.4.5 01.2.3.4",
    "2023-02-29 31.04.2020 1899-12-31",
    "February 30, 2024, 31 Apr 2020, 13/13/2020, May 2020, 2020 2021 2022 2023 2025",
    "x[1000::2:3:4:5:6:7:8] std::abs 12:30:45 no12 is a house in the long street",
    "version 2.0, +5 points, me@home, @all",
]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    docs = with_conflicting_columns(
        documents(spark, [f"é {value}. ({value})" for value in VALUES])
    )
    actual = collect_by_id(pseudonymise(docs, "key"))
    pseudonym_by_value = {}
    for doc_id, (value, kind) in enumerate(VALUES.items()):
        pseudonym_by_value[value] = pseudonym = actual[doc_id].findings[0].pseudonym
        assert actual[doc_id].findings == [(kind, pseudonym)] * 2
        assert actual[doc_id].text == f"é {pseudonym}. ({pseudonym})"
        assert actual[doc_id].value == "extra"
    return pseudonym_by_value


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def test_pseudonyms_are_different_valid_values_in_same_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if VALUES[value] == "card":
            luhn_terms = [
                int(d) * (1 + n % 2) for n, d in enumerate(digits(pseudonym)[::-1])
            ]
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        elif VALUES[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.55"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == digits(pseudonyms["4111-1111-1111-1111"])
    assert digits(pseudonyms["+1 (202) 555-0143"]) == "1" + digits(
        pseudonyms["202-555-0143"]
    )
    formats = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y")
    dates = {
        datetime.strptime(pseudonyms[f"{date(2024, 2, 29):{fmt}}"], fmt)
        for fmt in formats
    }
    assert len(dates) == 1


def test_date_pseudonyms_are_consistent_with_month_names_and_no_padding(
    spark, pseudonyms
):
    def format_variants(day):
        textual = f"{day:%B} {day.day}, {day:%Y}; {day.day} {day:%B %Y}; {day.day} {day:%b %Y}"
        numeric = f"{day.month}/{day.day}/{day.year}; {day.day}.{day.month}.{day.year}"
        return f"{textual}; {day:%b} {day.day}, {day:%Y}; {numeric}; {day:%d/%m/%Y}; {day}T10:30:00Z"

    row = pseudonymise(
        documents(spark, [format_variants(date(2024, 2, 29))]), "key"
    ).first()
    assert row.text == format_variants(date.fromisoformat(pseudonyms["2024-02-29"]))


def test_detects_pii_adjacent_to_other_numbers(spark, pseudonyms):
    values = (
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "2024-02-29",
        "3782 822463 10005",
    )
    templates = [
        "in 2025 {0}.",
        "{0} 2025",
        "{0} {0}",
        "{0} {2}",
        "{1} 2025",
        "{1} {0}",
    ]
    templates += [
        "2020 2021 {0}",
        "ref 1234 {0} 0427",
        "2020-{0} 2021 {0} {0} {2}",
        "{0} " * 3_000,
    ]
    templates += ["100 200 {0}", "2020 2021 2022 {3}", "{0} {3}"]
    actual = collect_by_id(
        pseudonymise(
            documents(spark, [template.format(*values) for template in templates]),
            "key",
        )
    )
    for doc_id, template in enumerate(templates):
        assert actual[doc_id].text == template.format(*map(pseudonyms.get, values))


def reference_feistel(values, radices, kind):
    state = list(values)
    secret = sha256(b"key").hexdigest()
    for round_no in range(1, FEISTEL_ROUNDS + 1):
        other_half = ",".join(map(str, state[1 - round_no % 2 :: 2]))
        digest = sha256(f"{secret}:{kind}:{round_no}:{other_half}".encode()).hexdigest()
        for position in range(round_no % 2, len(state), 2):
            offset = int(sha256(f"{digest}:{position}".encode()).hexdigest()[:15], 16)
            state[position] = (state[position] + offset) % radices[position]
    return state


def reference_pseudonymize_date(day):
    first_day, num_days = (13, 19) if day.day > 12 else (1, 12)
    state = [day.year - 1900, day.month - 1, day.day - first_day]
    while True:
        state = reference_feistel(state, (200, 12, num_days), "date")
        year = 1900 + state[0]
        month = 1 + state[1]
        day = first_day + state[2]
        if day <= monthrange(year, month)[1]:
            return date(year, month, day)


def format_date(day, fmt):
    ordinal_suffix = {1: "st", 2: "nd", 3: "rd"}.get(
        0 if 10 < day.day < 14 else day.day % 10, "th"
    )
    fields = {
        "yyyy": "%Y",
        "MMMM": "%B",
        "MMM": "%b",
        "MM": "%m",
        "dd": "%d",
        "~": ordinal_suffix,
    }
    fields |= {"M": str(day.month), "d": str(day.day)}
    return day.strftime(re.sub(r"\w+|~", lambda match: fields[match[0]], fmt))


def test_numeric_pseudonyms_match_reference_feistel(pseudonyms):
    def permute_digits(text, kind):
        return "".join(
            map(str, reference_feistel(map(int, text), [10] * len(text), kind))
        )

    assert digits(pseudonyms["202 555 0143"]) == permute_digits("2025550143", "phone")
    assert pseudonyms["4111111111111111"][:-1] == "4" + permute_digits("1" * 14, "card")
    assert pseudonyms["GB82WEST12345698765432"][8:] == permute_digits(
        "12345698765432", "iban"
    )


def test_day_first_dates_map_one_to_one(spark):
    dates_df = spark.range(73_049).selectExpr(
        "date_format(DATE'1900' + int(id), 'dd/MM/yyyy') text"
    )
    before, after = (
        set(collect_values(df, "text"))
        for df in (dates_df, pseudonymise(dates_df, "k"))
    )
    assert before == after and len(after) == 73_049


def test_date_pseudonyms_match_reference_in_every_format(spark):
    dates = [date(1900, 1, 1) + timedelta(n) for n in range(0, 73_049, 397)]
    # Skip ambiguous dates (e.g. in May), which could match another format and be rendered in it.
    dates = [day for day in dates if day.month < 10 and day.month != 5 and day.day > 12]
    texts = ["; ".join(format_date(day, fmt) for day in dates) for fmt in DATE_LAYOUTS]
    actual = collect_by_id(pseudonymise(documents(spark, texts), "key"))
    for doc_id, fmt in enumerate(DATE_LAYOUTS):
        assert actual[doc_id].text.split("; ") == [
            format_date(reference_pseudonymize_date(day), fmt) for day in dates
        ]


def test_ipv6_pseudonyms_are_consistent_across_notations(spark):
    address = IPv6Address("2001:db8::8a2e:370:7334")
    text = f"{address} {address.exploded} {str(address).upper()}"
    after = pseudonymise(documents(spark, [text]), "key").first().text
    assert (
        len(after) == len(text)
        and len({address, *map(IPv6Address, after.split())}) == 2
    )


def test_query_plans_do_not_leak_key(spark, capsys):
    result_df = pseudonymise(documents(spark, ["123-45-6789"]), "key")
    result_df.collect()
    result_df.explain("extended")
    plans = capsys.readouterr().out + get_physical_plan(result_df)
    assert "sha2" in plans and sha256(b"key").hexdigest()[:16] not in plans


def test_pseudonyms_depend_on_key(spark, pseudonyms):
    docs = documents(spark, ["jo.doe+7@MAIL.example.org"])
    same_key_text, other_key_text = (
        pseudonymise(docs, key).first().text.lower() for key in ("key", "it's ${other}")
    )
    assert (
        same_key_text
        == pseudonyms["Jo.Doe+7@mail.example.org"].lower()
        != other_key_text
    )


def test_feistel_network_permutes_entire_domain(spark):
    domain_df = spark.range(7 * 10 * 3).selectExpr(
        "array(int(id % 7), int(id DIV 7 % 10), int(id DIV 70)) AS digits"
    )
    rows = domain_df.selectExpr(
        "digits", feistel_permute("digits", "array(7, 10, 3)", "'key'")
    ).collect()
    assert sorted(after for _, after in rows) == sorted(before for before, _ in rows)
    assert sum(before == after for before, after in rows) < 8


def test_distinct_dates_get_distinct_pseudonyms_in_long_text(spark):
    dates = [date(1900, 1, 1) + timedelta(n) for n in (*range(0, 73_049, 41), 73_048)]
    row = pseudonymise(documents(spark, [" and ".join(map(str, dates))]), "key").first()
    after = [date.fromisoformat(day) for day in row.text.split(" and ")]
    assert len(set(after)) == len(row.findings) == len(dates)
    assert all(1900 <= day.year <= 2099 for day in after)


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    texts = [*PII_NEAR_MISSES, *EDGE_CASE_TEXTS, "9" * 100_000, "a." * 50_000 + "@"]
    docs = documents(spark, [{"doc_id": None, "text": text} for text in texts * 2])
    result_df = pseudonymise(docs.selectExpr("*", "1 AS findings"), "key")
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert result_df.where("size(findings) = 0").count() == 2 * len(texts)
    assert result_df.drop("findings").exceptAll(docs).isEmpty()
    assert pseudonymise(documents(spark, []), "key").collect() == []
