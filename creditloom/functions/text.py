"""SQL expressions that encode text as numbers, without trimming, case-folding or normalising."""

from __future__ import annotations

from collections.abc import Mapping

from creditloom.functions.sqltext import case_by_value, literal

UNKNOWN_CODE = -1
MISSING_SIGNATURE = "dfas"


def extract_digits(text: str) -> str:
    """Concatenate all ASCII digits into one number: '10+ years' is 10, '1-2 years' is 12.

    Return null if there are no digits or the number overflows a double.
    """
    digits = f"nullif(regexp_replace({text}, '[^0-9]+', ''), '')"
    return f"nullif(double({digits}), double('inf'))"


def code_point(text: str) -> str:
    """Return the Unicode code point of a single-character string, otherwise null."""
    return f"IF(length({text}) = 1, ascii({text}), NULL)"


def plus_flag(text: str, keep_missing: bool = False) -> str:
    """Return 1 if the text contains '+', else 0. Null maps to 1 unless `keep_missing` is set."""
    flag = f"cast(contains({text}, '+') AS int)"
    return flag if keep_missing else f"coalesce({flag}, 1)"


def dictionary_code(text: str, codes: Mapping[str, int]) -> str:
    """Label-encode text with a small fixed mapping; null and unknown values map to -1."""
    branches = {label: literal(code) for label, code in codes.items()}
    return case_by_value(text, branches, otherwise=literal(UNKNOWN_CODE))


def signature(text: str) -> str:
    """Encode a label as a four-letter signature, without a lookup table.

    Take the two leading decimal digits of each of the first two code points and map 0-9 to a-j.
    Return null for text that yields fewer than four digits, and `MISSING_SIGNATURE` for null.
    """
    first, second = (f"ascii(substr({text}, {position}, 1))" for position in (1, 2))
    digits = f"concat(left(string({first}), 2), left(string({second}), 2))"
    return (
        f"CASE WHEN {text} IS NULL THEN {literal(MISSING_SIGNATURE)} "
        f"WHEN {first} >= 10 AND {second} >= 10 "
        f"THEN translate({digits}, '0123456789', 'abcdefghij') END"
    )


def leading_digit(text: str) -> str:
    """Return the first decimal digit of the first code point; 0 for null, null for empty text."""
    return (
        f"CASE WHEN {text} IS NULL THEN 0 "
        f"WHEN {text} != '' THEN int(left(string(ascii({text})), 1)) END"
    )
