"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

Each valid value is encoded as a list of mixed-radix digits, with a one-to-one mapping between lists
and the valid values of a format. A keyed Feistel network permutes the lists, and the result is
rendered in the value's original layout. Equal values therefore get the same pseudonym in every
document and distinct values never collide, without a lookup table or a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import literal
from creditloom.operators.frames import with_expressions

FEISTEL_ROUNDS = 10

# Cycle walking permutes again until the digits are valid. The chance of running out is 1e-48.
MAX_CYCLE_WALK_STEPS = 32

FIRST_YEAR, YEARS = 1900, 200

# The first layout that parses to a valid date takes precedence, so 03/04/2020 is in March. A tilde
# is a placeholder for an ordinal suffix.
DATE_LAYOUTS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy"),
    *("MM/dd/yyyy", "dd/MM/yyyy", "MM-dd-yyyy", "dd-MM-yyyy"),
    *("yyyy/M/d", "d.M.yyyy", "M/d/yyyy", "d/M/yyyy"),
    *("MMMM d, yyyy", "d MMMM yyyy", "MMM d, yyyy", "d MMM yyyy"),
    *("MMMM d~, yyyy", "d~ MMMM yyyy"),
)
MONTHS = """January February March April May June
    July August September October November December""".split()

# The maximum number of labels that DNS allows.
DOMAIN_LABELS = 127

# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_START_BOUNDARY = "(?<![0-9A-Za-z])(?=[0-9A-Z+(]|[a-z]{1,4}+[0-9:])(?<![0-9][.])"
_END_BOUNDARY = "(?![0-9A-Za-z]|[.][0-9])"

# Four digits that do not start a date or a card number with a six-digit group.
_DIGIT_GROUP_PATTERN = "[0-9]{4}(?![/-][0-9]{1,2}[/-][0-9]|[ -][0-9]{6}[ -][0-9]{4})"


@dataclass(frozen=True)
class PiiFormat:
    """Rules to match, encode and render one PII format, as SQL over the matched `value`.

    `radices` may reference the `digits` list, and `written` may also reference the `permuted` list,
    which is cycle-walked until `exists` is true. Formats of the same `kind` share a permutation, so
    a value remains linkable across formats. `opening` is the regex for the start boundary; it is
    tested only once for consecutive formats that share it.
    """

    kind: str
    pattern: str
    valid: str
    digits: str
    radices: str
    written: str
    exists: str = "true"
    opening: str = _START_BOUNDARY


def _let(name: str, value: str, body: str) -> str:
    """Return SQL for `body` with `name` bound to `value`, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_numbers(text: str, pattern: str = "[0-9]") -> str:
    return f"cast(regexp_extract_all({text}, '{pattern}', 0) AS array<int>)"


def _replace_symbols(
    text: str, pattern: str, numbers: str, replacement: str = "string(number)"
) -> str:
    """Return SQL that rewrites the n-th `pattern` match (`old`) in `text` using the n-th `number`."""
    matches = f"regexp_extract_all({text}, '{pattern}', 0)"
    replacements = f"zip_with({matches}, {numbers}, (old, number) -> {replacement})"
    segments = f"zip_with(split({text}, '{pattern}'), {replacements}, (kept, new) -> kept || nvl(new, ''))"
    return f"array_join({segments}, '')"


def _luhn_sum(digits: str) -> str:
    weighted = f"transform(reverse({digits}), (d, i) -> IF(i % 2 = 0, d, 2 * d - IF(d > 4, 9, 0)))"
    return f"aggregate({weighted}, 0, (total, d) -> total + d)"


def _modulo_97(text: str) -> str:
    """Return SQL for the mod-97 checksum of alphanumeric text, where A is 10, B is 11 and so on."""
    step = "(rest * IF(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97"
    return f"aggregate(split(replace({text}, ' '), ''), 0, (rest, c) -> {step})"


def _email_format() -> PiiFormat:
    """Build the email format, which preserves case, punctuation and the top-level domain."""
    local_char = r"[\p{L}\p{N}._%+-]"
    label = r"[\p{L}\p{N}-]++"
    tld = "substring_index(value, '.', -1)"
    body = f"left(value, length(value) - length({tld}))"
    symbols = f"regexp_extract_all({body}, '[0-9A-Za-z]', 0)"
    ascii_base = "CASE WHEN old < 'A' THEN 48 WHEN old < 'a' THEN 65 ELSE 97 END"
    new_body = _replace_symbols(
        body, "[0-9A-Za-z]", "permuted", f"chr(number + {ascii_base})"
    )
    return PiiFormat(
        "email",
        rf"{local_char}++@(?:{label}[.]){{1,{DOMAIN_LABELS}}}\p{{L}}{{2,}}+",
        valid=f"size({symbols}) > 0",
        digits=f"transform({symbols}, old -> ascii(old) - {ascii_base})",
        radices=f"transform({symbols}, old -> IF(old < 'A', 10, 26))",
        written=f"{new_body} || {tld}",
        opening=f"(?<!{local_char})",
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which replaces the account digits and recomputes the check digits."""
    check_digits = f"98 - {_modulo_97("account || left(value, 2) || '00'")}"
    country_patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    # Lowercase IBANs need a digit early on; otherwise any words after "no12" would be a candidate.
    lookahead = "(?=[A-Z]{2}[0-9]|[a-z]{2}[0-9]{2}(?: ?[0-9a-z]){4} ?[0-9])"
    return PiiFormat(
        "iban",
        f"{lookahead}(?i:{'|'.join(country_patterns)}){_END_BOUNDARY}",
        valid=f"{_modulo_97('substr(value, 5) || left(value, 4)')} = 1",
        digits=_extract_numbers("substr(value, 5)"),
        radices="array_repeat(10, size(digits))",
        written=_let(
            "account",
            _replace_symbols("substr(value, 5)", "[0-9]", "permuted"),
            f"left(value, 2) || lpad({check_digits}, 2, '0') || account",
        ),
    )


def _card_format() -> PiiFormat:
    """Build the card format, which keeps the network's leading digit and recomputes the Luhn digit."""
    grouped_pattern = (
        "(?:[0-9]{4}[ -]){3}"
        + _DIGIT_GROUP_PATTERN
        + "|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
    )
    payload = "array(int(left(value, 1))) || permuted"
    card_digits = (
        f"{payload} || array(pmod(-{_luhn_sum(f'{payload} || array(0)')}, 10))"
    )
    return PiiFormat(
        "card",
        f"(?:[0-9]{{13,19}}|{grouped_pattern}){_END_BOUNDARY}",
        valid=f"{_luhn_sum(_extract_numbers('value'))} % 10 = 0",
        digits=_extract_numbers("substr(value, 2, length(value) - 2)"),
        radices="array_repeat(10, size(digits))",
        written=_let(
            "complete", card_digits, _replace_symbols("value", "[0-9]", "complete")
        ),
    )


def _digit_groups_format() -> PiiFormat:
    """Build a match-only format for five or more four-digit groups, split by `_split_match`."""
    trailing_groups = f"(?:[ -]{_DIGIT_GROUP_PATTERN}{_END_BOUNDARY}){{4,}}+"
    return replace(
        _card_format(),
        pattern="[0-9]{4}" + trailing_groups,
        valid="false",
        written="value",
    )


def _split_match(match: str) -> str:
    """Return SQL that splits a run of digit groups around its cards; other matches are one part."""
    window = " || ' ' || ".join(
        f"left(groups[place + {offset}], 4)" for offset in range(4)
    )
    is_card_start = f"place >= nvl(try_element_at(taken, -1), 0) AND {_let('value', window, _card_format().valid)}"
    boundaries = f"""aggregate(sequence(0, size(groups) - 4), array(0),
        (taken, place) -> IF({is_card_start}, taken || array(place, place + 4), taken),
        taken -> taken || array(size(groups)))"""
    segment = "array_join(slice(groups, cuts[n] + 1, cut - cuts[n]), '')"
    # Split off each segment's trailing separator as a separate part.
    parts = f"transform(slice(cuts, 2, size(cuts)), (cut, n) -> split({segment}, '(?=[ -]$)'))"
    run_parts = _let(
        "groups",
        f"split({match}, '(?<=[ -])')",
        _let("cuts", boundaries, f"flatten({parts})"),
    )
    is_run = f"{match} RLIKE {literal('^' + _digit_groups_format().pattern)}"
    return f"IF({is_run}, {run_parts}, array({match}))"


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area 001 to 899 except 666, with non-zero group and serial numbers."""
    area = "int(left(value, 3))"
    return PiiFormat(
        "ssn",
        f"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END_BOUNDARY}",
        valid="value NOT RLIKE '^(000|666|9)|-00-|0000$'",
        digits=f"""array({area} - IF({area} > 666, 2, 1),
            int(substr(value, 5, 2)) - 1, int(right(value, 4)) - 1)""",
        radices="array(898, 99, 9999)",
        written="""format_string('%03d-%02d-%04d',
            permuted[0] + IF(permuted[0] < 665, 1, 2), permuted[1] + 1, permuted[2] + 1)""",
    )


def _phone_format() -> PiiFormat:
    """Build the international and NANP phone format, which keeps a country code's first digit."""
    north_american = (
        "(?:[+]1[ .-]?)?(?:[(][0-9]{3}[)] ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    )
    international = "[+][1-9](?:[ .()-]{0,2}[0-9]){7,14}"
    card_suffix = "(?:[ -][0-9]{4}){3}(?![ -][0-9]{4})"
    prefix_length = "IF(value LIKE '+%', 2, 0)"
    return PiiFormat(
        "phone",
        f"(?![0-9]{{3}} [0-9]{{3}} [0-9]{{4}}{card_suffix})(?:{north_american}|{international}){_END_BOUNDARY}",
        valid="true",
        digits=_extract_numbers(f"substr(value, {prefix_length} + 1)"),
        radices="array_repeat(10, size(digits))",
        written=f"left(value, {prefix_length}) || "
        + _replace_symbols(f"substr(value, {prefix_length} + 1)", "[0-9]", "permuted"),
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""
    octets = "split(value, '[.]')"
    return PiiFormat(
        "ip",
        f"[0-9]{{1,3}}(?:[.][0-9]{{1,3}}){{3}}{_END_BOUNDARY}",
        valid=f"forall({octets}, part -> int(part) < 256 AND part = string(int(part)))",
        digits=f"transform({octets}, part -> int(part) - array(0, 10, 100)[length(part) - 1])",
        radices=f"transform({octets}, part -> array(10, 90, 156)[length(part) - 1])",
        written=f"""array_join(zip_with({octets}, permuted,
            (part, number) -> string(number + array(0, 10, 100)[length(part) - 1])), '.')""",
    )


def _ipv6_format() -> PiiFormat:
    """Build the IPv6 format, which preserves each hextet's length and leading zeros."""
    hextet = "[0-9A-Fa-f]{1,4}"
    significant_digits = "[1-9A-Fa-f][0-9A-Fa-f]*"
    compressed = f"(?::{hextet}){{0,6}}:(?::{hextet}){{1,6}}"
    matches = f"regexp_extract_all(value, '{significant_digits}', 0)"
    min_value = "(1 << 4 * length(old) - 4)"
    new_hex = f"hex(number + {min_value})"
    return PiiFormat(
        "ipv6",
        f"[0-9A-Fa-f]{{4}}(?:(?::{hextet}){{7}}|{compressed})(?!:[0-9A-Fa-f]){_END_BOUNDARY}",
        valid=f"regexp_count(value, '{hextet}') + int(contains(value, '::')) <= 8",
        digits=f"transform({matches}, old -> int(conv(old, 16, 10)) - {min_value})",
        radices=f"transform({matches}, old -> 15 * {min_value})",
        written=_replace_symbols(
            "value",
            significant_digits,
            "permuted",
            f"IF(value RLIKE '[A-F]', {new_hex}, lower({new_hex}))",
        ),
    )


def _date_format(layout: str) -> PiiFormat:
    """Build a format that permutes valid dates from 1900 to 2099 and preserves any trailing time.

    Days up to the 12th of a month are permuted separately from later days, so a pseudonym parses
    with the same day/month order as the original date.
    """
    suffix_pattern = "(?:st|nd|rd|th)"
    field_patterns = {
        "yyyy": "[0-9]{4}",
        "MMMM": f"(?:{'|'.join(MONTHS)})",
        "MMM": f"(?:{'|'.join(month[:3] for month in MONTHS)})",
        **dict.fromkeys(("MM", "dd"), "[0-9]{2}"),
        **dict.fromkeys(("M", "d"), "[0-9]{1,2}"),
        "~": suffix_pattern,
    }
    pattern = "".join(
        field_patterns.get(token, f"[{token}]")
        for token in re.findall(r"\w+|.", layout)
    )
    day = "permuted[2] + IF(radices[2] = 12, 1, 13)"
    date_template = f"make_date({FIRST_YEAR} + permuted[0], 1 + permuted[1], {{}})"
    text = "value"
    formatted = f"date_format({date_template.format(day)}, '{layout}')"
    if "~" in layout:
        text = f"regexp_replace(value, '(?<=[0-9]){suffix_pattern}', '~')"
        ordinal_suffix = (
            f"nvl(get(array(NULL, 'st', 'nd', 'rd'), ({day}) % 30 % 20), 'th')"
        )
        formatted = f"replace({formatted}, '~', {ordinal_suffix})"
    parsed = f"try_to_date({text}, '{layout}')"
    return PiiFormat(
        "date",
        f"{pattern}(?:{_END_BOUNDARY}|(?=T[0-9]{{2}}))",
        valid=f"year({parsed}) - {FIRST_YEAR} BETWEEN 0 AND {YEARS - 1}",
        digits=_let(
            "it",
            parsed,
            f"array(year(it) - {FIRST_YEAR}, month(it) - 1, day(it) - IF(day(it) > 12, 13, 1))",
        ),
        radices=f"array({YEARS}, 12, IF(day({parsed}) > 12, 19, 12))",
        written=formatted,
        exists=f"{day} <= day(last_day({date_template.format(1)}))",
    )


PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _digit_groups_format(),
    _card_format(),
    _ssn_format(),
    _ipv4_format(),
    _ipv6_format(),
    *map(_date_format, DATE_LAYOUTS),
    _phone_format(),
)


def feistel_permute(digits: str, radices: str, tweak: str) -> str:
    """Return SQL that permutes mixed-radix `digits` with a Feistel network keyed by `tweak`.

    The two halves are the digits at even and at odd positions. Each round adds a SHA-256 hash of one
    half to every digit of the other, modulo its radix, so subtracting the same hash inverts it.
    """
    other_half = "array_join(cast(filter(state, (d, j) -> (j + turn) % 2 = 1) AS array<string>), ',')"
    offset = "bigint(conv(left(sha2(digest || ':' || string(i), 256), 15), 16, 10))"
    new_digit = f"IF((i + turn) % 2 = 0, int((digit + {offset}) % {radices}[i]), digit)"
    next_state = _let(
        "digest",
        f"sha2(concat_ws(':', {tweak}, string(turn), {other_half}), 256)",
        f"transform(state, (digit, i) -> {new_digit})",
    )
    return f"aggregate(sequence(1, {FEISTEL_ROUNDS}), {digits}, (state, turn) -> {next_state})"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and list each `kind` and `pseudonym` in `findings`.

    Values that fail validation, such as a card number with a wrong check digit, are left unchanged.
    Only dates with a month name or without zero padding may change length. Anyone with `key` can
    reverse the pseudonyms. The key is passed to tasks as data, so it does not appear in query plans.

    Null text stays null, and null or empty text has no findings. Each row is processed in full and
    independently, regardless of length. If values overlap, the first takes precedence. An existing
    `findings` column is overwritten and other columns are preserved. Empty input returns no rows.
    """
    pattern = literal(_build_search_pattern(formats))
    digest = hashlib.sha256(key.encode()).hexdigest()
    secret = docs.sparkSession.sql("VALUES (:digest)", args={"digest": digest}).scalar()
    # Prefiltering on a digit or "@" is far cheaper than trying every pattern at every position.
    matches = (
        f"IF(text RLIKE '[0-9@]', regexp_extract_all(text, {pattern}, 0), array())"
    )
    # `findings` temporarily holds the key, since any input column of that name is overwritten anyway.
    parts = f"transform({_split_match('found')}, value -> {_build_replacement_sql(formats, secret='findings')})"
    findings_df = docs.withColumn("findings", secret).withColumn(
        "findings", F.expr(f"transform({matches}, found -> {parts})")
    )
    segments = f"""zip_with(split(text, {pattern}), findings,
        (gap, parts) -> gap || nvl(array_join(parts.pseudonym, ''), ''))"""
    return with_expressions(
        findings_df,
        {
            "text": f"IF(size(findings) = 0, text, array_join({segments}, ''))",
            "findings": "filter(flatten(findings), found -> found.kind IS NOT NULL)",
        },
    )


def _build_search_pattern(formats: Sequence[PiiFormat]) -> str:
    return "|".join(
        f"{start_boundary}(?:{'|'.join(dict.fromkeys(layout.pattern for layout in group))})"
        for start_boundary, group in groupby(formats, lambda layout: layout.opening)
    )


def _build_replacement_sql(formats: Sequence[PiiFormat], secret: str) -> str:
    """Return SQL for the kind and pseudonym of `value`, or a null kind and `value` if invalid."""

    def case_by_format(expressions: Iterable[str]) -> str:
        cases = (f"WHEN {index} THEN {sql}" for index, sql in enumerate(expressions))
        return f"CASE format_no {' '.join(cases)} END"

    match_cases = (
        f"WHEN IF(value RLIKE {literal(f'^(?:{layout.pattern})$')}, {layout.valid}, false) THEN {index}"
        for index, layout in enumerate(formats)
    )
    permute = feistel_permute("permuted", "radices", f"{secret} || ':' || kind")
    cycle_walk = f"IF(step > 1 AND {case_by_format(layout.exists for layout in formats)}, permuted, {permute})"
    bindings = {
        "kind": case_by_format(literal(layout.kind) for layout in formats),
        "digits": case_by_format(layout.digits for layout in formats),
        "radices": case_by_format(layout.radices for layout in formats),
        "permuted": f"aggregate(sequence(1, {MAX_CYCLE_WALK_STEPS}), digits, (permuted, step) -> {cycle_walk})",
    }
    result = f"named_struct('kind', kind, 'pseudonym', {case_by_format(layout.written for layout in formats)})"
    for name, value in reversed(bindings.items()):
        result = _let(name, value, result)
    unchanged = "named_struct('kind', NULL, 'pseudonym', value)"
    return _let(
        "format_no",
        f"CASE {' '.join(match_cases)} END",
        f"IF(format_no IS NULL, {unchanged}, {result})",
    )
