"""SQL expressions for issue dates and first-credit months, independent of time zone and locale."""

from __future__ import annotations

import re

from creditloom.functions.sqltext import literal

# Valid range for issue dates; both bounds are exclusive.
ISSUE_PERIOD = ("2007-01-01", "2019-01-01")

MONTH_NAMES = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

# A year with more digits would overflow a double when converted to months.
_MAX_YEAR_DIGITS = 307


def parse_date(text: str, separator: str) -> str:
    """Parse a year, month and day delimited by `separator`; return null for invalid dates."""
    pattern = re.escape(separator).join(
        [r"\A(?!0000)[0-9]{4}", "[0-9]{1,2}", r"[0-9]{1,2}\z"]
    )
    date = f"try_cast(replace({text}, {literal(separator)}, '-') AS date)"
    return f"IF({text} RLIKE {literal(pattern)}, {date}, NULL)"


def within_issue_period(date: str) -> str:
    """Return the date if it is strictly within `ISSUE_PERIOD`, otherwise null."""
    start, end = ISSUE_PERIOD
    return f"IF({date} > DATE'{start}' AND {date} < DATE'{end}', {date}, NULL)"


def credit_month_index(text: str) -> str:
    """Convert a string such as 'Dec-01' or 'Apr-1996' to months since January 1900.

    Years below 20 are read as 20xx, and an unknown month name defaults to January. Return null if
    there is no month name followed by a year.
    """
    month_name = f"regexp_extract({text}, '[A-Za-z]+', 0)"
    month = f"greatest(find_in_set({month_name}, '{MONTH_NAMES}') - 1, 0)"
    digits = f"regexp_extract({text}, '[A-Za-z]-0*([0-9]+)', 1)"
    year = f"IF({digits} = '' OR length({digits}) > {_MAX_YEAR_DIGITS}, NULL, double({digits}))"
    return f"(({year} + IF({year} < 20, 100, 0) - IF({year} > 1900, 1900, 0)) * 12 + {month})"
