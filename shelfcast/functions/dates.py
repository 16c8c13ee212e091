"""Date and time expressions for orders. Results are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date, datetime

# Default order timestamp format in exports; leading zeros are optional.
ORDER_TIME_FORMAT = "M/d/yyyy H:mm"
_ORDER_TIME_REGEX = r"\A\d\d?+/\d\d?+/(?!0000)\d\d\d\d (?:[01]?\d|2[0-3]):[0-5]\d\z"

# Regex for each numeric field of a datetime pattern.
_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    **dict.fromkeys(["M", "d", "H", "m", "s"], r"\d\d?"),
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], r"\d\d"),
}

# One or more Spark datetime patterns; None defaults to ``ORDER_TIME_FORMAT``.
TimeFormats = str | Sequence[str] | None


def parse_date_with_formats(text: str, time_formats: TimeFormats = None) -> str:
    """Parse a date using the first format that matches exactly; null if none matches."""
    formats = [time_formats] if isinstance(time_formats, str) else time_formats
    date_exprs = [
        _parse_date_with_format(text, pattern)
        for pattern in formats or [ORDER_TIME_FORMAT]
    ]
    return f"coalesce({', '.join(date_exprs)})"


def parse_order_day(text: str) -> str:
    """Parse the date from an order timestamp; null if it is malformed or not a valid date.

    Casting the reordered parts is about twice as fast as parsing with a date pattern, and it
    behaves the same under every ``timeParserPolicy``.
    """
    year = f"substring_index(substring_index({text}, ' ', 1), '/', -1)"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    date_expr = f"try_cast(concat({year}, '-', {month_and_day}) AS DATE)"
    return f"if({text} RLIKE r'{_ORDER_TIME_REGEX}', {date_expr}, NULL)"


def parse_minute_of_day(text: str) -> str:
    """Parse the minutes since midnight from a valid order timestamp."""
    hour = f"try_cast(substring_index(substring_index({text}, ' ', -1), ':', 1) AS INT)"
    return f"(60L * {hour} + try_cast(right({text}, 2) AS INT))"


def format_month(day: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"left(cast({day} AS STRING), 7)"


def days_between(start: str, end: str) -> str:
    """Return the fractional days (86,400 seconds each) between two ``TIMESTAMP_NTZ`` values."""
    return f"(cast(cast({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE) / 86400)"


def date_literal(day: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal with the wall-clock time of ``timestamp``."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def _parse_date_with_format(text: str, pattern: str) -> str:
    """Parse a date. Numeric patterns add a regex check, as Spark accepts signs and extra zeros."""
    if pattern == ORDER_TIME_FORMAT:
        return parse_order_day(text)
    date_expr = f"try_to_date({text}, {pattern!r})"
    tokens = [token.group() for token in re.finditer(r"([A-Za-z'\[\]])\1*|.", pattern)]
    if not all(token in _FIELD_REGEXES or token in " ./:,-" for token in tokens):
        return date_expr
    regex = "".join(_FIELD_REGEXES.get(token, f"[{token}]") for token in tokens)
    return rf"if({text} RLIKE r'\A{regex}\z', {date_expr}, NULL)"
