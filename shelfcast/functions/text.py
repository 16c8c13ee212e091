"""Raw text cleaning: whitespace trimming, number parsing and column name normalization."""

import re
from string import ascii_lowercase, ascii_uppercase

# Whitespace as SQL string escapes: the ASCII set and the full Unicode White_Space set.
_ASCII_WHITESPACE = r"\t\n\u000b\u000c\r "
_UNICODE_WHITESPACE = _ASCII_WHITESPACE + (r"\u0085             " r"    　")
_NUMBER_CHARACTERS = "0123456789.-+eE" + _ASCII_WHITESPACE
_NAME_SEPARATOR_REGEX = "[^a-z0-9]+"


def clean_text(text: str) -> str:
    """Trim leading and trailing Unicode whitespace; null if the result is exactly ``nan``."""
    return f"nullif(btrim({text}, '{_UNICODE_WHITESPACE}'), 'nan')"


def to_number(text: str) -> str:
    """Parse a decimal string as a finite double; null if it is invalid.

    A plain cast is too permissive: it also accepts ``1d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    Rejecting their letters first restricts the cast to decimal numbers.
    """
    numeric_text = f"if(btrim({text}, '{_NUMBER_CHARACTERS}') = '', {text}, NULL)"
    return finite_or_null(f"try_cast({numeric_text} AS DOUBLE)")


def finite_or_null(number: str) -> str:
    """Return the number as a double; null for NaN and infinities, where the modulo yields NaN."""
    return f"nanvl({number} % double('Infinity'), NULL)"


def normalize_header_expr(header: str) -> str:
    """Normalize a header stored in a column; see ``normalize_header``."""
    lowered = f"translate({header}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"btrim(regexp_replace({lowered}, '{_NAME_SEPARATOR_REGEX}', '_'), '_')"


def normalize_header(header: str) -> str:
    """Lower-case a header and join its runs of ASCII letters and digits with underscores."""
    return re.sub(_NAME_SEPARATOR_REGEX, "_", header.lower()).strip("_")
