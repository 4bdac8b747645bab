"""Text helpers for the raw export: null tokens, white space and customer numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field values that the CSV export uses for "missing"; they are read as null.
#: The empty field is handled separately.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

#: Leading or trailing Unicode white space (including tabs, no-break spaces and
#: the information separators \x1c-\x1f that Python's str.strip also removes).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f\x85]+|[\s\x1c-\x1f\x85]+$"

#: Every character the pattern above treats as white space, for a cheap edge test.
WHITESPACE_CHARS = (
    "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", " ", "\x85", "\xa0",
    "\u1680", "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006", "\u2007",
    "\u2008", "\u2009", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str) -> Column:
    """Null when the text is empty or one of :data:`NULL_TOKENS`; otherwise unchanged."""
    c = _col(c)
    return F.when((c == "") | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _starts_with_space(c: Column) -> Column:
    return F.substring(c, 1, 1).isin(*WHITESPACE_CHARS)


def _ends_with_space(c: Column) -> Column:
    return F.substring(c, -1, 1).isin(*WHITESPACE_CHARS)


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (``F.trim`` only removes ASCII spaces).

    The regular expression only runs on values whose first or last character
    is white space; every other value is returned as it is.
    """
    c = _col(c)
    edged = _starts_with_space(c) | _ends_with_space(c)
    return F.when(edged, F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty or only white space.

    A value whose first character is not white space is never blank, so the
    full check only runs on the rare values that start with white space.
    """
    c = _col(c)
    return c.isNull() | (c == "") | (_starts_with_space(c) & (F.regexp_replace(c, _EDGE_SPACE, "") == ""))


def normalize_customer_id(c: Column | str) -> Column:
    """Strip white space, then drop one trailing ``.0`` (``'12583.0'`` -> ``'12583'``)."""
    s = strip_unicode(c)
    return F.when(s.endswith(".0"), s.substr(F.lit(1), F.length(s) - 2)).otherwise(s)
