"""Column expressions that turn untidy release text into typed values.

Every function here returns a native Spark ``Column``: the work stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" found in the national release files (the same list
# that common CSV tooling treats as missing by default). The empty string is
# one of them.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the raw text is NULL or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The raw text, or NULL when it is a missing token."""
    c = _col(c)
    return F.when(~is_missing(c), c)


# An optionally signed decimal with an optional exponent, with optional white
# space around it; group 1 is the number. Anything else (``1d``, ``0x1p3``,
# ``inf``, ``1_000``) is junk and parses to NULL.
_PADDED_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _number_text(c: Column, comma_as_dot: bool) -> Column:
    """The number inside the text, or NULL when the text is not one.

    No missing token looks like a number, so a single pattern both checks
    the text and strips the white space around it.
    """
    text = F.translate(c, ",", ".") if comma_as_dot else c
    return F.nullif(F.regexp_extract(text, _PADDED_NUMBER, 1), F.lit(""))


def parse_decimal_comma(c: Column | str) -> Column:
    """Parse a number written with a decimal comma (``5,4``) or dot (``5.4``).

    Every comma becomes a dot, so ``1.234,5`` is junk and gives NULL rather
    than a silently wrong thousand-separated value. Missing tokens, junk and
    numbers too large for a double give NULL.
    """
    value = _number_text(_col(c), True).try_cast("double")
    # ``nullif`` works the value out once; a condition on it would parse the text twice.
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_integer(c: Column | str) -> Column:
    """Parse a count such as ``12`` or ``12.0``; halves round to even.

    Commas are not accepted (``3,0`` is NULL), and values beyond the integer
    range give NULL instead of failing the job.
    """
    value = _number_text(_col(c), False).try_cast("double")
    return F.bround(value, 0).try_cast("int")


def truncate_text(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (not bytes) of a text column."""
    return F.substring(_col(c), 1, n)


def canonical_code(c: Column | str) -> Column:
    """Code with surrounding white space removed and upper-cased.

    Spark's ``trim`` removes only spaces, so tabs and other white space are
    stripped with a pattern.
    """
    return F.upper(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def header_key(c: Column | str) -> Column:
    """Normalise a CSV header for loose matching: trimmed, lower-cased, and
    without spaces, ``_`` or ``-``. Accents are kept, so they still matter."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"[\s_-]", "")


def header_key_text(text: str) -> str:
    """Python twin of :func:`header_key` for the fixed standard headers."""
    import re

    return re.sub(r"[\s_-]", "", text.strip().lower())
