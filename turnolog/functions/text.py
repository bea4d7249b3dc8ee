"""Column helpers for raw text fields: whitespace stripping and null tokens.

Every helper returns a ``Column`` built from native Spark expressions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's ``str.isspace`` sees it: the Unicode White_Space
# property plus the four ASCII information separators (0x1C-0x1F).
WS_CLASS = r"\s\x{1C}-\x{1F}"

# The same characters one by one.
WHITESPACE = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Field values that spreadsheet exports use for "no value". An exact match of
# one of these (no surrounding whitespace) reads as null, as does an empty field.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs and no-break spaces included.

    ``F.trim`` removes only the ASCII space unless it is told the characters.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_null_token(c: Column | str) -> Column:
    """True when the value is null or exactly one of ``NULL_TOKENS``."""
    c = col_of(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """Null for null-token values, the value itself otherwise."""
    c = col_of(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_iso_date(c: Column | str) -> Column:
    """True when the text has the form ``yyyy-MM-dd`` (four, two and two digits)."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))


def is_real_iso_date(c: Column | str) -> Column:
    """True when the text has the form ``yyyy-MM-dd`` and names a real calendar date."""
    c = col_of(c)
    return is_iso_date(c) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
