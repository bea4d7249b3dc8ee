"""Cleaning rules for the five canonical fields of a production record.

Each rule is a function from a raw text ``Column`` to a cleaned ``Column``,
built only from native Spark expressions (no Python UDF), so a whole cleaning
projection compiles into one code-generated stage and runs where the data is.
All rules are safe under ANSI mode: they use ``try_cast`` and explicit range
checks instead of casts that raise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnolog.functions.text import WS_CLASS, col_of, is_null_token, strip

# ---------------------------------------------------------------------------
# Quantities
# ---------------------------------------------------------------------------

# Characters deleted from a lower-cased quantity before parsing: the letters
# a-z, the Spanish accented vowels and eñe, whitespace and the slash.
_UNIT_TEXT_RE = rf"(?U)[a-záéíóúñ{WS_CLASS}/]+"
_ONLY_DIGITS_RE = r"\A[0-9]{1,18}\z"
_PLAIN_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_SCI_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _truncate_plain_number(text: Column) -> Column:
    """Truncate a validated plain decimal text toward zero, exactly.

    The integer part is cut out as text and cast, so no precision is lost
    through a double; a value outside the 64-bit range gives null.
    """
    int_part = F.regexp_extract(text, r"^([+-]?)([0-9]*)", 2)
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    return F.when(int_part == "", F.lit(0).cast("bigint")).otherwise(
        F.concat(sign, int_part).try_cast("bigint")
    )


def clean_quantity(c: Column | str) -> Column:
    """Whole pieces from a free-text quantity such as ``'78 pzas'``.

    Null and null tokens give 0. Otherwise the text is lower-cased and every
    letter a-z, accented vowel, eñe, whitespace character and ``/`` is deleted
    wherever it stands (so ``'1/2'`` reads 12 and ``'2 cajas de 50'`` reads 250).
    A remainder made of an optional sign and digits with at most one decimal
    point is truncated toward zero; anything else, or a value outside the
    64-bit range, gives 0.
    """
    raw = col_of(c)
    rest = F.regexp_replace(F.lower(raw), _UNIT_TEXT_RE, "")
    # What has no digits before its point gives no text here, and so 0.
    whole = F.regexp_extract(rest, r"^([+-]?[0-9]+)(?:\.[0-9]*)?$", 1).try_cast("bigint")
    # Most quantities are plain digits and need none of this.
    return F.when(raw.rlike(_ONLY_DIGITS_RE), raw.try_cast("bigint")).when(
        is_null_token(raw), F.lit(0).cast("bigint")
    ).otherwise(F.coalesce(whole, F.lit(0).cast("bigint")))


def quantity_has_number(c: Column | str) -> Column:
    """True when ``clean_quantity`` finds a number in a non-null value."""
    rest = F.regexp_replace(F.lower(col_of(c)), _UNIT_TEXT_RE, "")
    return F.coalesce(rest.rlike(_PLAIN_NUMBER_RE), F.lit(False))


def is_numeric_text(c: Column | str) -> Column:
    """True when the stripped text is a plain or scientific number."""
    return F.coalesce(strip(c).rlike(_SCI_NUMBER_RE), F.lit(False))


def coerce_integer(c: Column | str) -> Column:
    """Integer from a count field without removing any unit text.

    Null and null tokens give 0. The stripped text must be a number, optionally
    signed, with an optional fraction and an optional exponent; it is then
    truncated toward zero. ``'100 pzas'`` and ``'12d'`` give 0, as does any value
    outside the 64-bit range.
    """
    raw = col_of(c)
    text = strip(raw)
    has_exponent = text.rlike("[eE]")
    plain = _truncate_plain_number(text)
    scientific = text.try_cast("double").try_cast("bigint")
    value = F.when(
        text.rlike(_SCI_NUMBER_RE),
        F.when(has_exponent, scientific).otherwise(plain),
    )
    return F.when(raw.rlike(_ONLY_DIGITS_RE), raw.try_cast("bigint")).when(
        is_null_token(raw), F.lit(0).cast("bigint")
    ).otherwise(F.coalesce(value, F.lit(0).cast("bigint")))


# ---------------------------------------------------------------------------
# Dates
# ---------------------------------------------------------------------------

# The fallback formats tried after the preferred one, in order, in strptime
# notation: Y-M-D, D/M/Y, M/D/Y, D-M-Y, Y/M/D, D.M.Y.
FALLBACK_DATE_FORMATS = (
    "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d", "%d.%m.%Y",
)

_DIRECTIVES = {"%Y": ("y", "([0-9]{4})"), "%m": ("m", "([0-9]{1,2})"),
               "%d": ("d", "([0-9]{1,2})")}


def date_format_pattern(fmt: str) -> tuple[str, dict[str, int]]:
    """Translate a strptime-style format of %Y, %m and %d into a full-match regex.

    Returns the regex and the capture-group index of each of year, month and
    day. Other characters are literal. Raises ``ValueError`` for any other
    directive or a format lacking one of the three.
    """
    parts, groups, i = ["^"], {}, 0
    while i < len(fmt):
        tok = fmt[i:i + 2]
        if tok in _DIRECTIVES:
            name, rx = _DIRECTIVES[tok]
            if name in groups:
                raise ValueError(f"repeated directive {tok} in {fmt!r}")
            groups[name] = len(groups) + 1
            parts.append(rx)
            i += 2
        elif fmt[i] == "%":
            raise ValueError(f"unsupported directive {tok!r} in {fmt!r}")
        else:
            parts.append(re.escape(fmt[i]))
            i += 1
    if set(groups) != {"y", "m", "d"}:
        raise ValueError(f"date format {fmt!r} needs %Y, %m and %d")
    parts.append("$")
    return "".join(parts), groups


def spark_date_pattern(fmt: str) -> str:
    """The Spark datetime pattern for a strptime format of %Y, %m and %d.

    Single-letter month and day accept one or two digits, as strptime does.
    """
    date_format_pattern(fmt)
    out, i = [], 0
    while i < len(fmt):
        tok = fmt[i:i + 2]
        if tok in ("%Y", "%m", "%d"):
            out.append({"%Y": "yyyy", "%m": "M", "%d": "d"}[tok])
            i += 2
        else:
            ch = fmt[i]
            out.append(f"'{ch}'" if ch.isalpha() else ("''" if ch == "'" else ch))
            i += 1
    return "".join(out)


def parse_date_with(text: Column, fmt: str) -> Column:
    """The ``DATE`` that ``text`` names in format ``fmt``, or null.

    The whole text must match the format's shape (year four digits, month and
    day one or two), checked by a regex before Spark's strict date parser
    runs, so impossible dates such as 31 February give null and the parser
    is only handed text of the right shape. There is no year 0.
    """
    rx, _ = date_format_pattern(fmt)
    return F.when(text.rlike(rx.replace("([0-9]{4})", "(?!0000)([0-9]{4})")), F.try_to_date(text, spark_date_pattern(fmt)))


def iso_date_text(c: Column | str, preferred: str | None = None) -> Column:
    """ISO text of the first real date found by the preferred format, then the fallbacks."""
    return iso_date_of_stripped(strip(c), preferred)


def iso_date_of_stripped(text: Column, preferred: str | None = None) -> Column:
    """As ``iso_date_text`` for a value that is already stripped."""
    formats = ([preferred] if preferred else []) + list(FALLBACK_DATE_FORMATS)
    return F.date_format(F.coalesce(*[parse_date_with(text, f) for f in formats]), "yyyy-MM-dd")


def normalize_date(c: Column | str, preferred: str | None = None) -> Column:
    """ISO ``yyyy-MM-dd`` text for a date field, or the stripped text if unparseable.

    Null stays null. The choice of format is made per value, so ``05/02/2026``
    (day first) and ``02/13/2026`` (month first) can share one column.
    """
    return normalize_stripped_date(strip(col_of(c)), preferred)


def normalize_stripped_date(text: Column | str, preferred: str | None = None) -> Column:
    """``normalize_date`` of a value that is already stripped.

    Stripping is a regex; a caller that projects the stripped text once and
    passes the column here avoids repeating it inside every format test.
    """
    text = col_of(text)
    general = F.coalesce(iso_date_of_stripped(text, preferred), text)
    if preferred not in (None,) + FALLBACK_DATE_FORMATS:
        return general
    # Of the shipped formats only Y-M-D reads text of this shape, and writes it
    # as it is; text that names no real date is kept as well.
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).otherwise(general)


# ---------------------------------------------------------------------------
# Product and machine names
# ---------------------------------------------------------------------------

# Marker put between a non-letter and a letter so that initcap, which starts a word
# only after a space, starts one after any non-letter. U+FFFF is a Unicode
# noncharacter; values that contain it take the exact slow path.
_MARK = "\uffff"


def _title_letter_runs(s: Column, raw: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``raw`` is what ``s`` was made of, in which the marker can be sought without making ``s`` twice.
    """
    fast = F.replace(
        F.initcap(F.regexp_replace(s, r"([^\p{L} ])(?=\p{L})", "$1" + _MARK + " ")),
        F.lit(_MARK + " "), F.lit(""),
    )
    runs = F.regexp_extract_all(s, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    slow = F.array_join(
        F.transform(runs, lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r)),
        "",
    )
    return F.when(F.instr(raw, _MARK) > 0, slow).otherwise(fast)


def normalize_product(c: Column | str) -> Column:
    """Clean a product name: strip, delete ``"``, title-case letter runs, fix de/del.

    Any non-letter (digit, space, hyphen) starts a new word, so ``'perno m8x20'``
    becomes ``'Perno M8X20'``; inner ``' De '`` and ``' Del '`` are lower-cased.
    Inner whitespace is kept. Null stays null.
    """
    raw = col_of(c)
    s = _title_letter_runs(F.replace(strip(raw), F.lit('"'), F.lit("")), raw)
    s = F.replace(s, F.lit(" De "), F.lit(" de "))
    return F.replace(s, F.lit(" Del "), F.lit(" del "))


def normalize_machine(c: Column | str) -> Column:
    """Hyphenate a machine name: ``'CNC 01'`` to ``'CNC-01'``, ``'Fresadora B'`` to ``'Fresadora-B'``.

    After stripping, whitespace between a non-digit and a digit becomes one
    hyphen, and whitespace before one final capital letter A-Z after a word
    character becomes a hyphen. Case is kept. Null stays null.
    """
    raw = col_of(c)
    s = F.regexp_replace(strip(raw), rf"(?U)(\D)[{WS_CLASS}]+(\d)", "$1-$2")
    s = F.regexp_replace(s, rf"(?U)(\w)[{WS_CLASS}]+([A-Z]$)", "$1-$2")
    # Only whitespace is ever changed. It lies outside this range, which is tested faster than each of its characters.
    return F.when(raw.rlike("[^!-~]"), s).otherwise(raw)
