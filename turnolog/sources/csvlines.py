"""Parse CSV text lines held in a table, such as the lines of legacy exports.

Legacy exports carry a preamble before their header, which Spark's CSV reader
cannot skip per file. These helpers parse lines that are already rows of a
table (``file_id``, ``line_no``, ``line``): the header line of each file is
split once, and every body line is split with a linear-time regex and bound
to the header by position. Everything runs as native expressions; the only
exchange is the broadcast of one header row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnolog.functions.text import null_if_token, strip
from turnolog.sources.files import attach_files


def _escape(delimiter: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)


def _field_regex(delimiter: str) -> str:
    d = _escape(delimiter)
    # A field starts at the line start or right after a delimiter. It is either
    # quoted (doubled quotes inside) and followed by a delimiter or the end, or
    # runs to the next delimiter. Possessive quantifiers keep long fields linear.
    plain = f"[^{d}]*+" if len(delimiter) == 1 else f"(?:(?!{d}).)*+"
    return (rf'(?s)(?:(?<={d})|\A)'
            rf'("[^"]*+(?:""[^"]*+)*+"(?={d}|\z)|{plain})')


def split_fields(line: Column | str, delimiter: str = ",") -> Column:
    """Split a CSV line into field texts: quotes removed, ``""`` read as ``"``.

    Delimiters inside double quotes do not split; whitespace is kept.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(line, F.lit(_field_regex(delimiter)), 1)
    quoted = F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f))
    if len(delimiter) > 1:
        return quoted
    # A line without quotes is cut at its delimiters, which is several times faster.
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, _escape(delimiter), -1))


def header_positions(header: Column, names: tuple[str, ...], delimiter: str = ",") -> list[Column]:
    """1-based position of each wanted name in a header line, 0 when absent.

    Header names are stripped and compared without regard to case.
    """
    folded = F.transform(split_fields(header, delimiter), lambda n: F.upper(strip(n)))
    return [F.array_position(folded, F.lit(n.upper())).cast("int") for n in names]


def parse_records(lines: DataFrame, headers: DataFrame, names: tuple[str, ...],
                  preamble_lines: int, delimiter: str = ",",
                  out_names: tuple[str, ...] | None = None, broadcast: bool | None = None) -> DataFrame:
    """Bind each body line of each file to that file's header, by position.

    ``lines`` holds ``file_id``, ``line_no`` and ``line``; ``headers`` holds
    one row per file with ``file_id`` and ``header`` (the header line text)
    plus any per-file attributes to carry along. Body lines are those after
    line ``preamble_lines + 1`` that are not empty. Each record gets one text
    column per wanted name (``out_names`` renames them): the field under that
    header name, null if the name is absent, the line is too short, the field
    is empty or it is a null token.
    """
    out_names = out_names or tuple(n.lower() for n in names)
    header_line = preamble_lines + 1
    pos_cols = [f"_pos{i}" for i in range(len(names))]
    heads = headers.select(
        "*", *[p.alias(c) for p, c in zip(header_positions(F.col("header"), names, delimiter), pos_cols)]
    ).drop("header")
    body = lines.filter((F.col("line_no") > header_line) & (F.col("line") != ""))
    # The split is its own projection so that it runs once per line, not once
    # per picked field; the optimizer keeps an expensive shared expression apart.
    joined = attach_files(body, heads, broadcast=broadcast).withColumn("_fields", split_fields(F.col("line"), delimiter))
    picked = [
        null_if_token(F.when(F.col(c) > 0, F.try_element_at(F.col("_fields"), F.col(c)))).alias(o)
        for c, o in zip(pos_cols, out_names)
    ]
    keep = [c for c in heads.columns if c not in pos_cols and c != "file_id"]
    return joined.select("file_id", "line_no", *keep, *picked)


def header_lines(lines: DataFrame, preamble_lines: int) -> DataFrame:
    """``file_id`` and ``header``: the line right after each file's preamble."""
    return (lines.filter(F.col("line_no") == preamble_lines + 1)
            .select("file_id", F.col("line").alias("header")))
