"""Table-driven tests of the cleaning rules on hand-picked edge cases."""

import pytest
from pyspark.sql import functions as F

from turnolog.functions import cleaning
from turnolog.functions.text import null_if_token

QUANTITY = [
    ("78 pzas", 78), (" 100 PZAS ", 100), (None, 0), ("sin dato", 0), ("12.9", 12),
    ("-12.9", -12), ("1 200", 1200), ("1,200", 0), ("1.200", 1), ("1/2", 12),
    ("2 cajas de 50", 250), ("1e3", 13), ("100 pzas.", 100), ("aprox. 50", 0),
    ("N/A", 0), ("NA", 0), ("", 0), ("134.0", 134), ("-12", -12), ("78pz", 78), (" und", 0),
    ("12,5", 0), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", 0),
    ("+5", 5), (".5", 0), ("5.", 5), ("-", 0), ("1.2.3", 0), ("\t7 ", 7),
]

COERCE = [
    ("325", 325), ("12.9", 12), ("1e3", 1000), ("100 pzas", 0), (None, 0), ("12d", 0),
    ("-4", -4), (" 7 ", 7), ("s/d", 0), ("3.5", 3), ("1.5e1", 15), ("1e-1", 0), ("-1.9E2", -190),
    ("1e30", 0), ("12f", 0), ("inf", 0), ("NaN", 0), (".5", 0), ("5.", 5), ("+8", 8),
    ("9223372036854775808", 0),
]

DATES_A = [
    ("2026-01-15", "2026-01-15"), ("2026-1-5", "2026-01-05"), ("05/02/2026", "2026-02-05"),
    ("5/2/2026", "2026-02-05"), ("02/13/2026", "2026-02-13"), ("15-01-2026", "2026-01-15"),
    ("2026/01/15", "2026-01-15"), ("15.01.2026", "2026-01-15"), ("31/02/2026", "31/02/2026"),
    ("05/02/26", "05/02/26"), (" ayer ", "ayer"), (None, None),
    ("2026-01-05 08:00:00", "2026-01-05 08:00:00"), ("29/02/2024", "2024-02-29"),
    ("29/02/2025", "29/02/2025"), ("2026-13-01", "2026-13-01"), ("2026-02/03", "2026-02/03"),
    ("1.2.2026", "2026-02-01"), ("12-31-2026", "12-31-2026"), ("\t2026-03-04 ", "2026-03-04"),
    ("0000-01-01", "0000-01-01"), ("2000-02-29", "2000-02-29"), ("1900-02-29", "1900-02-29"),
]

PRODUCTS = [
    ('TUERCA HEX 1/2"', "Tuerca Hex 1/2"), ("eje principal", "Eje Principal"),
    ("TAPA DE ACERO", "Tapa de Acero"), ("EJE DEL MOTOR", "Eje del Motor"),
    ("DE ACERO", "De Acero"), ("anillo o-ring", "Anillo O-Ring"), ("perno m8x20", "Perno M8X20"),
    ("PIÑÓN", "Piñón"), ("buje  bronce", "Buje  Bronce"), ('tubo 2 "', "Tubo 2 "), (None, None),
    ("\tjunta de acero ", "Junta De Acero"), ("a de de b", "A de De B"),
    ('"Tornillo 2"""', "Tornillo 2"), ("x￿y", "X￿Y"), ("ÁNGULO ÑANDÚ", "Ángulo Ñandú"),
]

MACHINES = [
    ("CNC 01", "CNC-01"), (" CNC  01 ", "CNC-01"), ("CNC-01", "CNC-01"),
    ("Fresadora B", "Fresadora-B"), ("Linea 2 B", "Linea-2-B"), ("cnc 01", "cnc-01"),
    ("Torno a", "Torno a"), ("Torno AB", "Torno AB"), ("CNC01", "CNC01"),
    ("CNC - 01", "CNC --01"), (None, None), ("Cortadora Laser 04", "Cortadora Laser-04"),
    ("Torno\tD", "Torno-D"), ("A 1 2", "A-1 2"),
]


def _apply(spark, cases, fn, out_type="string"):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r["i"]: r["o"] for r in df.select("i", fn(F.col("v")).cast(out_type).alias("o")).collect()}
    return [(v, exp, got[i]) for i, (v, exp) in enumerate(cases) if got[i] != exp]


def test_clean_quantity(spark):
    assert _apply(spark, QUANTITY, cleaning.clean_quantity, "bigint") == []


def test_coerce_integer(spark):
    assert _apply(spark, COERCE, cleaning.coerce_integer, "bigint") == []


def test_normalize_date(spark):
    assert _apply(spark, DATES_A, cleaning.normalize_date) == []


def test_normalize_date_day_first_preferred(spark):
    cases = [("05/02/2026", "2026-02-05"), ("02/13/2026", "2026-02-13"), ("2026-02-13", "2026-02-13")]
    assert _apply(spark, cases, lambda c: cleaning.normalize_date(c, "%d/%m/%Y")) == []


def test_normalize_date_month_first_preferred(spark):
    cases = [("05/02/2026", "2026-05-02"), ("13/02/2026", "2026-02-13")]
    assert _apply(spark, cases, lambda c: cleaning.normalize_date(c, "%m/%d/%Y")) == []


def _python_date(value):
    """Try the formats in order with Python's strptime, after the digit-count shape check."""
    import datetime
    import re

    shapes = {"%Y-%m-%d": r"\d{4}-\d{1,2}-\d{1,2}", "%d/%m/%Y": r"\d{1,2}/\d{1,2}/\d{4}",
              "%m/%d/%Y": r"\d{1,2}/\d{1,2}/\d{4}", "%d-%m-%Y": r"\d{1,2}-\d{1,2}-\d{4}",
              "%Y/%m/%d": r"\d{4}/\d{1,2}/\d{1,2}", "%d.%m.%Y": r"\d{1,2}\.\d{1,2}\.\d{4}"}
    if value is None:
        return None
    text = value.strip()
    for fmt in cleaning.FALLBACK_DATE_FORMATS:
        if re.fullmatch(shapes[fmt], text, flags=re.ASCII):
            try:
                return datetime.datetime.strptime(text, fmt).strftime("%Y-%m-%d")
            except ValueError:
                continue
    return text


def test_dates_match_python_strptime(spark):
    """Every fallback reading agrees with Python's strptime on a grid of day, month and year values."""
    values = [v for v, _ in DATES_A] + ["1/1/2026", "13/1/2026", "1/13/2026", "31.12.1999", "2026/2/30",
                                        "2026/2/28", "10-10-2010", "29-02-2000", "29.02.1900"]
    values += [f"{d}/{m}/{y}" for d in (1, 12, 13, 29, 31) for m in ("2", "02", "12", "13") for y in (2024, 2025)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.f for r in df.select("v", cleaning.normalize_date(F.col("v")).alias("f")).collect()}
    assert [(v, got[v], _python_date(v)) for v in values if got[v] != _python_date(v)] == []


def test_normalize_product(spark):
    assert _apply(spark, PRODUCTS, cleaning.normalize_product) == []


def test_normalize_machine(spark):
    assert _apply(spark, MACHINES, cleaning.normalize_machine) == []


def test_null_tokens(spark):
    cases = [("NA", None), (" NA", " NA"), ("", None), ("n/a", None), ("None", None), ("x", "x")]
    assert _apply(spark, cases, null_if_token) == []


@pytest.mark.parametrize("fmt", ["%Y-%m-%d", "%d.%m.%Y"])
def test_date_format_pattern_accepts(fmt):
    rx, groups = cleaning.date_format_pattern(fmt)
    assert set(groups) == {"y", "m", "d"} and rx.startswith("^")


@pytest.mark.parametrize("fmt", ["%Y-%m", "%H:%M", "%Y-%Y-%d"])
def test_date_format_pattern_rejects(fmt):
    with pytest.raises(ValueError):
        cleaning.date_format_pattern(fmt)


def test_no_python_udf_in_cleaning_plan(spark):
    df = spark.createDataFrame([("x",)], "v string").select(
        cleaning.clean_quantity("v"), cleaning.coerce_integer("v"), cleaning.normalize_date("v"),
        cleaning.normalize_product("v"), cleaning.normalize_machine("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
