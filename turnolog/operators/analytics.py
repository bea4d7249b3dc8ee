"""Sketches, samples, outlier flags and forecasts over the master table.

All of these are built from mergeable aggregates (HyperLogLog++, quantile
sketches, sums and regressions), so a machine or label holding a third of
all rows is summarised on every executor before one small shuffle. Sampling
per label is a two-phase top-k on a seeded hash that is split by a salt first,
so no label is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnolog.functions.text import is_iso_date, is_real_iso_date
from turnolog.functions.totals import exact_sum, total
from turnolog.operators.joins import join_small
from turnolog.operators.kpis import per_name
from turnolog.session import saved
from turnolog.sources.layouts import MASTER_COLUMNS


def approx_quantiles_by_machine(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per machine: exact record count and sketch estimates of the 50th, 90th and 99th percentiles.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the records.
    """
    q = F.percentile_approx("Cantidad", [0.5, 0.9, 0.99], accuracy)
    return (per_name(master, ["Maquina"], F.count(F.lit(1)).alias("Registros"), q.alias("_q"))
            .select("Maquina", "Registros",
                    *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def heavy_hitter_operators(master: DataFrame, share: float = 0.01) -> DataFrame:
    """Operators on at least ``share`` of all master rows, with their row counts.

    Counting per operator is a partially aggregated shuffle whose size is the
    number of operators, so the counts are exact rather than sketched.
    """
    counts = per_name(master, ["Operador"], F.count(F.lit(1)).alias("filas"))
    # The row total is a single number, read once and used as a literal.
    n = master.count()
    return (counts.filter(F.col("filas") >= F.lit(share * n))
            .select("Operador", F.col("filas").cast("double").alias("filas_estimadas")))


def approx_distinct_operators_by_day(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ISO day: exact row count and a HyperLogLog++ estimate of distinct operators."""
    # The date test is an aggregate output so it is not pushed into the scan.
    return (master.groupBy("Fecha")
            .agg(F.count(F.lit(1)).alias("Registros"),
                 F.approx_count_distinct("Operador", rsd).cast("double").alias("Operadores_Aprox"),
                 F.max(is_iso_date("Fecha")).alias("_iso"))
            .filter(F.col("_iso")).drop("_iso"))


def sample_per_label(master: DataFrame, k: int = 20, seed: int = 20240101, salts: int = 64) -> DataFrame:
    """``min(k, n)`` distinct rows of each label chosen uniformly at random, repeatably.

    Every row gets a seeded hash as its random key; the rows with the ``k``
    smallest keys of a label are its sample. The top-k runs in two phases:
    first within (label, salt) slices, then among the at most ``k * salts``
    survivors of each label, so a huge label is never ranked in one task.
    """
    cols = [F.col(c) for c in MASTER_COLUMNS]
    keyed = master.select(*MASTER_COLUMNS).withColumn("_r", F.xxhash64(F.lit(seed), *cols))
    keyed = keyed.withColumn("_salt", F.pmod(F.col("_r"), F.lit(salts)))
    order = [F.col("_r")] + [F.col(c).asc_nulls_first() for c in MASTER_COLUMNS]
    first = (keyed.withColumn("_n", F.row_number().over(Window.partitionBy("Origen", "_salt").orderBy(*order)))
             .filter(F.col("_n") <= k))
    second = (first.withColumn("_n", F.row_number().over(Window.partitionBy("Origen").orderBy(*order)))
              .filter(F.col("_n") <= k))
    return second.select(*MASTER_COLUMNS)


def quantity_outliers(master: DataFrame, threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Shift quantities abnormal for their machine and product (robust z-score).

    For each (machine, product) group of n rows, the median and the median
    absolute deviation (MAD) come from quantile sketches. A quantity is flagged
    when ``|x - median| / (1.4826 * MAD)`` exceeds ``threshold * (1 + 4 / n)``, so
    the fewer rows tell what is usual, the further off it must be; when the MAD is 0 (most values equal), any value
    other than the median that is ten times larger or smaller, or negative
    against a positive median, is flagged as a likely unit or typing error.
    """
    keys = ["Maquina", "Producto"]
    # The rows and both figures are read several times; each is made once.
    rows = saved(master, "outlier-rows").filter(F.col("Maquina").isNotNull() & F.col("Producto").isNotNull())
    med = saved(rows.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("Cantidad", 0.5, accuracy).alias("mediana")), "medians")
    with_med = join_small(rows, med, keys)
    mad = saved(with_med.groupBy(*keys)
                .agg(F.percentile_approx(F.abs(F.col("Cantidad") - F.col("mediana")), 0.5, accuracy).alias("mad")), "deviations")
    scored = join_small(with_med, mad, keys).withColumn(
        "z", F.when(F.col("mad") > 0,
                    F.abs(F.col("Cantidad") - F.col("mediana")) / (F.lit(1.4826) * F.col("mad"))))
    ratio = F.col("Cantidad") / F.nullif(F.col("mediana"), F.lit(0))
    unit_error = (F.col("mad") == 0) & (F.col("Cantidad") != F.col("mediana")) & (
        (ratio >= 10) | (ratio <= 0.1))
    flagged = scored.filter((F.col("z") > threshold * (1 + 4 / F.col("n"))) | unit_error)
    motivo = F.when(F.col("Cantidad") < 0, F.lit("negativa")).when(
        F.col("Cantidad") > F.col("mediana"), F.lit("alta")).otherwise(F.lit("baja"))
    return flagged.select(*MASTER_COLUMNS, F.col("n").alias("registros_grupo"), "mediana", "mad",
                          F.col("z").alias("puntuacion"), motivo.alias("motivo"))


def monthly_forecast_by_machine(master: DataFrame) -> DataFrame:
    """Forecast next month's pieces per machine from its monthly history.

    Monthly totals come from ISO-dated rows. A least-squares trend over the
    machine's months (``regr_slope``/``regr_intercept``, plain aggregates) is
    extended to the month after the last month in the whole history; the line
    through a single month is flat. The forecast is never below zero.
    """
    # Daily totals first, with the date test as an aggregate output so it is
    # not pushed into the scan; then months from the real dates.
    daily = (per_name(master, ["Maquina", "Fecha"], exact_sum("Cantidad").alias("piezas"), F.max(is_real_iso_date("Fecha")).alias("_real"))
             .filter(F.col("_real")))
    month = F.substring("Fecha", 1, 7)
    monthly = daily.groupBy("Maquina", month.alias("mes")).agg(total("piezas").alias("piezas"))
    idx = (F.substring("mes", 1, 4).cast("int") * 12 + F.substring("mes", 6, 2).cast("int") - 1)
    monthly = monthly.withColumn("t", idx)
    # The last month of the whole history is a single number, read once.
    t_last = monthly.agg(F.max("t")).first()[0]
    fit = monthly.groupBy("Maquina").agg(
        F.count(F.lit(1)).alias("meses_historia"),
        F.avg("piezas").alias("media_mensual"),
        F.regr_slope("piezas", "t").alias("pendiente"),
        F.regr_intercept("piezas", "t").alias("intercepto"),
        F.max("mes").alias("ultimo_mes"),
    )
    target = (t_last if t_last is not None else 0) + 1
    trend = F.col("intercepto") + F.col("pendiente") * F.lit(float(target))
    forecast = F.coalesce(trend, F.col("media_mensual"))
    mes = f"{target // 12:04d}-{target % 12 + 1:02d}"
    return fit.select("Maquina", F.lit(mes).alias("mes_pronostico"),
                      F.greatest(forecast, F.lit(0.0)).alias("piezas_pronostico"),
                      "meses_historia", "media_mensual", "pendiente", "ultimo_mes")
