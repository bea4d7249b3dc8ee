"""Machines per plant: days without work and the drift of rejection rates.

Machine names repeat across plants, so a machine is known by its name and its
plant, the first folder of the path of the export files that mention it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnolog.functions.text import is_real_iso_date
from turnolog.functions.totals import exact_sum, total
from turnolog.operators.kpis import machine_fold_key, per_name
from turnolog.sources.files import attach_files


def with_plant(rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """``rows`` with ``Planta``, the part of their file's name before the first ``/``."""
    return attach_files(rows, export_files.select("file_id", F.substring_index("file_name", "/", 1).alias("Planta")))


def idle_spans(conformed: DataFrame, export_files: DataFrame) -> DataFrame:
    """The unbroken runs of days on which a machine stood still between two working days.

    A machine works on a day when any row with a real date names it, whatever the
    quantity; case, hyphens and spaces in its name do not matter. Days are made
    distinct first, so the window sees at most one row per machine and day.
    """
    days = (per_name(with_plant(conformed.select("file_id", "Maquina", "Fecha"), export_files).withColumn("Clave", machine_fold_key(F.col("Maquina"))),
                     ["Clave", "Fecha"], F.max(is_real_iso_date("Fecha")).alias("_real"), by=("Planta",)).filter("_real")
            .select("Planta", "Clave", F.try_to_date("Fecha", "yyyy-MM-dd").alias("_day")))
    before = F.lag("_day").over(Window.partitionBy("Planta", "Clave").orderBy("_day"))
    return (days.withColumn("_before", before).filter(F.date_diff("_day", "_before") > 1)
            .select("Planta", "Clave", F.date_add("_before", 1).alias("Desde"), F.date_sub("_day", 1).alias("Hasta"),
                    (F.date_diff("_day", "_before") - 1).alias("Dias")))


def rejection_rate() -> Column:
    """Rejected over approved pieces, null when none was approved."""
    return F.try_divide(F.col("Rechazadas").cast("double"), F.nullif(F.col("Aprobadas"), F.lit(0)))


def rejection_trend(counts: DataFrame, export_files: DataFrame) -> DataFrame:
    """Rejection rate per plant, machine and month, and its change since the machine's last month.

    ``counts`` has ``file_id``, ``Maquina``, ``Fecha``, ``aprobada`` and
    ``rechazada`` for every record. Records without a machine or a real date do
    not count; months without records get no row.
    """
    daily = per_name(with_plant(counts, export_files), ["Maquina", "Fecha"], exact_sum("aprobada").alias("a"), exact_sum("rechazada").alias("r"),
                     F.count(F.lit(1)).alias("n"), F.max(is_real_iso_date("Fecha")).alias("_real"), by=("Planta",)).filter("_real")
    monthly = (daily.groupBy("Planta", "Maquina", F.substring("Fecha", 1, 7).alias("Mes"))
               .agg(total("a").alias("Aprobadas"), total("r").alias("Rechazadas"),
                    F.sum("n").alias("Registros")).withColumn("Tasa", rejection_rate()))
    last = F.lag("Tasa").over(Window.partitionBy("Planta", "Maquina").orderBy("Mes"))
    return monthly.withColumn("Cambio", F.col("Tasa") - last)


def control_chart(counts: DataFrame, export_files: DataFrame) -> DataFrame:
    """Each machine's daily rejection rate with limits three deviations from its centre.

    ``counts`` is as for ``rejection_trend``; days without approved pieces are not listed. The
    deviation is the binomial one of a day's pieces times a factor for how much the machine's
    rates really change from day to day, since large days vary more than chance alone
    would have it. Machines with one day, or that reject none or all, have no limits.
    """
    days = (per_name(with_plant(counts, export_files).withColumn("Clave", machine_fold_key(F.col("Maquina"))), ["Clave", "Fecha"],
                     total("aprobada").alias("Aprobadas"), total("rechazada").alias("Rechazadas"), F.max(is_real_iso_date("Fecha")).alias("_real"), by=("Planta",))
            .filter("_real AND Aprobadas > 0"))
    machine = Window.partitionBy("Planta", "Clave")
    centre = total("Rechazadas", machine).cast("double") / total("Aprobadas", machine)
    rates = (days.withColumn("Dia", F.try_to_date("Fecha", "yyyy-MM-dd")).withColumn("Tasa", rejection_rate()).withColumn("Centro", centre)
             .withColumn("_s", F.when((F.col("Centro") > 0) & (F.col("Centro") < 1),
                                      F.sqrt(F.col("Centro") * (1 - F.col("Centro")) / F.col("Aprobadas"))))
             .withColumn("_z", (F.col("Tasa") - F.col("Centro")) / F.col("_s"))
             .withColumn("_change", F.abs(F.col("_z") - F.lag("_z").over(machine.orderBy("Dia")))))
    reach = 3 * F.col("_s") * F.avg("_change").over(machine) / 1.128
    return (rates.withColumn("_reach", reach)
            .withColumn("Limite_Inferior", F.when(F.col("_reach").isNotNull(), F.greatest(F.col("Centro") - F.col("_reach"), F.lit(0.0))))
            .withColumn("Limite_Superior", F.col("Centro") + F.col("_reach"))
            .select("Planta", "Clave", "Dia", "Aprobadas", "Rechazadas", "Tasa", "Centro", "Limite_Inferior", "Limite_Superior",
                    F.coalesce((F.col("Tasa") < F.col("Limite_Inferior")) | (F.col("Tasa") > F.col("Limite_Superior")), F.lit(False)).alias("Fuera")))
