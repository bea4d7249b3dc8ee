"""Production KPIs over the master table.

Every KPI is a grouped aggregate with map-side partial aggregation, so a hot
machine or operator (one on a third of all rows) is summed on every executor
before one small shuffle. Positions, shares and scales are then computed over
the aggregated table, whose size is the number of machines, operators or
labels, not the number of records. The top operator never leaves the plan: it
is a one-row top-k that joins back by broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnolog.functions.labels import label_month
from turnolog.functions.text import WS_CLASS, is_iso_date, is_real_iso_date, strip
from turnolog.functions.totals import exact_sum, total
from turnolog.operators.ordering import with_positions
from turnolog.sources.layouts import MASTER_COLUMNS


def per_name(rows: DataFrame, names: list[str], *figures: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """``figures`` per combination of ``names`` and ``by``, without those in which a name is null.

    Null is left out after the sums. A filter on a name would be pushed into the scan, where it
    cleans every name a second time and splits every line of a legacy export several times more.
    """
    named = reduce(and_, [F.col(n).isNotNull() for n in names])
    return rows.groupBy(*by, *names).agg(*figures, F.max(named).alias("_named")).filter("_named").drop("_named")


def _totals(master: DataFrame, name: str) -> DataFrame:
    return per_name(master, [name], total("Cantidad").alias("Total_Piezas"), F.count(F.lit(1)).alias("Registros"))


def machine_totals(master: DataFrame) -> DataFrame:
    """``Maquina``, ``Total_Piezas``, ``Registros`` for rows with a machine."""
    return _totals(master, "Maquina")


def machine_production_report(master: DataFrame) -> DataFrame:
    """Per machine: pieces, records, mean, share of all pieces, 0-30 scale and position.

    The share and the scale divide by the sum and the largest of the machine
    totals; both are null when that figure is 0. Positions order by pieces
    descending, then name.
    """
    ranked = with_positions(machine_totals(master), [F.desc("Total_Piezas"), F.asc("Maquina")])
    # One row, however many machines there are.
    t = ranked.crossJoin(F.broadcast(ranked.agg(total("Total_Piezas").alias("_total"), F.max("Total_Piezas").alias("_largest"))))
    # The scale is exact integer arithmetic: 30 * total div largest truncates toward zero.
    escala = F.expr("try_multiply(Total_Piezas, 30) div nullif(_largest, 0)")
    return t.select(
        "Maquina", "Total_Piezas", "Registros",
        (F.col("Total_Piezas") / F.col("Registros")).alias("Promedio"),
        F.try_divide(F.col("Total_Piezas") * F.lit(100.0), F.nullif(F.col("_total"), F.lit(0)))
        .alias("Porcentaje"),
        escala.cast("int").alias("Escala"),
        F.col("Posicion").cast("int").alias("Posicion"),
    )


def machine_grand_total(master: DataFrame) -> DataFrame:
    """One row, ``Total_General``: pieces over rows that name a machine."""
    pieces = F.when(F.col("Maquina").isNotNull(), F.col("Cantidad"))
    return master.agg(F.when(F.count(pieces) == 0, F.lit(0).cast("bigint")).otherwise(total(pieces)).alias("Total_General"))


def operator_totals(master: DataFrame) -> DataFrame:
    """``Operador``, ``Total_Piezas``, ``Registros``, ``Promedio`` for rows with an operator."""
    return (_totals(master, "Operador")
            .withColumn("Promedio", F.col("Total_Piezas") / F.col("Registros")))


def operator_ranking(master: DataFrame) -> DataFrame:
    """Operators by pieces descending (ties by name), with ``Posicion`` and ``Podio``."""
    ranked = with_positions(operator_totals(master), [F.desc("Total_Piezas"), F.asc("Operador")])
    return (ranked.withColumn("Posicion", F.col("Posicion").cast("int"))
            .withColumn("Podio", F.col("Posicion") <= 3)
            .select("Operador", "Total_Piezas", "Registros", "Promedio", "Posicion", "Podio"))


def top_operator(master: DataFrame) -> DataFrame:
    """The operator with most pieces (ties to the smaller name): at most one row.

    A distributed top-1 (each partition keeps its best row), not a full sort.
    """
    return (operator_totals(master)
            .orderBy(F.desc("Total_Piezas"), F.asc("Operador")).limit(1)
            .select("Operador", "Total_Piezas", "Registros", "Promedio"))


def _top_rows(master: DataFrame, top: DataFrame) -> DataFrame:
    # The top operator is one row, so broadcasting it is bounded by construction.
    return master.join(F.broadcast(top.select("Operador")), "Operador", "left_semi")


def top_operator_by_source(master: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """The top operator's pieces and records per source label, in calendar order."""
    top = top if top is not None else top_operator(master)
    per = (_top_rows(master, top)
           .groupBy("Origen", "Operador")
           .agg(total("Cantidad").alias("Piezas"), F.count(F.lit(1)).alias("Registros"))
           .withColumn("_mes", label_month("Origen"))
           .filter(F.col("_mes").isNotNull()))
    orden = F.row_number().over(Window.orderBy("_mes", "Origen")).cast("int")
    return per.select("Origen", "Operador", "Piezas", "Registros", orden.alias("Orden"))


def top_operator_best_machine(master: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """The machine on which the top operator made most pieces (ties to the smaller name)."""
    top = top if top is not None else top_operator(master)
    per = per_name(_top_rows(master, top), ["Operador", "Maquina"], total("Cantidad").alias("Piezas"))
    return (per.orderBy(F.desc("Piezas"), F.asc("Maquina")).limit(1)
            .select("Operador", "Maquina", "Piezas"))


def production_by_source(master: DataFrame) -> DataFrame:
    """Per source label: pieces, records and mean, all rows counted."""
    return (master.groupBy("Origen")
            .agg(total("Cantidad").alias("Piezas"), F.count(F.lit(1)).alias("Registros"))
            .withColumn("Promedio", F.col("Piezas") / F.col("Registros")))


def production_by_product(master: DataFrame) -> DataFrame:
    """Per cleaned product name: pieces, records, mean and distinct machines."""
    # Null is left out by an aggregate: a filter on the name would be pushed into
    # the scan and clean every name a second time.
    return (master.groupBy("Producto")
            .agg(total("Cantidad").alias("Total_Piezas"),
                 F.count(F.lit(1)).alias("Registros"), F.count("Producto").alias("_named"),
                 F.count_distinct("Maquina").alias("Maquinas"))
            .filter("_named > 0")
            .select("Producto", "Total_Piezas", "Registros",
                    (F.col("Total_Piezas") / F.col("Registros")).alias("Promedio"), "Maquinas"))


def daily_production(master: DataFrame) -> DataFrame:
    """Per ISO production day: pieces, records, distinct machines and operators."""
    # The date test is an aggregate output, so it is not pushed into the scan
    # where it would evaluate the date-cleaning expression a second time.
    return (master.groupBy("Fecha")
            .agg(total("Cantidad").alias("Piezas"),
                 F.count(F.lit(1)).alias("Registros"),
                 F.count_distinct("Maquina").alias("Maquinas"),
                 F.count_distinct("Operador").alias("Operadores"),
                 F.max(is_iso_date("Fecha")).alias("_iso"))
            .filter(F.col("_iso")).drop("_iso"))


def machine_by_source(master: DataFrame) -> DataFrame:
    """Per machine and label: pieces, records, share of the label and position in it."""
    per = per_name(master, ["Maquina"], total("Cantidad").alias("Piezas"), F.count(F.lit(1)).alias("Registros"), by=("Origen",))
    label = Window.partitionBy("Origen")
    everything = total("Piezas", label)
    pos = F.row_number().over(label.orderBy(F.desc("Piezas"), F.asc("Maquina"))).cast("int")
    return per.select("Maquina", "Origen", "Piezas", "Registros",
                      F.try_divide(F.col("Piezas") * F.lit(100.0), F.nullif(everything, F.lit(0))).alias("Porcentaje"),
                      pos.alias("Posicion"))


def operator_by_machine(master: DataFrame) -> DataFrame:
    """Pieces and records per operator and machine pair."""
    return per_name(master, ["Operador", "Maquina"], total("Cantidad").alias("Piezas"), F.count(F.lit(1)).alias("Registros"))


def top_operators_per_machine(master: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` operators with most pieces on each machine (ties by name)."""
    pairs = operator_by_machine(master)
    pos = F.row_number().over(Window.partitionBy("Maquina").orderBy(F.desc("Piezas"), F.asc("Operador")))
    return (pairs.withColumn("Posicion", pos.cast("int")).filter(F.col("Posicion") <= k)
            .select("Maquina", "Posicion", "Operador", "Piezas"))


def cumulative_production_by_machine(master: DataFrame) -> DataFrame:
    """Daily pieces per machine and the running total to date."""
    daily = (per_name(master, ["Maquina", "Fecha"], total("Cantidad").alias("Piezas_Dia"), F.max(is_iso_date("Fecha")).alias("_iso"))
             .filter(F.col("_iso")).drop("_iso"))
    to_date = (Window.partitionBy("Maquina").orderBy("Fecha")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("Acumulado", total("Piezas_Dia", to_date))


def operator_by_source(master: DataFrame) -> DataFrame:
    """Pieces, records and mean per operator and source label."""
    return (per_name(master, ["Operador"], total("Cantidad").alias("Piezas"), F.count(F.lit(1)).alias("Registros"), by=("Origen",))
            .select("Operador", "Origen", "Piezas", "Registros", (F.col("Piezas") / F.col("Registros")).alias("Promedio")))


# ---------------------------------------------------------------------------
# Spelling conflicts and cross-source repeats
# ---------------------------------------------------------------------------


def machine_fold_key(c) -> F.Column:
    """Upper-case with every hyphen and whitespace removed: ``'cnc-01'`` gives ``'CNC01'``."""
    return F.upper(F.regexp_replace(c, rf"(?U)[-{WS_CLASS}]", ""))


def name_fold_key(c) -> F.Column:
    """Stripped, inner whitespace runs made one space, upper-cased; accents kept."""
    return F.upper(F.regexp_replace(strip(c), rf"(?U)[{WS_CLASS}]+", " "))


def name_conflicts(master: DataFrame, column: str, fold, with_pieces: bool = False) -> DataFrame:
    """Fold keys carried by two or more distinct spellings of ``column``.

    Spellings are first counted per exact value (partial aggregation), so the
    second grouping sees one row per spelling, never the raw rows.
    """
    # Counting the column leaves null out without a filter that cleans every name again in the scan.
    spellings = (master.groupBy(column).agg(F.count(column).alias("n"), exact_sum("Cantidad").alias("p"))
                 .filter("n > 0"))
    aggs = [F.array_sort(F.collect_list(column)).alias("nombres"),
            F.sum("n").cast("bigint").alias("filas")]
    if with_pieces:
        aggs.append(total("p").alias("piezas"))
    out = (spellings.groupBy(fold(F.col(column)).alias("clave")).agg(*aggs)
           .filter(F.size("nombres") >= 2))
    return out


def cross_source_repeats(master: DataFrame) -> DataFrame:
    """Records kept under two or more source labels, with the sorted labels and their count."""
    keys = [c for c in MASTER_COLUMNS if c != "Origen"]
    return (master.groupBy(*keys)
            .agg(F.array_sort(F.collect_set("Origen")).alias("origenes"),
                 F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2))


def plant_of(file_name) -> F.Column:
    """The plant code that starts an export's relative path (``'PL003/2026-02/...'``)."""
    return F.nullif(F.regexp_extract(file_name, r"^(PL[0-9]+)/", 1), F.lit(""))


def production_by_plant_machine(conformed: DataFrame, files: DataFrame) -> DataFrame:
    """Pieces and records per plant and machine.

    Machine names repeat across plants, and only an export's path names its
    plant, so the plant comes from the file listing. Records are de-duplicated
    within a plant on the six master columns, as the master does globally.
    """
    with_plant = conformed.join(files.select("file_id", plant_of(F.col("file_name")).alias("Planta")),
                                "file_id")
    records = with_plant.select("Planta", *MASTER_COLUMNS).dropDuplicates()
    return per_name(records, ["Maquina"], total("Cantidad").alias("Piezas"), F.count(F.lit(1)).alias("Registros"), by=("Planta",))


def monthly_production_by_machine(master: DataFrame) -> DataFrame:
    """Pieces and records per machine and calendar month of real production dates."""
    # Days first, with both tests as aggregate outputs so that they are not pushed into the scan.
    daily = (master.groupBy("Maquina", "Fecha")
             .agg(exact_sum("Cantidad").alias("p"), F.count("Maquina").alias("n"), F.max(is_real_iso_date("Fecha")).alias("_real"))
             .filter("_real AND n > 0"))
    return (daily.groupBy("Maquina", F.substring("Fecha", 1, 7).alias("Mes"))
            .agg(total("p").alias("Piezas"), F.sum("n").alias("Registros")))
