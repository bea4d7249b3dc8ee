"""Resolve dirty spellings of products and operators to one canonical name each.

Both resolvers work by blocking keys, never by comparing pairs of names:
every spelling is reduced to a key that is stable under the usual dirt
(case, accents, spacing, quotes, word order, sizes written apart, typos that
keep the consonants), spellings are counted once per exact value, and
the most frequent spelling of each key becomes the canonical name. All steps
are native string functions and two grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnolog.functions.text import WS_CLASS, strip
from turnolog.functions.totals import exact_sum, total
from turnolog.operators.kpis import name_fold_key
from turnolog.operators.ordering import with_positions
from turnolog.session import saved

# Accented capitals and their plain letters, in matching order.
_ACCENTED = "ÁÀÂÄÉÈÊËÍÌÎÏÓÒÔÖÚÙÛÜÑÇ"
_PLAIN = "AAAAEEEEIIIIOOOOUUUUNC"

# Spanish function words that carry no identity in a product name.
_STOP_WORDS = ("DE", "DEL", "LA", "EL", "LOS", "LAS", "Y", "CON", "PARA")


def fold(c: Column) -> Column:
    """Upper-case, accents removed, quotes dropped, whitespace runs made one space."""
    s = F.translate(F.upper(strip(c)), _ACCENTED, _PLAIN)
    s = F.regexp_replace(s, '"', " ")
    return F.trim(F.regexp_replace(s, rf"(?U)[{WS_CLASS}]+", " "))


def skeleton(token: Column) -> Column:
    """First letter and the following consonants, repeats collapsed: ``'TORNILLO'`` gives ``'TRNL'``.

    Vowel typos, doubled letters and a dropped vowel leave it unchanged.
    """
    s = F.regexp_replace(token, "(?<=.)[AEIOUH]", "")
    return F.regexp_replace(s, "(.)\\1+", "$1")


def product_key(c: Column) -> Column:
    """Order-free key of a product name: sizes joined, function words dropped, skeletons.

    ``'Tornillo  10 mm'``, ``'TORNILLO 10MM'`` and ``'10mm tornilo'`` share a key.
    """
    s = F.regexp_replace(fold(c), r"([0-9])\s+(MM|CM|M|IN|PULG)\b", "$1$2")
    tokens = F.regexp_extract_all(s, F.lit(r"[A-Z0-9]+(?:/[0-9]+)?"), 0)
    tokens = F.filter(tokens, lambda t: ~t.isin(*_STOP_WORDS))
    coded = F.transform(tokens, lambda t: F.when(t.rlike("^[A-Z]{3,}$"), skeleton(t)).otherwise(t))
    return F.array_join(F.array_sort(F.array_distinct(coded)), " ")


def person_key(c: Column) -> Column:
    """A person's name without regard to case, spacing and accents on vowels; Ñ stays."""
    return F.translate(name_fold_key(c), "ÁÉÍÓÚÜ", "AEIOUU")


def operator_key(c: Column) -> Column:
    """``person_key`` with doubled letters written once: ``'Ana  Sotto'`` gives ``'ANA SOTO'``."""
    return F.regexp_replace(person_key(c), r"(\p{L})\1+", "$1")


def same_people(spellings: DataFrame) -> DataFrame:
    """``spellings`` with a short name's ``clave`` replaced by the full name's, and ``ambiguo``.

    A key of two or more words that begins exactly one other key lacks the second
    surname and means the same person. One that begins several stays a person of
    its own and is marked ``ambiguo``.
    """
    keys = spellings.select("clave").distinct()
    words = F.split("clave", " ")
    shorter = F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda k: F.array_join(F.slice(words, 1, k), " "))
    begins = keys.filter(F.size(words) > 2).select(F.col("clave").alias("_full"), F.explode(shorter).alias("clave"))
    longer = begins.groupBy("clave").agg(F.count(F.lit(1)).alias("_n"), F.min("_full").alias("_full"))
    return (spellings.join(longer, "clave", "left")
            .withColumn("clave", F.when(F.col("_n") == 1, F.col("_full")).otherwise(F.col("clave")))
            .withColumn("ambiguo", F.coalesce(F.col("_n") > 1, F.lit(False))).drop("_n", "_full"))


def counted_spellings(master: DataFrame, column: str, key) -> DataFrame:
    """Each distinct spelling of ``column`` with its rows, pieces and ``clave``.

    The table is written once, since its readers join it to figures of its own.
    """
    return saved(master.groupBy(column)
                 .agg(F.count(column).alias("filas"), exact_sum("Cantidad").alias("piezas")).filter("filas > 0")
                 .withColumn("clave", key(F.col(column))), "spellings")


def with_canonical(spellings: DataFrame, column: str) -> DataFrame:
    """``spellings`` with the most frequent spelling of their key and the key's counts."""
    canon = (spellings.groupBy("clave")
             .agg(F.max_by(column, F.struct("filas", F.length(column), column)).alias("canonico"),
                  F.count(F.lit(1)).alias("variantes"),
                  F.sum("filas").alias("filas_clave")))
    return spellings.join(canon, "clave").select(column, "canonico", "clave", "filas", "variantes", "filas_clave",
                                                 *[c for c in spellings.columns if c not in (column, "clave", "filas")])


def product_catalog(master: DataFrame) -> DataFrame:
    """Product spellings mapped to a canonical product name."""
    return (with_canonical(counted_spellings(master, "Producto", product_key).drop("piezas"), "Producto")
            .withColumnRenamed("canonico", "producto_canonico"))


def operator_identities(master: DataFrame) -> DataFrame:
    """Operator spellings mapped to one person, with rows and pieces per spelling.

    People with different surnames stay apart; ``ambiguo`` marks a short name that fits several.
    """
    return (with_canonical(same_people(counted_spellings(master, "Operador", operator_key)), "Operador")
            .withColumnRenamed("canonico", "persona"))


def operator_productivity_per_person(master: DataFrame) -> DataFrame:
    """Pieces, records, mean and position per person, over all spellings of the name.

    ``Persona`` is the spelling on most rows, ties going to the smaller text.
    """
    people = (same_people(counted_spellings(master, "Operador", person_key)).groupBy("clave")
              .agg(F.min_by("Operador", F.struct(-F.col("filas"), F.col("Operador"))).alias("Persona"),
                   F.count(F.lit(1)).alias("Grafias"), total("piezas").alias("Total_Piezas"),
                   F.sum("filas").alias("Registros"), F.max("ambiguo").alias("Ambiguo")))
    return with_positions(people, [F.desc("Total_Piezas"), F.asc("Persona")]).select(
        "Persona", "Grafias", "Total_Piezas", "Registros", (F.col("Total_Piezas") / F.col("Registros")).alias("Promedio"),
        F.col("Posicion").cast("int").alias("Posicion"), "Ambiguo")
