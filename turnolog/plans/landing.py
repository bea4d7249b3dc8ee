"""The tables of one consolidation run, read lazily from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from turnolog.operators.conform import conform_layout_a, conform_layout_b, conform_layout_c
from turnolog.operators.consolidate import distinct_stored_records, union_sources
from turnolog.operators.joins import fits_broadcast
from turnolog.sources.files import classify_files, loadable_files
from turnolog.sources.layouts import LAYOUT_C, MASTER_COLUMNS
from turnolog.sources.csvlines import parse_records
from turnolog.sources.tables import read_table


class Landing:
    """Landed export tables in ``folder`` and the frames derived from them.

    Every attribute is a lazy DataFrame; nothing is computed until an action.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @cached_property
    def layout_a_rows(self) -> DataFrame:
        return self.table("layout_a_rows")

    @cached_property
    def layout_b_rows(self) -> DataFrame:
        return self.table("layout_b_rows")

    @cached_property
    def layout_c_lines(self) -> DataFrame:
        return self.table("layout_c_lines")

    @cached_property
    def master_prior(self) -> DataFrame:
        """The stored master, renamed to the canonical column names."""
        prior = self.table("master_prior")
        return prior.select(*[prior[c.lower()].alias(c) for c in MASTER_COLUMNS])

    @cached_property
    def listing_fits(self) -> bool:
        """Whether the file listing may be broadcast; every subset of it then may too."""
        return fits_broadcast(self.export_files)

    @cached_property
    def audit(self) -> DataFrame:
        return classify_files(self.export_files)

    def loadable(self, layout: str | None = None) -> DataFrame:
        return loadable_files(self.export_files, layout)

    @cached_property
    def conformed_a(self) -> DataFrame:
        return conform_layout_a(self.export_files, self.layout_a_rows, self.listing_fits)

    @cached_property
    def conformed_b(self) -> DataFrame:
        return conform_layout_b(self.export_files, self.layout_b_rows, self.listing_fits)

    @cached_property
    def conformed_c(self) -> DataFrame:
        return conform_layout_c(self.export_files, self.layout_c_lines, self.listing_fits)

    @cached_property
    def union(self) -> DataFrame:
        """All conformed rows of the three layouts, six master columns."""
        return union_sources(self.conformed_a, self.conformed_b, self.conformed_c)

    @cached_property
    def master(self) -> DataFrame:
        """The de-duplicated master (unordered; ordering is applied when written)."""
        return distinct_stored_records(self.union)

    @cached_property
    def c_records(self) -> DataFrame:
        """Raw text records of loadable legacy files, fields named in lower case."""
        files = self.loadable("C").select("file_id", "source_label", "header")
        return parse_records(self.layout_c_lines.select("file_id", "line_no", "line"), files,
                             LAYOUT_C.required, LAYOUT_C.preamble_lines, LAYOUT_C.delimiter,
                             broadcast=self.listing_fits)
