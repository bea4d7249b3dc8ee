"""Command line: ``python -m turnolog TABLES_DIR OUTPUT_DIR`` runs the whole consolidation."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from turnolog.plans.etl import full_etl_run


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="turnolog", description=__doc__)
    parser.add_argument("tables", help="folder holding export_files.parquet and the row tables")
    parser.add_argument("output", help="folder that receives the master, its CSV and the reports")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("turnolog").getOrCreate()
    master = full_etl_run(spark, args.tables, args.output)
    logging.getLogger("turnolog").info("master rows: %d", master.count())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
