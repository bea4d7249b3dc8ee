"""Quarantined rows and the master of the clean rows."""

from turnolog.plans import jobs
from turnolog.sources.layouts import MASTER_COLUMNS


def test_clean_rows_reach_the_master(spark, sf001, tmp_path):
    bad = jobs.quarantine_bad_rows(spark, sf001, str(tmp_path))
    master = spark.read.parquet(f"{tmp_path}/master")
    everything = jobs.union_sources(spark, sf001)
    assert bad.count() > 0 and bad.filter("motivo IS NULL").isEmpty()
    both = master.union(bad.select(*MASTER_COLUMNS)).distinct()
    assert both.exceptAll(everything.distinct()).isEmpty() and everything.distinct().exceptAll(both).isEmpty()
    assert master.count() == master.distinct().count()
