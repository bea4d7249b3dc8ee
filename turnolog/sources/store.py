"""A versioned table store for masters that are updated in place.

Each update writes a complete new version folder and only then appends one
row to a manifest. Readers take the newest version named in the manifest, so
a job stopped part-way leaves the previous version current, and running it
again rewrites the unfinished version from the same inputs. Side tables that
must change together with the master (such as the log of loaded files) are
written inside the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _manifest(self) -> str:
        return f"{self.root}/_manifest"

    def current_version(self) -> int | None:
        """Newest committed version, or None if nothing was committed yet."""
        try:
            row = self.spark.read.parquet(self._manifest).agg(F.max("version")).first()
        except Exception as exc:  # no manifest yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return None if row is None else row[0]

    def path(self, version: int, part: str = "data") -> str:
        return f"{self.root}/v{version:08d}/{part}"

    def read(self, part: str = "data") -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self.path(v, part))

    def commit(self, parts: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> int:
        """Write every part as the next version, then record that version as committed."""
        v = (self.current_version() or 0) + 1
        for name, df in parts.items():
            writer = df.write.mode("overwrite")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(self.path(v, name))
        (self.spark.createDataFrame([(v,)], "version INT").coalesce(1)
         .write.mode("append").parquet(self._manifest))
        return v
