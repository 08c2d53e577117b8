"""Working tables: read from the store when written there, else from the inputs.

A job reads each table's current version from its store if the store holds
one, and otherwise from the input tables folder.  Writes always go to the
store as a new version, so input tables are never modified and a job can
merge into a table while reading its previous version.  A merge rewrites only
the buckets of the table that hold its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castdesk.sources.store import (TableStore, lasting_root, new_run_root,
                                    reject_repeated_keys)
from castdesk.sources.tables import load_table, validate


class WorkingTables:
    """Tables of one job: inputs from ``tables_dir``, outputs in ``store``."""

    def __init__(self, spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                 label: str = "run"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = TableStore(spark, store_dir or lasting_root(spark, tables_dir)
                                or new_run_root(spark, label))

    def read(self, name: str) -> DataFrame:
        if self.store.exists(name):
            return validate(self.store.read(name), name)
        return load_table(self.spark, self.tables_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def upsert(self, name: str, batch: DataFrame, keys: list[str],
               check_unique: bool = True) -> DataFrame:
        """Merge ``batch`` into ``name`` by ``keys`` and persist the new version."""
        if check_unique:
            reject_repeated_keys(batch, keys, name)
        return validate(self.store.upsert(name, self.read(name), batch, keys), name)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace ``name`` with ``df`` (as a new version) and return it read back."""
        return self.store.write(name, df)
