"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from castdesk.sources.store import checkpoint_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint: a lost executor costs no
    recomputation of what was written, and a value that depends on row order
    or task layout is fixed. Parquet keeps the copy small and lets later steps
    read single columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/castdesk-llm/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
