"""Global row numbering without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` moves every row into
one task.  Instead the rows are range-partitioned and sorted by the order
keys (``orderBy``), each row takes its index inside its partition, and a
per-partition offset (one row per partition, so its size is bounded by the
partition count) is added back by a broadcast join.  The sorted frame is
checkpointed so that counting and numbering see the same partitions even if
tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castdesk.sources.store import checkpoint_dir

_PART, _MONO, _OFFSET = "_castdesk_part", "_castdesk_mono", "_castdesk_offset"


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based rank of each row under ``order`` (ties must not occur)."""
    checkpoint_dir(df.sparkSession)
    numbered = (df.orderBy(*order)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_MONO, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        _PART,
        (F.sum("n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_OFFSET))
    within = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.coalesce(F.col(_OFFSET), F.lit(0)) + within + 1).cast("int"))
            .drop(_PART, _MONO, _OFFSET))
