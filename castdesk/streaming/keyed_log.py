"""Keyed results of a streaming query kept as an append log of micro-batches.

Each micro-batch writes its updated rows to ``<log>/batch_id=<n>`` with
overwrite, so a batch replayed after a restart replaces its own output
instead of adding to it.  The current value of a key is its row from the
greatest batch id; ``latest`` compacts the log on read with one
aggregation per key.

A log that is read on every micro-batch should not be re-read from its
first batch each time.  ``compact`` writes the latest row per key of all
batches up to ``n`` as a base snapshot ``<base>/upto=<n>``; ``read_log``
given that base folder reads the greatest complete snapshot plus only the
batch folders after it.  A streaming job that made a snapshot may then
remove the batch folders it wrote itself in the same run and the snapshot
covers (``remove_batches``); folders from earlier runs are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castdesk.sources.store import hadoop_fs

BATCH = "batch_id"
UPTO = "upto"


def write_batch(df: DataFrame, log_dir: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to the log, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{log_dir.rstrip('/')}/{BATCH}={int(batch_id)}")


def base_upto(spark: SparkSession, base_dir: str) -> int | None:
    """Greatest batch id covered by a complete snapshot in ``base_dir``."""
    fs, path = hadoop_fs(spark, base_dir)
    if not fs.exists(path):
        return None
    found = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if (name.startswith(f"{UPTO}=") and name[len(UPTO) + 1:].isdigit()
                and fs.exists(status.getPath().suffix("/_SUCCESS"))):
            n = int(name[len(UPTO) + 1:])
            found = n if found is None else max(found, n)
    return found


def batch_ids(spark: SparkSession, log_dir: str) -> list[int]:
    """Batch ids with a folder in the log, ascending."""
    fs, path = hadoop_fs(spark, log_dir)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}=") and \
                name[len(BATCH) + 1:].isdigit():
            found.append(int(name[len(BATCH) + 1:]))
    return sorted(found)


def read_log(spark: SparkSession, log_dir: str, schema: str,
             base_dir: str | None = None) -> DataFrame:
    """All current rows of the log with their batch id; empty when nothing was written.

    ``schema`` is the DDL of the logged rows.  With ``base_dir``, rows come
    from its latest snapshot and from the batch folders after it; only those
    folders are listed and read.
    """
    read_schema = f"{schema}, {BATCH} int"
    upto = base_upto(spark, base_dir) if base_dir else None
    root = log_dir.rstrip("/")
    paths = [f"{root}/{BATCH}={n}" for n in batch_ids(spark, log_dir)
             if upto is None or n > upto]
    parts = []
    if paths:
        parts.append(spark.read.schema(read_schema).option("basePath", root).parquet(*paths))
    if upto is not None:
        parts.append(spark.read.schema(read_schema)
                     .parquet(f"{base_dir.rstrip('/')}/{UPTO}={upto}"))
    if not parts:
        return spark.createDataFrame([], read_schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def remove_batches(spark: SparkSession, log_dir: str, ids) -> None:
    """Remove the given batch folders; callers pass only folders they wrote
    in the same run and a complete snapshot covers."""
    for n in ids:
        fs, path = hadoop_fs(spark, f"{log_dir.rstrip('/')}/{BATCH}={int(n)}")
        if fs.exists(path):
            fs.delete(path, True)


def latest(log: DataFrame, keys: list[str], keep_batch: bool = False,
           order: tuple[str, ...] = ()) -> DataFrame:
    """Per key the row of the greatest batch id (with that id if ``keep_batch``).

    A log of raw rows, which may arrive late, names the columns that decide
    before the batch id in ``order``.
    """
    values = [c for c in log.columns if c not in keys and c != BATCH]
    kept = [BATCH] if keep_batch else []
    best = F.max(F.struct(*order, BATCH, *[c for c in values if c not in order]))
    return log.groupBy(*keys).agg(best.alias("_l")).select(
        *keys, *[F.col(f"_l.{c}").alias(c) for c in values + kept])


def latest_rows(log: DataFrame, key: str) -> DataFrame:
    """Like ``latest`` for a log with one row per key and batch, without sorting long values."""
    newest = log.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return log.join(newest.hint("shuffle_hash"), [key, BATCH], "left_semi").drop(BATCH)


def compact(spark: SparkSession, log_dir: str, base_dir: str, keys: list[str], schema,
            upto: int, partition_by: list[str] | None = None,
            order: tuple[str, ...] = ()) -> None:
    """Snapshot the latest row per key of batches ``<= upto`` into ``base_dir``.

    The snapshot is read back like any batch folder: each row keeps the
    batch id it came from.  A complete snapshot is fixed by the batches it
    covers, so a batch replayed after a restart leaves one for the same
    ``upto`` as it is (and never overwrites the folder it would read); a
    snapshot left incomplete is not visible and is written again.
    """
    done = base_upto(spark, base_dir)
    if done is not None and done >= upto:
        return
    current = latest(read_log(spark, log_dir, schema, base_dir)
                     .filter(F.col(BATCH) <= F.lit(int(upto))), keys, keep_batch=True, order=order)
    writer = current.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base_dir.rstrip('/')}/{UPTO}={int(upto)}")


def run_available(query_builder, checkpoint: str, name: str):
    """Start a streaming write with ``availableNow`` and wait until it drains."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName(name).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
