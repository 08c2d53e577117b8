"""Streaming jobs: arrival order, batching and restarts never change the result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F


def _split_into_files(df, folder, parts, seed):
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_replayed_for_the_same_batch_keeps_the_snapshot(spark):
    from castdesk.streaming import keyed_log

    root = tempfile.mkdtemp(prefix="castdesk-test-log-")
    log_dir, base_dir = os.path.join(root, "log"), os.path.join(root, "base")
    schema = "k string, v int"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), ("b", 4)]]
    for batch_id, rows in enumerate(batches):
        keyed_log.write_batch(spark.createDataFrame(rows, schema), log_dir, batch_id)
        if batch_id == 1:
            keyed_log.compact(spark, log_dir, base_dir, ["k"], schema, batch_id)
            # A replay of the same batch after a restart compacts it again.
            keyed_log.compact(spark, log_dir, base_dir, ["k"], schema, batch_id)
    current = keyed_log.latest(keyed_log.read_log(spark, log_dir, schema, base_dir), ["k"])
    assert _rows(current) == [("a", 2), ("b", 4), ("c", 3)]
    assert keyed_log.base_upto(spark, base_dir) == 1


def test_newest_rows_of_a_log_are_found_without_sorting_them(spark):
    from castdesk.streaming import keyed_log

    log = spark.createDataFrame([("a", "old", 0), ("a", "new", 2), ("b", "only", 1)],
                                "k string, v string, batch_id int")
    newest = keyed_log.latest_rows(log, "k")
    assert _rows(newest) == [("a", "new"), ("b", "only")]
    assert "Sort" not in newest._jdf.queryExecution().sparkPlan().toString()
