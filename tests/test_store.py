"""Keyed upserts on the versioned store."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from castdesk.sources.store import TableStore, merge_by_key
from castdesk.sources.working import WorkingTables

SCHEMA = "podcast string, positive string, negative string, neutral string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_replaces_all_rows_of_batch_keys(spark):
    old = spark.createDataFrame([("a", "1", "1", "1"), ("a", "2", "2", "2"), ("b", "n/a", "0", "0"),
                                 ("c", "5", "5", "5")], SCHEMA)
    batch = spark.createDataFrame([("a", "9", "9", "9"), ("d", "7", "7", "7")], SCHEMA)
    merged = merge_by_key(old, batch, ["podcast"])
    assert _rows(merged) == [("a", "9", "9", "9"), ("b", "n/a", "0", "0"), ("c", "5", "5", "5"),
                             ("d", "7", "7", "7")]
    assert _rows(merge_by_key(merged, batch, ["podcast"])) == _rows(merged)


def test_upsert_persists_versions_and_rejects_repeated_keys(spark):
    tables = tempfile.mkdtemp(prefix="castdesk-test-tables-")
    # Made-up stored scores, including quotes and a backslash, for this test.
    spark.createDataFrame([("it's", "1", "2", "3"), ("back\\slash", "4", "5", "6")], SCHEMA) \
        .write.parquet(os.path.join(tables, "sentiment.parquet"))
    w = WorkingTables(spark, tables, os.path.join(tables, "store"))
    batch = spark.createDataFrame([("new", "7", "8", "9")], SCHEMA)
    first = _rows(w.upsert("sentiment", batch, ["podcast"]))
    second = _rows(w.upsert("sentiment", batch, ["podcast"]))
    assert first == second == [("back\\slash", "4", "5", "6"), ("it's", "1", "2", "3"),
                               ("new", "7", "8", "9")]
    assert TableStore(spark, w.store.root)._versions("sentiment") == [1, 2]
    with pytest.raises(ValueError):
        w.upsert("sentiment", batch.unionByName(batch), ["podcast"])


def _bucket_folders(store, name):
    return {os.path.join(v, b) for v in os.listdir(f"{store.root}/{name}/data")
            for b in os.listdir(f"{store.root}/{name}/data/{v}") if "=" in b}


def test_a_small_upsert_writes_one_bucket_and_leaves_old_readers_alone(spark, monkeypatch):
    monkeypatch.setattr("castdesk.sources.store.BUCKET_ROWS", 20)
    store = TableStore(spark, tempfile.mkdtemp(prefix="castdesk-test-store-"))
    rows = {f"p{i}": (f"p{i}", str(i), "0", "0") for i in range(200)} | {None: (None, "n", "0", "0")}
    store.upsert("t", spark.createDataFrame(list(rows.values()), SCHEMA),
                 spark.createDataFrame([], SCHEMA), ["podcast"])
    before, earlier = _bucket_folders(store, "t"), store.read("t")
    assert len(before) > 5
    change = ("p7", "new", "1", "1")
    merged = store.upsert("t", earlier, spark.createDataFrame([change], SCHEMA), ["podcast"])
    assert len(_bucket_folders(store, "t") - before) == 1
    assert set(map(tuple, merged.collect())) == set((rows | {"p7": change}).values())
    assert set(map(tuple, earlier.collect())) == set(rows.values())
    # null keys and new keys find their buckets too
    batch = [(None, "m", "2", "2"), ("q", "q", "2", "2")]
    merged = store.upsert("t", merged, spark.createDataFrame(batch, SCHEMA), ["podcast"])
    assert set(map(tuple, merged.collect())) == set(
        (rows | {"p7": change} | {b[0]: b for b in batch}).values())


def test_a_large_bucket_is_written_by_several_tasks(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="castdesk-test-store-"))
    batch = spark.range(0, 20_000, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("podcast"),
        *[F.col("id").cast("string").alias(c) for c in ("positive", "negative", "neutral")])
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        merged = store.upsert("t", batch.limit(0), batch, ["podcast"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(_bucket_folders(store, "t")) == 1
    assert len(merged.inputFiles()) > 2
    assert _rows(merged) == _rows(batch)


def test_repeated_upserts_do_not_grow_the_store(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="castdesk-test-store-"))
    current = spark.createDataFrame([("a", "1", "1", "1"), ("b", "2", "2", "2")], SCHEMA)
    for n in range(5):
        batch = spark.createDataFrame([("a", str(n), "1", "1")], SCHEMA)
        current = store.upsert("t", current, batch, ["podcast"])
        assert len(_bucket_folders(store, "t")) <= 2
    assert _rows(current) == [("a", "4", "1", "1"), ("b", "2", "2", "2")]
    # another run reads the same table but removes nothing that it did not make
    other = TableStore(spark, store.root)
    other.upsert("t", current, batch, ["podcast"])
    other.upsert("t", current, batch, ["podcast"])
    assert len(other.superseded("t")) == 2 and len(_bucket_folders(store, "t")) == 4
    # keys of another kind deal the table anew
    assert _rows(other.upsert("t", other.read("t"), batch.limit(0), ["positive"])) == _rows(current)


def test_an_empty_table_can_be_merged(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="castdesk-test-store-"))
    none = spark.createDataFrame([], SCHEMA)
    assert store.upsert("t", none, none, ["podcast"]).isEmpty()
    assert store.upsert("t", none, spark.createDataFrame([("a", "1", "1", "1")], SCHEMA),
                        ["podcast"]).count() == 1
