"""What each filter of a corpus removes, in every order in which the filters can run.

The files of the corpus arrive as a stream and are worked off in micro-batches.
Each document gets a mask of the filters that it fails. Four of them look at the text
alone. The fifth, exact repetition, depends on all other documents: a text is a
repeat if a smaller id has the same. So the least id of every text is kept in the
stream's state, many texts to an entry. When a smaller one arrives, the document that was first until then has
its mask retracted from the counters and counted again as a repeat. After the last
batch the counters are exact, in whatever order the files came.

The counters (documents for each source and mask) are small. All orders of the
filters are worked out from them, without another look at the documents.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from castdesk.llm.staging import stage
from castdesk.operators.inference import ship_package
from castdesk.sources.store import hadoop_fs, new_run_root
from castdesk.streaming.keyed_log import read_log, run_available, write_batch

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: repeats a smaller id's text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
#: Micro-batches that the files are dealt into.
BATCHES = 4
#: Documents whose texts share one entry of the state, on average.
BUCKET_DOCUMENTS = 2_000
_COUNTED = ["part", "mask", "good", "toxic"]
_COUNTS = "part string, mask int, good boolean, toxic boolean, n long"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
    # each partition has a store, which would reserve megabytes of disk for a few rows
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_failures(text: Column) -> Column:
    """Mask of the filters A to D that a text fails: bit 0 for A and so on."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    failed = [F.size(words) < 200,
              100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
              100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
              text.rlike("[#$%&*|]")]
    return sum((f.cast("int") * (1 << bit) for bit, f in enumerate(failed)), F.lit(0))


def _settle(buckets: int):
    """Add up rows whose fate is known, so that only each text's least id goes to its state.

    Of the rows of a text seen here, those above the least id are repeats whatever
    else arrives. They and rows without an id are added up without the text's key and
    spread over all buckets, so a text in a third of all documents burdens no single task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            repeats = rows["doc_id"] > rows.groupby("text_key")["doc_id"].transform("min")
            rows.loc[repeats, "mask"] |= REPEATED
            settled = repeats | rows["doc_id"].isna()
            sums = rows[settled].groupby(_COUNTED, as_index=False).agg(
                n=("n", "sum"), bucket=("doc_id", "min"))
            sums["bucket"] = sums["bucket"].fillna(0).astype("int64") % buckets
            yield pd.concat([rows[~settled], sums])[["bucket", "text_key", "doc_id", *_COUNTED, "n"]]
    return run


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
            ) -> Iterator[pd.DataFrame]:
    """Changes of the counters when rows of a bucket's texts arrive.

    The state keeps the first document of each text. One that comes after a smaller id
    is retracted and counted again as a repeat.
    """
    rows = pd.concat([r.drop(columns="bucket") for r in batches]).assign(held=False)
    if state.exists:
        rows = pd.concat([pickle.loads(state.get[0]).assign(held=True), rows])
    repeats = rows["doc_id"] > rows.groupby("text_key")["doc_id"].transform("min")
    first = ~repeats & rows["doc_id"].notna()
    state.update((pickle.dumps(rows[first].drop(columns="held")),))
    arrived, late = rows[~rows["held"]].copy(), rows[rows["held"] & repeats]
    arrived.loc[repeats[~rows["held"]], "mask"] |= REPEATED
    changes = pd.concat([arrived, late.assign(n=-late["n"]),
                         late.assign(mask=late["mask"] | REPEATED)])
    yield changes.groupby(_COUNTED, as_index=False)["n"].sum()


def count_failures(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES,
                   run_dir: str | None = None) -> DataFrame:
    """Documents ``n`` for each ``part``, ``mask`` of failed filters, ``good`` and ``toxic``.

    ``path`` holds documents as Parquet, one file or a folder of them, and
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A ``part`` is a source;
    null counts as the empty name. Null texts are empty, and empty texts repeat each
    other. A row without an id repeats nothing and makes nothing a repeat. Rows
    that share id and text do not repeat each other. If a label row is repeated,
    1 wins. A call with the ``run_dir`` of a stopped run continues it.
    """
    ship_package(spark)
    root = run_dir or new_run_root(spark, "filter-audit")
    labels = stage(labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")),
        "audit-labels")
    # the state of all texts lies on disk; other queries of the session keep their settings
    session = spark.newSession()
    for name, value in _STATE_STORE.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    static = spark.read.parquet(path)
    files = -(-len(static.inputFiles()) // batches)
    buckets = 1 + static.count() // BUCKET_DOCUMENTS
    reader = session.readStream.schema(static.schema).option("maxFilesPerTrigger", max(1, files))
    fs, at = hadoop_fs(spark, path)
    if fs.getFileStatus(at).isFile():
        reader, path = reader.option("pathGlobFilter", at.getName()), at.getParent().toString()
    text = F.coalesce("text", F.lit(""))
    marked = reader.parquet(path).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_key"),
        F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("mask"))
    labels = session.read.schema(labels.schema).parquet(*labels.inputFiles())
    labelled = marked.join(labels, F.col("doc_id") == F.col("_id"), "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(buckets)).alias("bucket"), "text_key", "doc_id",
        "part", "mask", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"), F.lit(1).cast("long").alias("n"))
    changes = (labelled.mapInPandas(
        _settle(buckets), f"bucket long, text_key string, doc_id long, {_COUNTS}")
        .groupBy("bucket").applyInPandasWithState(
            _update, _COUNTS, "first binary", "append", GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, number: int) -> None:
        write_batch(batch.groupBy(*_COUNTED).agg(F.sum("n").alias("n")), f"{root}/changes", number)

    run_available(changes.writeStream.foreachBatch(write), f"{root}/checkpoint",
                  f"filter_audit_{uuid.uuid4().hex}")
    return (read_log(spark, f"{root}/changes", _COUNTS).groupBy(*_COUNTED)
            .agg(F.sum("n").alias("n")).filter("n > 0"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each ``step`` of each ``filter_order``, per ``part``.

    ``counts`` comes from ``count_failures``. Of a part's documents, ``kept`` pass
    all filters up to this one, ``removed`` go here, ``redundant`` fail this filter
    but went before, and ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost``
    are the removed ones of these labels. ``shapley`` adds up ``removed`` of the
    step's filter over all orders.
    """
    spark = counts.sparkSession
    steps = [("".join(order), step + 1, 1 << FILTERS.index(name),
              sum(1 << FILTERS.index(x) for x in order[:step]))
             for order in permutations(FILTERS) for step, name in enumerate(order)]
    # a filter's effect depends on the set of filters before it, not on their order
    effects = [(mask, own, before, not mask & (own | before), bool(mask & own and not mask & before),
                bool(mask & own and mask & before), mask == own,
                factorial(len(FILTERS)) // mask.bit_count() if mask & own else 0)
               for own, before in sorted({s[2:] for s in steps}) for mask in range(1 << len(FILTERS))]
    effects = spark.createDataFrame(effects, "mask int, own int, before int, kept boolean, "
                                    "removed boolean, redundant boolean, only boolean, orders int")
    steps = spark.createDataFrame(steps, "filter_order string, step int, own int, before int")

    def total(*conditions: str) -> Column:
        return F.sum(F.when(F.expr(" and ".join(conditions)), F.col("n")).otherwise(0))

    # both tables have a fixed size: 2,560 and 600 rows
    sets = counts.join(F.broadcast(effects), "mask").groupBy("part", "own", "before").agg(
        total("kept").alias("kept"), total("removed").alias("removed"),
        total("redundant").alias("redundant"), total("only").alias("unique_fails"),
        total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"),
        F.sum(F.col("n") * F.col("orders")).alias("shapley"))
    return sets.join(F.broadcast(steps), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        "good_lost", "toxic_lost", "shapley")
