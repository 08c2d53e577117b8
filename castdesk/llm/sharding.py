"""Contiguous shards of nearly equal bytes.

The documents are sorted once, in parallel, by id. Every partition adds up its
own bytes; running totals over these few sums say where each partition starts
in the corpus, so each row's global byte offset needs no single-task window.
A shard is an equal slice of the corpus bytes, and a document belongs to the
slice that holds its middle byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castdesk.llm.staging import stage


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` and ``text_crc32`` of each document.

    ``size`` is the text's UTF-8 bytes plus 1 for its separator; a null text
    counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))


def assign_shards(rows: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 within the shard) to sized rows.

    ``rows`` has a positive ``size``; ``order`` names the columns that order
    the corpus, nulls first. Rows equal in all of them may swap places. A shard
    differs from an equal share by less than one document. Fewer documents than
    shards leave some shards empty; an empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(rows.repartitionByRange(parts, *order)
                   .withColumn("_part", F.spark_partition_id()), "shard-rows")
    totals = placed.groupBy("_part").agg(F.sum("size").alias("bytes"),
                                         F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    starts = totals.select(
        "_part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("bytes").over(everywhere).alias("_bytes_total"))
    so_far = (Window.partitionBy("_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = (F.col("_bytes_before") + F.sum("size").over(so_far)) - F.col("size") / 2
    share = F.col("_bytes_total") / F.lit(shards)
    # one row per partition of the sort, so the broadcast side is bounded
    offsets = (placed.join(F.broadcast(starts), "_part")
               .withColumn("shard", F.least(F.floor(middle / share), F.lit(shards - 1)).cast("int"))
               .withColumn("_row", F.col("_rows_before") + F.count(F.lit(1)).over(so_far)))
    offsets = stage(offsets.drop("_part", "_bytes_before", "_rows_before", "_bytes_total"),
                    "shard-offsets")
    firsts = offsets.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (offsets.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("_row") - F.col("_first"))
            .drop("_row", "_first"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with their ``shard``; a column of that name is replaced.

    Only the ids, sizes and checksums are sorted. The last of them in each shard
    are the cuts, one row per shard, by which every document finds its own shard
    where it is. Copies of a document go to the same shard.
    """
    order = ["doc_id", "text_crc32"]
    docs = docs.drop("shard")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), checksum.alias("text_crc32"))
    cuts = (assign_shards(document_sizes(docs), shards, order).groupBy("shard")
            .agg(F.max(F.struct(*order)).alias("cut")).orderBy("shard").collect())
    shard = F.lit(cuts[-1]["shard"] if cuts else 0)
    for row in reversed(cuts[:-1]):  # one row per shard
        last = F.struct(*[F.lit(row["cut"][c]).cast("long").alias(c) for c in order])
        shard = F.when(key <= last, F.lit(row["shard"])).otherwise(shard)
    return docs.withColumn("shard", shard)
