"""Mix sources to target weights by systematic sampling, with SQL functions only.

Each source gets a target amount of words. A document's expected number of
copies is its source's target divided by its source's size. Running through a
source's documents, the expected copies add up, starting at one random offset;
a document is emitted once for each integer that the sum passes. So every
document gets its expected copies rounded down or up, and the source's total
misses its target by little.

The running sum needs each document's position in its source. The documents of
a source are dealt into cells by size and a hash of the id; positions are taken
within a cell, and the cells' counts give each cell its start. No task handles
a whole source. Going through the sizes in order keeps the long documents from
deciding how near the mix comes to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castdesk.llm.staging import stage

#: Documents in a cell, on average, of a source that fills many.
CELL_ROWS = 20_000
#: Size classes for each doubling of a document's words.
CLASSES_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """Number of words, divided by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float,
                   most_copies: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``documents`` and ``target``.

    The sources, by code point with null last, take the weights in turn and
    share ``total_share`` times all words by weight. No target exceeds
    ``most_copies`` times its source's size; the excess goes to the others by
    weight. That is: target = min(cap, level * weight), with the one level at
    which the targets add up. For sources sorted by cap / weight, the level is
    the greatest of (budget - caps so far) / (weights not yet capped).
    """
    if not 0 <= total_share <= most_copies or min(weights) <= 0:
        raise ValueError("weights must be positive and total_share within 0 and most_copies")
    every = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (number % len(weights) + 1).cast("int"))
    capped = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = capped.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(capped.rowsBetween(Window.currentRow,
                                                       Window.unboundedFollowing)))
    return (sources.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(total_share)))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", "documents",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
             most_copies: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. The result adds
    ``source_size``, ``target`` and ``copies``. Reruns agree. Documents without
    words take part but add nothing; repeated rows are documents of their own.
    """
    sizes = stage(sizes.select("doc_id", "source", "size"), "mix-sizes")
    sources = stage(source_targets(sizes, weights, total_share, most_copies), "mix-sources")
    # SQL joins drop null keys, so null is spelled as a key of its own
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    sources = sources.withColumn("_key", key).drop("source")
    cells = (1 + F.floor(F.col("documents") / CELL_ROWS)).cast("long")
    placed = (sizes.withColumn("_key", key).join(sources, "_key")
              .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING))
              .withColumn("_cell", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), cells)))
    cell = ["_key", "_class", "_cell"]
    before = (Window.partitionBy("_key").orderBy("_class", "_cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
              .select(*cell, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "doc_id"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    position = F.col("_start") + F.col("_row")
    passed = F.floor(position * each + offset) - F.floor((position - 1) * each + offset)
    return (placed.withColumn("_row", within).join(starts, cell)
            .withColumn("copies", passed.cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as the mix takes it.

    Rows are matched to the plan by id, text and source. Rows that are equal in
    all three, with an id or without, share the copies planned for them: each takes
    its equal part rounded down, and a random draw deals out the rest.
    """
    # the draw is made as the rows are read, so a task that runs again repeats it
    keyed = docs.select(F.xxhash64("doc_id", "text", "source").alias("key"),
                        F.rand(29).alias("draw"), F.struct("*").alias("row"))
    plan = plan_mix(keyed.select(F.col("key").alias("doc_id"), "row.source",
                                 word_count(F.col("row.text")).alias("size")), **options)
    shares = (plan.groupBy(F.col("doc_id").alias("key"))
              .agg((F.sum("copies") / F.count(F.lit(1))).alias("share")).filter("share > 0"))
    copies = F.floor("share") + (F.col("draw") < F.col("share") - F.floor("share")).cast("int")
    return (keyed.join(shares, "key").withColumn("copies", copies).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
