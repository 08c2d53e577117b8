"""Transcript operators: current segments, assembly, sections and budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castdesk.functions import text as tx
from castdesk.sources.store import checkpoint_dir

# Total characters requested from the section summaries of one episode.
SUMMARY_TOTAL = 3000
# Segments are first joined in blocks of consecutive ids, then blocks are
# joined per episode: a hot episode's final merge handles one value per
# block instead of one per segment.
ASSEMBLY_BLOCK = 4096
# An episode is a rerun if it shares at least this part of its visible segments
# with one earlier episode.
RERUN_SHARE = 0.5
# Up to this many episode keys are sent to every task that reads segments.
SENT_KEYS = 50_000
# Parts that an episode's segments are dealt into where they meet more keys than that.
EPISODE_PARTS = 16


def segments_of(transcripts: DataFrame, keys: DataFrame, sent_keys: int = SENT_KEYS,
                short: bool = False) -> DataFrame:
    """Segment rows of the episodes in ``keys`` (column ``podcast``).

    Many keys meet the segments by episode and part, so no task gets all of a long
    episode. Where all episodes are known to be ``short``, they meet by episode, so
    that what follows finds each episode in one task. Only the keys are held in memory;
    the texts pass by unsorted.
    """
    keys = keys.select("podcast").distinct()
    if keys.limit(sent_keys + 1).count() <= sent_keys:
        return transcripts.join(F.broadcast(keys), "podcast", "left_semi")
    if short:
        return transcripts.join(keys.hint("shuffle_hash"), "podcast", "left_semi")
    parts = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(EPISODE_PARTS - 1))))
    part = F.pmod(F.xxhash64("id"), F.lit(EPISODE_PARTS)).cast("int")
    return (transcripts.withColumn("_part", part)
            .join(parts.hint("shuffle_hash"), ["podcast", "_part"], "left_semi")
            .select(*transcripts.columns))


def current_segment_rows(transcripts: DataFrame) -> DataFrame:
    """Per ``(podcast, id)`` the row with the latest ``ingested_at``.

    Returns ``(podcast, id, text_en, ingested_at, deliveries)``; ``text_en``
    may be NULL (the latest delivery had no text).  Exact repeats are equal
    in every column, so which copy wins does not matter.
    """
    latest = F.max(F.struct("ingested_at", "text_en"))
    return (transcripts.groupBy("podcast", "id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("deliveries"))
            .select("podcast", "id", F.col("_l.text_en").alias("text_en"),
                    F.col("_l.ingested_at").alias("ingested_at"), "deliveries"))


def current_segments(transcripts: DataFrame) -> DataFrame:
    """Usable segments ``(podcast, id, text_en)``: current text not NULL."""
    return (current_segment_rows(transcripts)
            .filter(F.col("text_en").isNotNull())
            .select("podcast", "id", "text_en"))


def assemble(segments: DataFrame, block: int = ASSEMBLY_BLOCK) -> DataFrame:
    """``(podcast, transcript, segments)``: texts joined by one space in id order.

    Two ordered aggregations: first per ``(podcast, id div block)``, then per
    podcast over the block strings.  Both state their order explicitly, so
    the result does not depend on input order or partitioning.  Nothing is
    trimmed; empty texts still add their separator.
    """
    blocks = (segments.withColumn("_blk", F.floor(F.col("id") / F.lit(block)))
              .groupBy("podcast", "_blk")
              .agg(F.expr("listagg(text_en, ' ') WITHIN GROUP (ORDER BY id)").alias("_t"),
                   F.count(F.lit(1)).alias("_n")))
    return (blocks.groupBy("podcast")
            .agg(F.expr("listagg(_t, ' ') WITHIN GROUP (ORDER BY _blk)").alias("transcript"),
                 F.sum("_n").alias("segments")))


def id_block(block: int = ASSEMBLY_BLOCK) -> Column:
    """Number of the block that a segment's id is in; without an id, one before all others."""
    return F.coalesce(F.floor(F.col("id") / F.lit(block)), F.lit(-1 << 63))


def current_blocks(transcripts: DataFrame, block: int = ASSEMBLY_BLOCK, short: bool = False) -> DataFrame:
    """``(podcast, _blk, _t, _n)``: current texts joined per block of ids, and their number.

    The id block is a function of the id, so deduplicating per
    ``(podcast, block, id)`` equals deduplicating per ``(podcast, id)``.  After
    one hash repartition on ``(podcast, block)`` both the deduplication and
    the block concatenation find their groups in place.  ``short`` episodes, which
    have few blocks, are dealt whole.  Segments without an id have a block of their own
    before all others.
    """
    dealt_by = ["podcast"] if short else ["podcast", "_blk"]
    latest = F.max(F.struct("ingested_at", "text_en"))
    current = (transcripts.withColumn("_blk", id_block(block))
               .repartition(*dealt_by)
               .groupBy("podcast", "_blk", "id").agg(latest["text_en"].alias("text_en"))
               .filter(F.col("text_en").isNotNull()))
    return current.groupBy("podcast", "_blk").agg(
        F.expr("listagg(text_en, ' ') WITHIN GROUP (ORDER BY id)").alias("_t"),
        F.count(F.lit(1)).alias("_n"))


def assemble_current(transcripts: DataFrame, block: int = ASSEMBLY_BLOCK) -> DataFrame:
    """``assemble(current_segments(transcripts))`` with one shuffle fewer.

    Only the per-block strings are shuffled again for the final per-episode join.
    """
    return (current_blocks(transcripts, block).groupBy("podcast")
            .agg(F.expr("listagg(_t, ' ') WITHIN GROUP (ORDER BY _blk)").alias("transcript"),
                 F.sum("_n").alias("segments")))


def split_sections(transcripts: DataFrame, limit: int = tx.SECTION_LIMIT,
                   total: int = SUMMARY_TOTAL) -> DataFrame:
    """``(podcast, section_no, section, chars, sections, budget)``, one row per section.

    ``sections`` is the episode's section count (an empty last section
    included) and ``budget`` is ``total div sections``.  The count comes from
    the array size before exploding, so no window or shuffle is needed.  A NULL
    transcript has no sections.
    """
    cut = (transcripts.filter(F.col("transcript").isNotNull())
           .select("podcast", tx.sections("transcript", limit).alias("_s"))
           .select("podcast", F.size("_s").cast("int").alias("sections"), "_s"))
    # Every text has a section. Without "outer", Spark would look for empty lists first, and
    # cut each text twice.
    return (cut.select("podcast", "sections", F.posexplode_outer("_s").alias("_pos", "section"))
            .select("podcast", (F.col("_pos") + 1).cast("int").alias("section_no"),
                    "section", F.length("section").cast("int").alias("chars"), "sections",
                    F.expr(f"{int(total)} div sections").cast("int").alias("budget")))


def comparable_text(col: str | Column) -> Column:
    """Lower-case letters and digits of a text, words joined by one space.

    Copies of a segment differ in punctuation, emoji and spacing; this form
    ignores all of them.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))


def segment_prints(segments: DataFrame) -> DataFrame:
    """``(podcast, fingerprint)`` of every different segment with visible text.

    The fingerprint is the first half of the SHA-256 digest of the comparable text: 128
    bits tell all segments apart, and digests make up most of what is shuffled.
    """
    return (segments.select("podcast", comparable_text("text_en").alias("_norm"))
            .filter(F.col("_norm") != "")
            .select("podcast", F.unhex(F.substring(F.sha2("_norm", 256), 1, 32)).alias("fingerprint")).distinct())


def rerun_originals(prints: DataFrame, min_share: float = RERUN_SHARE,
                    originals: DataFrame | None = None) -> DataFrame:
    """Per rerun episode the earlier episode that holds most of its segments.

    Episodes are ordered by the air date in their key (NULL last), then key. An
    episode is a rerun if a single earlier one holds at least ``min_share`` of
    its fingerprints; of several that hold equally many, the earliest is its
    original. With ``originals``, only the episodes in its column ``podcast``
    can be one.

    An episode that holds enough of another's fingerprints holds at least one of
    the rarest, if so many are taken that the rest alone would be too few. So
    only episodes that share one of these are compared, and those in full. Of
    episodes with equal fingerprints only the earliest is compared with others.

    Returns ``(podcast, air_date, original, original_date, shared_segments,
    segments, share)``.
    """
    checkpoint_dir(prints.sparkSession)
    air = F.try_to_date(F.substring("podcast", -10, 10), "yyyy-MM-dd")
    # read several times below, so the transcripts are deduplicated only once
    ordered = (prints.withColumn("_o", F.struct(air.isNull().alias("n"), air.alias("d"),
                                                F.col("podcast").alias("p")))
               .checkpoint(eager=True))
    sizes = ordered.groupBy("podcast").agg(F.count(F.lit(1)).alias("segments"))
    able = ordered if originals is None else ordered.join(
        originals.select("podcast").distinct(), "podcast", "left_semi")
    earliest = (able.groupBy("_o").agg(F.sha2(F.array_join(F.array_sort(F.collect_list(
        F.hex("fingerprint"))), ""), 256).alias("_all"))
        .groupBy("_all").agg(F.min("_o").alias("_h")).select("_h"))
    theirs = able.select(F.col("_o").alias("_h"), "fingerprint").join(earliest, "_h", "left_semi")
    holders = theirs.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_n"))
    rarest = Window.partitionBy("podcast").orderBy(F.coalesce("_n", F.lit(0)), "fingerprint")
    telling = (ordered.join(holders, "fingerprint", "left").join(sizes, "podcast")
               .withColumn("_left", F.col("segments") - F.row_number().over(rarest) + 1)
               .filter((F.col("_left") / F.col("segments") >= min_share) & F.col("_n").isNotNull()))
    candidates = (telling.select("podcast", "_o", "fingerprint").join(theirs, "fingerprint")
                  .filter(F.col("_h") < F.col("_o")).select("podcast", "_h").distinct())
    shared = (ordered.join(candidates, "podcast").join(theirs, ["_h", "fingerprint"])
              .groupBy("podcast", "_o", "_h").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("podcast", "_o").agg(F.min(F.struct((-F.col("_n")).alias("_less"), "_h")).alias("_b"))
              .select("podcast", F.col("_o.d").alias("air_date"), F.col("_b._h").alias("_h"),
                      (-F.col("_b._less")).alias("shared_segments")))
    return (shared.join(sizes, "podcast")
            .withColumn("share", F.col("shared_segments") / F.col("segments"))
            .filter(F.col("share") >= min_share)
            .select("podcast", "air_date", F.col("_h.p").alias("original"),
                    F.col("_h.d").alias("original_date"), "shared_segments", "segments", "share"))
