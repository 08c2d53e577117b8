"""Operators over staged model replies: parsing, combining and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castdesk.functions.sentiment import parse_reply

# Model stages in the order a run performs them.
STAGES = ("section", "article", "headline", "image_query", "sentiment")
# Attempts of the image search loop.
MAX_IMAGE_ATTEMPTS = 4


def parsed_sentiment(replies: DataFrame) -> DataFrame:
    """``(reply_id, podcast, positive, negative, neutral, valid)`` for every
    non-NULL sentiment reply."""
    p = parse_reply("reply")
    return (replies.filter((F.col("task") == "sentiment") & F.col("reply").isNotNull())
            .select("reply_id", "podcast", p.alias("_p"))
            .select("reply_id", "podcast", "_p.positive", "_p.negative", "_p.neutral",
                    "_p.valid"))


def usable(replies: DataFrame) -> DataFrame:
    """Add ``usable``: a non-NULL reply that, for sentiment, also parses."""
    ok = F.col("reply").isNotNull() & (
        (F.col("task") != "sentiment") | parse_reply("reply")["valid"])
    return replies.withColumn("usable", F.coalesce(ok, F.lit(False)))


def latest_reply(replies: DataFrame, task: str, name: str) -> DataFrame:
    """Per podcast the non-NULL reply of ``task`` with the greatest reply_id."""
    best = F.max(F.struct("reply_id", "reply"))
    return (replies.filter((F.col("task") == task) & F.col("reply").isNotNull())
            .groupBy("podcast").agg(best["reply"].alias(name)))


def section_summaries(replies: DataFrame) -> DataFrame:
    """Per ``(podcast, section_no)`` its latest non-NULL summary, or '' when all failed.

    A section whose summary is '' counts as failed."""
    best = F.max(F.when(F.col("reply").isNotNull(), F.struct("reply_id", "reply")))
    return (replies.filter(F.col("task") == "section")
            .groupBy("podcast", "section_no").agg(best["reply"].alias("_r"))
            .select("podcast", "section_no", F.coalesce("_r", F.lit("")).alias("summary"),
                    (F.coalesce("_r", F.lit("")) == "").alias("failed")))


def combine(summaries: DataFrame) -> DataFrame:
    """``(podcast, combined, sections, failed)``: each summary plus one space,
    concatenated in ascending ``section_no``."""
    return summaries.groupBy("podcast").agg(
        F.expr("listagg(concat(summary, ' '), '') WITHIN GROUP (ORDER BY section_no NULLS LAST)")
        .alias("combined"),
        F.count(F.lit(1)).cast("int").alias("sections"),
        F.sum(F.col("failed").cast("int")).cast("int").alias("failed"))


def progress(replies: DataFrame) -> DataFrame:
    """How far each episode's staged run got (see ``staged_progress``).

    One aggregation per podcast: the greatest stage rank with a usable
    reply, row count, first and last reply time, and whether article and
    headline replies exist.
    """
    names = F.array(*[F.lit(s) for s in STAGES])
    rank = F.array_position(names, F.col("task"))
    staged = usable(replies).withColumn("_rank", F.when(F.col("usable") & (rank > 0), rank))
    agg = staged.groupBy("podcast").agg(
        F.max("_rank").alias("_top"),
        F.count(F.lit(1)).alias("replies"),
        F.min("replied_at").alias("first_at"),
        F.max("replied_at").alias("last_at"),
        F.max((F.col("task") == "article") & F.col("reply").isNotNull()).alias("_art"),
        F.max((F.col("task") == "headline") & F.col("reply").isNotNull()).alias("_head"))
    stage = F.when(F.col("_top").isNotNull(), F.element_at(names, F.col("_top").cast("int")))
    return agg.select(
        "podcast", stage.alias("stage"), "replies", "first_at", "last_at",
        F.coalesce((F.col("_top") == len(STAGES)) & F.col("_art") & F.col("_head"),
                    F.lit(False)).alias("complete"))


def error_report(replies: DataFrame) -> DataFrame:
    """Failed calls per ``(podcast, task, error)`` with how many were retried.

    A failure is a NULL reply, or a sentiment reply that does not parse
    (error ``'unparseable sentiment'``).  It counts as retried when a later
    success exists for the same podcast, task, section and attempt; the
    latest success per call slot is aggregated and joined back null-safely
    on the slot.
    """
    slot = ["podcast", "task", "section_no", "attempt"]
    rows = usable(replies)
    last_ok = (rows.filter(F.col("usable")).groupBy(*slot)
               .agg(F.max("reply_id").alias("_last_ok")))
    failed = rows.filter(~F.col("usable"))
    same_slot = None
    for c in slot:
        term = failed[c].eqNullSafe(last_ok[c])
        same_slot = term if same_slot is None else same_slot & term
    marked = (failed.join(last_ok, same_slot, "left")
              .select(*[failed[c] for c in failed.columns], last_ok["_last_ok"])
              .withColumn("error", F.when(F.col("reply").isNull(), F.col("error"))
                          .otherwise(F.lit("unparseable sentiment"))))
    return marked.groupBy("podcast", "task", "error").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.coalesce((F.col("_last_ok") > F.col("reply_id")).cast("bigint"), F.lit(0)))
        .alias("retried"))
