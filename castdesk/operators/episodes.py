"""Episode operators: deduplicated episodes, progress marker and work lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castdesk.functions.text import episode_label
from castdesk.operators.ordering import with_position

# Normal runs process episodes aired strictly after this date.
DEFAULT_SINCE = dt.date(2024, 2, 16)



def newest_first() -> list:
    """Sort order of episode lists: date descending with NULL last, then key descending."""
    return [F.col("date").desc_nulls_last(), F.col("podcast").desc()]


def latest_episode_rows(podcasts: DataFrame) -> DataFrame:
    """One row per episode key: ``(podcast, program, date, repeats)``.

    A repeated key keeps its row with the greatest date (NULL lowest), then
    the greatest program (NULL lowest).  One partial-then-final aggregation:
    a hot key is combined map-side before the shuffle.
    """
    best = F.max(F.struct("date", "program"))
    return (podcasts.groupBy("podcast")
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("repeats"))
            .select("podcast", F.col("_best.program").alias("program"),
                    F.col("_best.date").alias("date"), "repeats"))


def episodes(podcasts: DataFrame) -> DataFrame:
    """Deduplicated episodes ``(podcast, program, date)``."""
    return latest_episode_rows(podcasts).drop("repeats")


def done_episodes(articles: DataFrame) -> DataFrame:
    """Keys marked done: an article row with a non-NULL headline exists.

    An empty or blank headline still counts as done.  Returns ``(podcast,
    headline)`` with the least non-NULL headline by code point.
    """
    return (articles.filter(F.col("headline").isNotNull())
            .groupBy("podcast").agg(F.min("headline").alias("headline")))


def not_done(eps: DataFrame, articles: DataFrame) -> DataFrame:
    """Episodes without a finished article (left anti join on the key)."""
    return eps.join(done_episodes(articles).select("podcast"), "podcast", "left_anti")


def aired_after(eps: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Episodes aired strictly after ``since``; NULL dates drop out."""
    return eps.filter(F.col("date") > F.lit(since))


def recent_episodes(podcasts: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Deduplicated episodes aired strictly after ``since``.

    The cutoff is applied to the raw rows before deduplication, so it reaches
    the Parquet scan.  This is exact: a key's greatest date is after
    ``since`` exactly when one of its rows is, and the rows that tie for
    that greatest date all pass the filter.
    """
    return episodes(podcasts.filter(F.col("date") > F.lit(since)))


def recent_pending(podcasts: DataFrame, articles: DataFrame,
                   since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Work list of a normal run, unnumbered: recent episodes not yet done."""
    return not_done(recent_episodes(podcasts, since), articles)


def numbered_newest_first(eps: DataFrame) -> DataFrame:
    """Add ``position``: date descending with NULL last, then podcast descending."""
    return with_position(eps, newest_first())


def episode_programs(eps: DataFrame, programs: DataFrame) -> DataFrame:
    """Episodes of known programs with the program's display name (inner join).

    ``programs`` is a dimension table: Catalyst broadcasts it when its
    estimated size is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    return eps.join(programs.select("program", "name"), "program", "inner")


def episode_labels(eps: DataFrame, programs: DataFrame) -> DataFrame:
    """``(podcast, episode)`` for every episode; NULL label when the program
    or its name is unknown."""
    named = eps.join(programs.select("program", "name"), "program", "left")
    return named.select("podcast", episode_label("name", "podcast").alias("episode"))


def newest_per_program(eps: DataFrame) -> DataFrame:
    """Each program's latest episode: greatest date, NULL dates last, ties by
    greatest key.  One aggregation per program; partial aggregation keeps a
    large program cheap."""
    best = F.max(F.struct(F.col("date").isNotNull().alias("dated"), "date", "podcast"))
    return (eps.groupBy("program").agg(best.alias("_b"))
            .select("program", F.col("_b.podcast").alias("podcast"),
                    F.col("_b.date").alias("date")))


def least_article_rows(articles: DataFrame) -> DataFrame:
    """Per podcast the least article row by (headline, article, image, episode),
    NULL lowest."""
    least = F.min(F.struct("headline", "article", "image", "episode"))
    return (articles.groupBy("podcast").agg(least.alias("_a"))
            .select("podcast", "_a.headline", "_a.article", "_a.image", "_a.episode"))


def article_flags(articles: DataFrame) -> DataFrame:
    """Per podcast: ``done`` (non-NULL headline) and ``has_image`` (non-empty image)."""
    return articles.groupBy("podcast").agg(
        F.max(F.col("headline").isNotNull()).alias("done"),
        F.max(F.coalesce(F.col("image") != "", F.lit(False))).alias("has_image"))


def count_rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: number of rows sharing ``key``.

    Counted by a partial aggregation and joined back on the key, so a key
    holding a large share of the rows is split by AQE's skew-join handling
    instead of landing in one window partition.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, df[key].eqNullSafe(counts[key]), "inner").drop(counts[key])
