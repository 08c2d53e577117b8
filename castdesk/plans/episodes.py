"""Episode listings and lookups: work lists, progress marker, programs.

All lists are computed for every episode at once.  Numbered lists get their
``position`` from a distributed global sort (see ``operators.ordering``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castdesk.functions.text import key_date
from castdesk.operators import episodes as ops
from castdesk.plans.sql import DONE_CTE, EPISODES_CTE
from castdesk.sources.tables import Tables

log = logging.getLogger(__name__)
DEFAULT_SINCE = ops.DEFAULT_SINCE


def load_podcasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated episode table, one row per key, with the key's row count.

    Fails when a required column is missing or has another type; keys that
    occur more than once carry ``repeats > 1`` (and are logged when asked).
    """
    rows = ops.latest_episode_rows(Tables(spark, tables_dir).podcasts)
    if log.isEnabledFor(logging.INFO):
        repeated = rows.filter(F.col("repeats") > 1).count()
        log.info("podcasts: %d keys occur more than once", repeated)
    return rows


LOAD_PODCASTS_SQL = f"""
WITH {EPISODES_CTE.strip()},
n AS (SELECT podcast, count(*) AS repeats FROM podcasts GROUP BY podcast)
SELECT ep.podcast, ep.program, ep.date, n.repeats FROM ep JOIN n USING (podcast)
"""


def episodes_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every episode newest first: the redo run's list before its date cutoff."""
    return ops.numbered_newest_first(ops.episodes(Tables(spark, tables_dir).podcasts))


EPISODES_BY_DATE_SQL = f"""
WITH {EPISODES_CTE.strip()}
SELECT podcast, program, date,
       CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, podcast DESC) AS INTEGER) AS position
FROM ep
"""


def pending_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes without a finished article, newest first, no date cutoff."""
    t = Tables(spark, tables_dir)
    return ops.numbered_newest_first(ops.not_done(ops.episodes(t.podcasts), t.articles))


PENDING_EPISODES_SQL = f"""
WITH {EPISODES_CTE.strip()}, {DONE_CTE.strip()}
SELECT podcast, program, date,
       CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, podcast DESC) AS INTEGER) AS position
FROM ep WHERE podcast NOT IN (SELECT podcast FROM done)
"""


def recent_episodes(spark: SparkSession, tables_dir: str,
                    since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Work list of a normal run: recent episodes still needing an article."""
    t = Tables(spark, tables_dir)
    return ops.numbered_newest_first(ops.recent_pending(t.podcasts, t.articles, since))


RECENT_EPISODES_SQL = f"""
WITH {EPISODES_CTE.strip()}, {DONE_CTE.strip()}
SELECT podcast, program, date,
       CAST(row_number() OVER (ORDER BY date DESC, podcast DESC) AS INTEGER) AS position
FROM ep WHERE date > DATE '2024-02-16' AND podcast NOT IN (SELECT podcast FROM done)
"""


def redo_worklist(spark: SparkSession, tables_dir: str,
                  since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Work list of a redo run: every recent episode, finished or not."""
    eps = ops.recent_episodes(Tables(spark, tables_dir).podcasts, since)
    return ops.numbered_newest_first(eps)


REDO_WORKLIST_SQL = f"""
WITH {EPISODES_CTE.strip()}
SELECT podcast, program, date,
       CAST(row_number() OVER (ORDER BY date DESC, podcast DESC) AS INTEGER) AS position
FROM ep WHERE date > DATE '2024-02-16'
"""


def pending_count(spark: SparkSession, tables_dir: str,
                  since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Number of episodes the next normal run processes, and a redo run would."""
    t = Tables(spark, tables_dir)
    recent = ops.recent_episodes(t.podcasts, since)
    done = ops.done_episodes(t.articles).select("podcast", F.lit(True).alias("_done"))
    return (recent.join(done, "podcast", "left")
            .agg(F.count(F.when(F.col("_done").isNull(), F.lit(1))).alias("pending"),
                 F.count(F.lit(1)).alias("redo_pending")))


PENDING_COUNT_SQL = f"""
WITH {EPISODES_CTE.strip()}, {DONE_CTE.strip()}
SELECT count(*) FILTER (WHERE podcast NOT IN (SELECT podcast FROM done)) AS pending,
       count(*) AS redo_pending
FROM ep WHERE date > DATE '2024-02-16'
"""


def completed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes whose article is finished, with their least non-NULL headline."""
    return ops.done_episodes(Tables(spark, tables_dir).articles)


COMPLETED_ARTICLES_SQL = """
SELECT podcast, min(headline) AS headline FROM articles
WHERE headline IS NOT NULL GROUP BY podcast
"""


def episode_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Program key and display name of every episode whose program is known."""
    t = Tables(spark, tables_dir)
    return ops.episode_programs(ops.episodes(t.podcasts), t.programs) \
        .select("podcast", "program", "name")


EPISODE_PROGRAM_SQL = f"""
WITH {EPISODES_CTE.strip()}
SELECT ep.podcast, ep.program, programs.name FROM ep JOIN programs USING (program)
"""


def episode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label stored with each article: program name plus the key's date part."""
    t = Tables(spark, tables_dir)
    return ops.episode_labels(ops.episodes(t.podcasts), t.programs)


EPISODE_LABEL_SQL = f"""
WITH {EPISODES_CTE.strip()}
SELECT ep.podcast,
       p.name || ' ' || CASE WHEN strpos(ep.podcast, '_') > 0
                             THEN substr(ep.podcast, strpos(ep.podcast, '_') + 1)
                             ELSE ep.podcast END AS episode
FROM ep LEFT JOIN programs p USING (program)
"""


def newest_per_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each program's latest episode by air date, with or without an article."""
    return ops.newest_per_program(ops.episodes(Tables(spark, tables_dir).podcasts))


NEWEST_PER_PROGRAM_SQL = f"""
WITH {EPISODES_CTE.strip()}
SELECT program, podcast, date FROM (
  SELECT program, podcast, date,
         row_number() OVER (PARTITION BY program ORDER BY date DESC NULLS LAST, podcast DESC) AS rn
  FROM ep) WHERE rn = 1
"""


def summary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored full summary of every episode, NULL where none is stored."""
    t = Tables(spark, tables_dir)
    sums = (t.podcastsummaries
            .filter((F.col("type") == "full_summary") & F.col("text").isNotNull())
            .groupBy("podcast").agg(F.min("text").alias("summary")))
    return (ops.episodes(t.podcasts).select("podcast").join(sums, "podcast", "left")
            .select("podcast", "summary", F.col("summary").isNotNull().alias("has_summary")))


SUMMARY_LOOKUP_SQL = f"""
WITH {EPISODES_CTE.strip()},
s AS (SELECT podcast, min(text) AS summary FROM podcastsummaries
      WHERE type = 'full_summary' AND text IS NOT NULL GROUP BY podcast)
SELECT ep.podcast, s.summary, s.summary IS NOT NULL AS has_summary
FROM ep LEFT JOIN s USING (podcast)
"""


def article_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored article of every episode (its least row), or NULLs when none."""
    t = Tables(spark, tables_dir)
    least = ops.least_article_rows(t.articles)
    return (ops.episodes(t.podcasts).select("podcast").join(least, "podcast", "left")
            .select("podcast", "article", "headline", "image", "episode"))


ARTICLE_LOOKUP_SQL = f"""
WITH {EPISODES_CTE.strip()},
a AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY podcast
          ORDER BY headline NULLS FIRST, article NULLS FIRST, image NULLS FIRST,
                   episode NULLS FIRST) AS rn FROM articles) WHERE rn = 1)
SELECT ep.podcast, a.article, a.headline, a.image, a.episode
FROM ep LEFT JOIN a USING (podcast)
"""


def missing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes with a stored article text but no usable stored image, newest first."""
    t = Tables(spark, tables_dir)
    sums = t.podcastsummaries
    with_article = sums.filter(F.col("type") == "article").select("podcast")
    with_image = sums.filter((F.col("type") == "image") & (F.col("text") != "")).select("podcast")
    eps = (ops.episodes(t.podcasts)
           .join(with_article, "podcast", "left_semi")
           .join(with_image, "podcast", "left_anti"))
    return ops.numbered_newest_first(eps.select("podcast", "date"))


MISSING_IMAGES_SQL = f"""
WITH {EPISODES_CTE.strip()}
SELECT podcast, date,
       CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, podcast DESC) AS INTEGER) AS position
FROM ep
WHERE EXISTS (SELECT 1 FROM podcastsummaries s WHERE s.podcast = ep.podcast AND s.type = 'article')
  AND NOT EXISTS (SELECT 1 FROM podcastsummaries s
                  WHERE s.podcast = ep.podcast AND s.type = 'image' AND s.text <> '')
"""


def programs_without_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programs listed in programs that have no episode rows."""
    t = Tables(spark, tables_dir)
    return t.programs.join(t.podcasts.select("program"), "program", "left_anti")


PROGRAMS_WITHOUT_EPISODES_SQL = """
SELECT program, name FROM programs p
WHERE NOT EXISTS (SELECT 1 FROM podcasts e WHERE e.program = p.program)
"""


def unknown_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Program values of episodes that have no programs row."""
    t = Tables(spark, tables_dir)
    return (t.podcasts.join(t.programs.select("program"), "program", "left_anti")
            .groupBy("program").agg(F.countDistinct("podcast").alias("episodes")))


UNKNOWN_PROGRAMS_SQL = """
SELECT program, count(DISTINCT podcast) AS episodes FROM podcasts e
WHERE NOT EXISTS (SELECT 1 FROM programs p WHERE p.program = e.program)
GROUP BY program
"""


def key_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode rows whose air date disagrees with the date inside the key."""
    rows = Tables(spark, tables_dir).podcasts.distinct()
    checked = rows.select("podcast", "date", key_date("podcast").alias("key_date"))
    return (checked.filter(F.col("date").isNull() | F.col("key_date").isNull()
                           | (F.col("date") != F.col("key_date")))
            .select("podcast", "date", "key_date",
                    F.datediff("date", "key_date").cast("int").alias("days")))


KEY_DATE_MISMATCH_SQL = """
WITH r AS (SELECT DISTINCT podcast, program, date FROM podcasts),
k AS (SELECT podcast, date,
             CASE WHEN regexp_matches(split_part(podcast, '_', -1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN try_strptime(split_part(podcast, '_', -1), '%Y-%m-%d')::DATE END AS key_date
      FROM r)
SELECT podcast, date, key_date, CAST(date - key_date AS INTEGER) AS days FROM k
WHERE date IS NULL OR key_date IS NULL OR date <> key_date
"""


def stale_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programs whose stored newest row no longer names their latest episode."""
    t = Tables(spark, tables_dir)
    latest = ops.newest_per_program(ops.episodes(t.podcasts)) \
        .select("program", F.col("podcast").alias("latest"))
    stored = t.newest.select("program", F.col("podcast").alias("stored"))
    both = latest.join(stored, "program", "full_outer")
    return (both.filter(~F.col("stored").eqNullSafe(F.col("latest")))
            .select("program", "stored", "latest"))


STALE_NEWEST_SQL = f"""
WITH {EPISODES_CTE.strip()},
l AS (SELECT program, podcast AS latest FROM (
        SELECT program, podcast, row_number() OVER (PARTITION BY program
               ORDER BY date DESC NULLS LAST, podcast DESC) AS rn FROM ep) WHERE rn = 1)
SELECT coalesce(l.program, n.program) AS program, n.podcast AS stored, l.latest
FROM l FULL OUTER JOIN newest n ON l.program = n.program
WHERE n.podcast IS DISTINCT FROM l.latest
"""
