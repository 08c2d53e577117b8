"""Transcript jobs: ingestion, assembly, sections, budgets and size metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castdesk.functions.text import SECTION_LIMIT, episode_label, sections, word_count
from castdesk.operators import episodes as eps_ops
from castdesk.operators import transcripts as ops
from castdesk.operators.sections import cut_transcripts
from castdesk.plans.sql import (ASSEMBLED_CTE, DONE_CTE, EPISODES_CTE, SECTIONS_CTE,
                                SEGMENTS_CTE)
from castdesk.sources.segments import episode_rows, input_mark, mark_current, write_segments
from castdesk.sources.store import TableStore, checkpoint_dir, lasting_root, new_run_root
from castdesk.sources.tables import Tables

DEFAULT_SINCE = eps_ops.DEFAULT_SINCE


def _assembled(t: Tables) -> DataFrame:
    return ops.assemble_current(t.transcripts)


def assemble_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's current segments joined into one text in id order."""
    return _assembled(Tables(spark, tables_dir))


ASSEMBLE_TRANSCRIPTS_SQL = f"""
WITH {ASSEMBLED_CTE.strip()}
SELECT podcast, transcript, segments FROM asm
"""


def split_sections(spark: SparkSession, tables_dir: str,
                   limit: int = SECTION_LIMIT) -> DataFrame:
    """Every assembled transcript cut into sections ending at a full stop."""
    return (cut_transcripts(Tables(spark, tables_dir).transcripts, limit)
            .select("podcast", "section_no", "section", "chars"))


SPLIT_SECTIONS_SQL = f"""
WITH {SECTIONS_CTE.strip()}
SELECT podcast, section_no, section, chars FROM sec
"""


def section_budget(spark: SparkSession, tables_dir: str,
                   total: int = ops.SUMMARY_TOTAL) -> DataFrame:
    """Summary length target of each section: ``total div sections``."""
    return (ops.split_sections(_assembled(Tables(spark, tables_dir)), total=total)
            .select("podcast", "section_no", "sections", "budget"))


SECTION_BUDGET_SQL = f"""
WITH {SECTIONS_CTE.strip()}
SELECT podcast, section_no, sections, budget FROM sec
"""


def worklist_sections(t: Tables, since: dt.date = DEFAULT_SINCE,
                      limit: int = SECTION_LIMIT,
                      total: int = ops.SUMMARY_TOTAL) -> DataFrame:
    """Sections of the recent pending episodes with a program and a transcript.

    Returns ``(podcast, episode, section_no, section, chars, sections,
    budget)``.  Segments are semi-joined to the work list before assembly,
    so only pending transcripts are cut.
    """
    work = eps_ops.episode_programs(eps_ops.recent_pending(t.podcasts, t.articles, since),
                                    t.programs)
    labels = work.select("podcast", episode_label("name", "podcast").alias("episode"))
    cut = cut_transcripts(t.transcripts, limit, total, episodes=work)
    return cut.join(labels, "podcast")


def section_worklist(spark: SparkSession, tables_dir: str,
                     since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Sections and budgets the summarising model receives in the next run."""
    return (worklist_sections(Tables(spark, tables_dir), since)
            .select("podcast", "episode", "section_no", "section", "budget"))


_WORK_CTE = f"""{EPISODES_CTE.strip()}, {DONE_CTE.strip()},
work AS (SELECT ep.podcast, p.name FROM ep JOIN programs p USING (program)
         WHERE ep.date > DATE '2024-02-16' AND ep.podcast NOT IN (SELECT podcast FROM done)),
{SECTIONS_CTE.strip()}"""

SECTION_WORKLIST_SQL = f"""
WITH {_WORK_CTE}
SELECT sec.podcast,
       work.name || ' ' || CASE WHEN strpos(sec.podcast, '_') > 0
                                THEN substr(sec.podcast, strpos(sec.podcast, '_') + 1)
                                ELSE sec.podcast END AS episode,
       section_no, section, budget
FROM sec JOIN work USING (podcast)
"""


def model_call_estimate(spark: SparkSession, tables_dir: str,
                        since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Model calls the next normal run needs per pending episode.

    Empty sections need no call; article, headline, one image query and
    sentiment add four; up to three further image attempts bound the rest.
    """
    secs = worklist_sections(Tables(spark, tables_dir), since)
    per = secs.groupBy("podcast").agg(
        F.count(F.lit(1)).cast("int").alias("sections"),
        F.count(F.when(F.col("chars") == 0, F.lit(1))).cast("int").alias("empty_sections"))
    min_calls = F.col("sections") - F.col("empty_sections") + 4
    return per.select("podcast", "sections", "empty_sections",
                      min_calls.cast("int").alias("min_calls"),
                      (min_calls + 3).cast("int").alias("max_calls"))


MODEL_CALL_ESTIMATE_SQL = f"""
WITH {_WORK_CTE},
per AS (SELECT podcast, CAST(count(*) AS INTEGER) AS sections,
               CAST(count(*) FILTER (WHERE chars = 0) AS INTEGER) AS empty_sections
        FROM sec JOIN work USING (podcast) GROUP BY podcast)
SELECT podcast, sections, empty_sections,
       CAST(sections - empty_sections + 4 AS INTEGER) AS min_calls,
       CAST(sections - empty_sections + 7 AS INTEGER) AS max_calls
FROM per
"""


def episode_segments(spark: SparkSession, tables_dir: str,
                     since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Current transcript segments of the recent pending episodes."""
    t = Tables(spark, tables_dir)
    keys = eps_ops.recent_pending(t.podcasts, t.articles, since).select("podcast")
    return ops.current_segments(episode_rows(spark, tables_dir, t.transcripts, keys))


EPISODE_SEGMENTS_SQL = f"""
WITH {EPISODES_CTE.strip()}, {DONE_CTE.strip()}, {SEGMENTS_CTE.strip()}
SELECT podcast, id, text_en FROM seg
WHERE podcast IN (SELECT podcast FROM ep WHERE date > DATE '2024-02-16'
                  AND podcast NOT IN (SELECT podcast FROM done))
"""


def text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-episode size metrics of transcripts, sections and stored articles."""
    t = Tables(spark, tables_dir)
    cut = _assembled(t).select("podcast", word_count("transcript").alias("words"),
                               F.length("transcript").cast("bigint").alias("chars"),
                               F.transform(sections("transcript"), F.length).alias("_lengths"))
    art = eps_ops.least_article_rows(t.articles).select(
        "podcast", F.length("article").cast("int").alias("article_chars"),
        F.length("headline").cast("int").alias("headline_chars"))
    return (cut.join(art, "podcast", "left")
            .select("podcast", "words", "chars", F.size("_lengths").alias("sections"),
                    F.array_min("_lengths").alias("min_section_chars"),
                    F.array_max("_lengths").alias("max_section_chars"),
                    "article_chars", "headline_chars"))


TEXT_STATS_SQL = f"""
WITH {SECTIONS_CTE.strip()},
a AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY podcast
          ORDER BY headline NULLS FIRST, article NULLS FIRST, image NULLS FIRST,
                   episode NULLS FIRST) AS rn FROM articles) WHERE rn = 1),
s AS (SELECT podcast, CAST(count(*) AS INTEGER) AS sections,
             CAST(min(chars) AS INTEGER) AS min_section_chars,
             CAST(max(chars) AS INTEGER) AS max_section_chars FROM sec GROUP BY podcast)
SELECT asm.podcast,
       CAST(length(transcript) - length(replace(transcript, ' ', '')) + 1 AS BIGINT) AS words,
       CAST(length(transcript) AS BIGINT) AS chars,
       s.sections, s.min_section_chars, s.max_section_chars,
       CAST(length(a.article) AS INTEGER) AS article_chars,
       CAST(length(a.headline) AS INTEGER) AS headline_chars
FROM asm JOIN s USING (podcast) LEFT JOIN a USING (podcast)
"""


# Quantiles reported for section lengths.
SECTION_QUANTILES = (0.5, 0.9, 0.99, 1.0)


def section_length_quantiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate section-length quantiles over all transcripts.

    One aggregation: a mergeable quantile sketch (rank error about
    ``n / accuracy``) for the inner quantiles, the exact maximum for 1.0 and
    the exact count.
    """
    secs = ops.split_sections(_assembled(Tables(spark, tables_dir)))
    inner = [q for q in SECTION_QUANTILES if q < 1.0]
    agg = secs.agg(F.percentile_approx("chars", inner, accuracy).alias("_q"),
                   F.max("chars").alias("_max"), F.count(F.lit(1)).alias("sections"))
    rows = F.array(*[F.struct(F.lit(q).alias("q"), F.col("_q")[i].alias("chars"))
                     for i, q in enumerate(inner)],
                   F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("chars")))
    return (agg.select(F.explode(rows).alias("_r"), "sections")
            .select(F.col("_r.q").cast("double").alias("q"),
                    F.col("_r.chars").cast("int").alias("chars"), "sections"))


def blank_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes whose transcript is missing or only white space."""
    t = Tables(spark, tables_dir)
    visible = ops.current_segments(t.transcripts).groupBy("podcast").agg(
        F.max(F.col("text_en").rlike(r"\S")).alias("_visible"))
    eps = eps_ops.episodes(t.podcasts).select("podcast")
    return (eps.join(visible, "podcast", "left")
            .filter(~F.coalesce("_visible", F.lit(False)))
            .select("podcast", F.when(F.col("_visible").isNull(), F.lit("no_segments"))
                    .otherwise(F.lit("blank_text")).alias("reason")))


BLANK_EPISODES_SQL = f"""
WITH {EPISODES_CTE.strip()}, {ASSEMBLED_CTE.strip()}
SELECT ep.podcast,
       CASE WHEN asm.transcript IS NULL THEN 'no_segments' ELSE 'blank_text' END AS reason
FROM ep LEFT JOIN asm USING (podcast)
WHERE asm.transcript IS NULL OR regexp_full_match(asm.transcript, '\\s*')
"""


def orphan_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript episodes with no podcasts row, which are never processed.

    Segments are aggregated per podcast first, so the anti join sees one row
    per transcript episode instead of one per segment.
    """
    t = Tables(spark, tables_dir)
    per = t.transcripts.groupBy("podcast").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"))
    return per.join(t.podcasts.select("podcast"), "podcast", "left_anti")


ORPHAN_TRANSCRIPTS_SQL = """
SELECT podcast, count(*) AS rows, min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM transcripts t WHERE NOT EXISTS (SELECT 1 FROM podcasts p WHERE p.podcast = t.podcast)
GROUP BY podcast
"""


def corrected_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished episodes whose transcript was corrected after delivery.

    A segment is corrected when its deliveries carry two or more distinct
    texts, NULL counting as one: its least and greatest texts differ, or it
    has both NULL and non-NULL text.  Computed with partial aggregates only.
    """
    return corrected_episodes(Tables(spark, tables_dir))


def corrected_episodes(t) -> DataFrame:
    """``corrected_segments`` over the tables ``t``."""
    done = eps_ops.done_episodes(t.articles).select("podcast")
    finished = ops.segments_of(t.transcripts, done)
    per_id = finished.groupBy("podcast", "id").agg(
        F.min("text_en").alias("_lo"), F.max("text_en").alias("_hi"),
        F.max(F.col("text_en").isNull()).alias("_null"),
        F.max("ingested_at").alias("_last"))
    changed = per_id.filter((F.col("_lo") != F.col("_hi"))
                            | (F.col("_null") & F.col("_lo").isNotNull()))
    return changed.groupBy("podcast").agg(F.count(F.lit(1)).alias("changed"),
                                          F.max("_last").alias("last_change"))


CORRECTED_SEGMENTS_SQL = f"""
WITH {DONE_CTE.strip()},
per AS (SELECT podcast, id, count(DISTINCT coalesce(text_en, chr(0) || 'null')) AS texts,
               max(ingested_at) AS last_at
        FROM transcripts GROUP BY podcast, id)
SELECT podcast, count(*) AS changed, max(last_at) AS last_change FROM per
WHERE texts >= 2 AND podcast IN (SELECT podcast FROM done)
GROUP BY podcast
"""


def segments_after_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript rows that landed after the stopped run began on their episode."""
    t = Tables(spark, tables_dir)
    # the segments of a long episode meet its start in several tasks
    start = (t.model_replies.groupBy("podcast").agg(F.min("replied_at").alias("_start"))
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(ops.EPISODE_PARTS - 1)))))
    part = F.pmod(F.xxhash64("id"), F.lit(ops.EPISODE_PARTS)).cast("int")
    late = (t.transcripts.withColumn("_part", part).join(start, ["podcast", "_part"])
            .filter(F.col("ingested_at") > F.col("_start")))
    return late.select("podcast", "id", "ingested_at", "text_en").distinct()


SEGMENTS_AFTER_PROCESSING_SQL = """
WITH s AS (SELECT podcast, min(replied_at) AS start FROM model_replies GROUP BY podcast)
SELECT DISTINCT t.podcast, t.id, t.ingested_at, t.text_en
FROM transcripts t JOIN s USING (podcast) WHERE t.ingested_at > s.start
"""


# Quarantine reasons of ingest_transcripts.
UNKNOWN_EPISODE, NULL_TEXT, CLEAN = "unknown_episode", "null_text", "clean"


def ingest_transcripts(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Load raw segments into a clean segment table, quarantining the rest.

    Checks the input schema, keeps one current row per ``(podcast, id)``
    with its delivery count, and writes every segment once, partitioned by
    ``status`` (``clean``, ``unknown_episode``, ``null_text``) under
    ``<out_dir>/segments``.  Returns the clean partition read back.

    The table is sorted by episode.  With ``castdesk.store.dir`` set and no
    ``out_dir``, jobs that need only some episodes read them from it, until a
    transcript file changes.  ``files`` is the number of key ranges it is cut into.
    """
    mark = input_mark(spark, tables_dir)
    t = Tables(spark, tables_dir)
    current = ops.current_segment_rows(t.transcripts)
    keys = t.podcasts.select("podcast").distinct().withColumn("_known", F.lit(True))
    status = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_EPISODE))
              .when(F.col("text_en").isNull(), F.lit(NULL_TEXT))
              .otherwise(F.lit(CLEAN)))
    classified = (current.join(keys, "podcast", "left")
                  .select("podcast", "id", "text_en", "ingested_at", "deliveries",
                          status.alias("status")))
    store = TableStore(spark, out_dir or lasting_root(spark, tables_dir)
                       or new_run_root(spark, "ingest_transcripts"))
    written = write_segments(store, classified, files)
    mark_current(spark, store, mark)
    return (written.filter(F.col("status") == CLEAN)
            .select("podcast", "id", "text_en", "ingested_at", "deliveries"))


INGEST_TRANSCRIPTS_SQL = """
WITH cur AS (
  SELECT podcast, id, text_en, ingested_at, deliveries FROM (
    SELECT podcast, id, text_en, ingested_at,
           count(*) OVER (PARTITION BY podcast, id) AS deliveries,
           row_number() OVER (PARTITION BY podcast, id
                              ORDER BY ingested_at DESC, text_en DESC NULLS LAST) AS rn
    FROM transcripts) WHERE rn = 1)
SELECT podcast, id, text_en, ingested_at, deliveries FROM cur
WHERE text_en IS NOT NULL AND podcast IN (SELECT podcast FROM podcasts)
"""


def episode_size_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per episode its current segments, characters and share of all segments.

    Shows before a run which episodes dominate the work (one episode can
    hold a large part of all segments), to size partitions and model
    concurrency.  ``chars`` counts the space between segments too.  The
    sizes are kept in the checkpoint folder, where their total is taken.
    """
    t = Tables(spark, tables_dir)
    checkpoint_dir(spark)
    sizes = ops.current_segments(t.transcripts).groupBy("podcast").agg(
        F.count(F.lit(1)).alias("segments"),
        (F.sum(F.length("text_en") + 1) - 1).alias("chars")).checkpoint()
    total = sizes.agg(F.sum("segments")).first()[0] or 1
    return sizes.select("podcast", "segments", "chars",
                        (F.col("segments") / F.lit(total)).alias("share"))


EPISODE_SIZE_SHARE_SQL = f"""
WITH {ASSEMBLED_CTE.strip()}
SELECT podcast, segments, CAST(length(transcript) AS BIGINT) AS chars,
       segments / sum(segments) OVER () AS share
FROM asm
"""


def rerun_episodes(spark: SparkSession, tables_dir: str,
                   min_share: float = ops.RERUN_SHARE) -> DataFrame:
    """Episodes that repeat an earlier episode (reruns), and how much of it they share.

    All visible segments of both episodes are compared, in their comparable
    form (letters and digits, lower case), so appended emoji, punctuation and
    shifted segment ids do not hide a copy.
    """
    t = Tables(spark, tables_dir)
    return ops.rerun_originals(ops.segment_prints(ops.current_segments(t.transcripts)), min_share)


def _reruns_sql(min_share: float, originals: str = "SELECT podcast FROM fp") -> str:
    return f"""
WITH {SEGMENTS_CTE.strip()},
fp AS (
  SELECT DISTINCT podcast, norm,
         CAST(try_strptime(right(podcast, 10), '%Y-%m-%d') AS DATE) AS d
  FROM (SELECT podcast, trim(regexp_replace(lower(text_en), '[^\\pL\\pN]+', ' ', 'g')) AS norm
        FROM seg) WHERE norm <> ''),
sizes AS (SELECT podcast, d, count(*) AS segments FROM fp GROUP BY podcast, d),
places AS (SELECT podcast, row_number() OVER (ORDER BY d IS NULL, d, podcast) AS place FROM sizes),
placed AS (SELECT * FROM fp JOIN places USING (podcast)),
both_have AS (
  SELECT a.podcast, b.podcast AS h, b.d AS hd, b.place, count(*) AS shared
  FROM placed a JOIN placed b ON b.norm = a.norm AND b.place < a.place
  WHERE b.podcast IN ({originals}) GROUP BY a.podcast, b.podcast, b.d, b.place),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY podcast
                                              ORDER BY shared DESC, place) AS rn
                 FROM both_have) WHERE rn = 1)
SELECT podcast, d AS air_date, h AS original, hd AS original_date, shared AS shared_segments,
       segments, shared / segments AS share
FROM best JOIN sizes USING (podcast) WHERE shared / segments >= {min_share}
"""


RERUN_EPISODES_SQL = _reruns_sql(ops.RERUN_SHARE)
# An article is reused only if the rerun repeats this part of the original's segments.
REUSE_SHARE = 0.9


def reusable_articles(spark: SparkSession, tables_dir: str,
                      since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Finished articles a normal run can reuse for reruns instead of calling the model.

    For every episode on the next run's work list (aired after ``since``,
    without a finished article, program known) that shares at
    least REUSE_SHARE of its segments with an earlier episode that has a finished article: the original's
    least finished article row (headline, article, image), the rerun's own
    label, and the original's least stored sentiment row, NULL when it has
    none.
    """
    t = Tables(spark, tables_dir)
    work = (eps_ops.episode_programs(eps_ops.recent_pending(t.podcasts, t.articles, since),
                                     t.programs)
            .select("podcast", episode_label("name", "podcast").alias("episode")))
    finished = eps_ops.least_article_rows(t.articles.filter(F.col("headline").isNotNull()))
    reruns = ops.rerun_originals(ops.segment_prints(ops.current_segments(t.transcripts)),
                                 REUSE_SHARE, finished).select("podcast", "original")
    scores = (t.sentiment.groupBy("podcast")
              .agg(F.min(F.struct("positive", "negative", "neutral")).alias("_s"))
              .select(F.col("podcast").alias("original"), "_s.*"))
    return (work.join(reruns, "podcast")
            .join(finished.select(F.col("podcast").alias("original"), "headline", "article",
                                  "image"), "original")
            .join(scores, "original", "left")
            .select("podcast", "original", "headline", "article", "image", "episode",
                    "positive", "negative", "neutral"))


REUSABLE_ARTICLES_SQL = f"""
WITH {EPISODES_CTE.strip()}, {DONE_CTE.strip()},
rr AS ({_reruns_sql(
    REUSE_SHARE, "SELECT podcast FROM articles WHERE headline IS NOT NULL").strip()}),
work AS (
  SELECT ep.podcast,
         p.name || ' ' || CASE WHEN strpos(ep.podcast, '_') > 0
                               THEN substr(ep.podcast, strpos(ep.podcast, '_') + 1)
                               ELSE ep.podcast END AS episode
  FROM ep JOIN programs p USING (program)
  WHERE ep.date > DATE '2024-02-16' AND ep.podcast NOT IN (SELECT podcast FROM done)),
fin AS (
  SELECT podcast, headline, article, image FROM (
    SELECT *, row_number() OVER (PARTITION BY podcast
      ORDER BY headline, article NULLS FIRST, image NULLS FIRST, episode NULLS FIRST) AS rn
    FROM articles WHERE headline IS NOT NULL) WHERE rn = 1),
sen AS (
  SELECT podcast, positive, negative, neutral FROM (
    SELECT *, row_number() OVER (PARTITION BY podcast
      ORDER BY positive NULLS FIRST, negative NULLS FIRST, neutral NULLS FIRST) AS rn
    FROM sentiment) WHERE rn = 1)
SELECT w.podcast, rr.original, fin.headline, fin.article, fin.image, w.episode,
       sen.positive, sen.negative, sen.neutral
FROM work w JOIN rr USING (podcast) JOIN fin ON fin.podcast = rr.original
LEFT JOIN sen ON sen.podcast = rr.original
"""
