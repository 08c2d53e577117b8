"""Jobs over the staged model replies of a run: parsing, progress, images, resume.

A run stages every model reply before storing results, so a stopped run can
be inspected and finished from its replies without calling the model again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castdesk.operators import episodes as eps_ops
from castdesk.operators import images as img_ops
from castdesk.operators import replies as ops
from castdesk.plans.sql import DONE_CTE, EPISODES_CTE
from castdesk.sources.tables import Tables

DEFAULT_SINCE = eps_ops.DEFAULT_SINCE

# Reference SQL fragments for parsed sentiment replies and usable replies.
_SCORE_RE = "^\\s*([+-]?[0-9]+)\\s*%*$"


def _score_sql(key: str) -> str:
    v = f"json_extract_string(j, '$.{key}')"
    n = f"try_cast(regexp_extract({v}, '{_SCORE_RE}', 1) AS BIGINT)"
    return (f"CASE WHEN regexp_matches({v}, '{_SCORE_RE}') AND {n} BETWEEN -2147483648 "
            f"AND 2147483647 THEN CAST({n} AS INTEGER) END")


PARSED_CTE = f"""
pj AS (SELECT reply_id, podcast, replace(lower(reply), '''', '"') AS j
       FROM model_replies WHERE task = 'sentiment' AND reply IS NOT NULL),
pv AS (SELECT reply_id, podcast,
              CASE WHEN regexp_full_match(j, '(?s)\\s*\\{{.*\\}}\\s*') AND json_valid(j)
                   THEN {_score_sql('positive')} END AS positive,
              CASE WHEN regexp_full_match(j, '(?s)\\s*\\{{.*\\}}\\s*') AND json_valid(j)
                   THEN {_score_sql('negative')} END AS negative,
              CASE WHEN regexp_full_match(j, '(?s)\\s*\\{{.*\\}}\\s*') AND json_valid(j)
                   THEN {_score_sql('neutral')} END AS neutral
       FROM pj),
parsed AS (SELECT reply_id, podcast,
                  CASE WHEN ok THEN positive END AS positive,
                  CASE WHEN ok THEN negative END AS negative,
                  CASE WHEN ok THEN neutral END AS neutral, ok AS valid
           FROM (SELECT *, positive IS NOT NULL AND negative IS NOT NULL
                           AND neutral IS NOT NULL AS ok FROM pv)),
u AS (SELECT m.*, (m.reply IS NOT NULL AND (m.task <> 'sentiment' OR coalesce(p.valid, false)))
                  AS usable
      FROM model_replies m LEFT JOIN parsed p USING (reply_id))"""

_TOKENS = "list_distinct(list_transform(regexp_extract_all({t}, '\\p{{L}}{{4,}}'), lambda x: lower(x)))"

SEARCH_CTE = f"""
qt AS (SELECT reply_id, podcast, unnest({_TOKENS.format(t='reply')}) AS token
       FROM model_replies WHERE task = 'image_query' AND reply IS NOT NULL),
ct AS (SELECT image_id, url, unnest({_TOKENS.format(t='caption')}) AS token
       FROM image_catalog WHERE caption IS NOT NULL),
sc AS (SELECT reply_id, podcast, image_id, url, CAST(count(*) AS INTEGER) AS score
       FROM qt JOIN ct USING (token) GROUP BY reply_id, podcast, image_id, url),
hits AS (SELECT * FROM (
           SELECT reply_id, podcast,
                  CAST(row_number() OVER (PARTITION BY reply_id ORDER BY score DESC, image_id)
                       AS INTEGER) AS rank, image_id, url, score FROM sc) WHERE rank <= 3)"""

FIND_CTE = SEARCH_CTE + """,
att AS (SELECT podcast, attempt,
               arg_max(reply_id, reply_id) FILTER (WHERE reply IS NOT NULL) AS reply_id
        FROM model_replies WHERE task = 'image_query' AND attempt BETWEEN 1 AND 4
        GROUP BY podcast, attempt),
tried AS (SELECT att.podcast, att.attempt, h.url FROM att
          LEFT JOIN hits h ON h.reply_id = att.reply_id AND h.rank = 1),
firsthit AS (SELECT podcast, min(attempt) FILTER (WHERE url IS NOT NULL) AS hit FROM tried
             GROUP BY podcast),
img AS (SELECT q.podcast, coalesce(t.url, '') AS image, CAST(f.hit AS INTEGER) AS attempt,
               CAST((SELECT count(*) FROM att a WHERE a.podcast = q.podcast
                     AND a.attempt <= coalesce(f.hit, 4)) AS INTEGER) AS attempts
        FROM (SELECT DISTINCT podcast FROM model_replies WHERE task = 'image_query') q
        LEFT JOIN firsthit f USING (podcast)
        LEFT JOIN tried t ON t.podcast = q.podcast AND t.attempt = f.hit)"""


def parse_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged sentiment reply as three integer percentages, all or nothing."""
    return ops.parsed_sentiment(Tables(spark, tables_dir).model_replies)


PARSE_SENTIMENT_SQL = f"""
WITH {PARSED_CTE.strip()}
SELECT reply_id, podcast, positive, negative, neutral, valid FROM parsed
"""


def combine_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's staged section summaries joined in section order."""
    return ops.combine(ops.section_summaries(Tables(spark, tables_dir).model_replies))


COMBINED_CTE = """
ss AS (SELECT podcast, section_no, arg_max(reply, reply_id) FILTER (WHERE reply IS NOT NULL) AS r
       FROM model_replies WHERE task = 'section' GROUP BY podcast, section_no),
comb AS (SELECT podcast, string_agg(coalesce(r, '') || ' ', '' ORDER BY section_no NULLS LAST) AS combined,
                CAST(count(*) AS INTEGER) AS sections,
                CAST(count(*) FILTER (WHERE coalesce(r, '') = '') AS INTEGER) AS failed
         FROM ss GROUP BY podcast)"""

COMBINE_SUMMARIES_SQL = f"""
WITH {COMBINED_CTE.strip()}
SELECT podcast, combined, sections, failed FROM comb
"""


def staged_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the stopped run got for each episode."""
    return ops.progress(Tables(spark, tables_dir).model_replies)


PROGRESS_CTE = PARSED_CTE + """,
prog AS (
  SELECT podcast,
         CASE max(CASE WHEN usable THEN list_position(
                ['section', 'article', 'headline', 'image_query', 'sentiment'], task) END)
              WHEN 1 THEN 'section' WHEN 2 THEN 'article' WHEN 3 THEN 'headline'
              WHEN 4 THEN 'image_query' WHEN 5 THEN 'sentiment' END AS stage,
         count(*) AS replies, min(replied_at) AS first_at, max(replied_at) AS last_at,
         bool_or(task = 'article' AND reply IS NOT NULL) AS has_article,
         bool_or(task = 'headline' AND reply IS NOT NULL) AS has_headline
  FROM u GROUP BY podcast)"""

STAGED_PROGRESS_SQL = f"""
WITH {PROGRESS_CTE.strip()}
SELECT podcast, stage, replies, first_at, last_at,
       coalesce(stage = 'sentiment' AND has_article AND has_headline, false) AS complete
FROM prog
"""


def run_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed model calls per episode, stage and error, with retry counts."""
    return ops.error_report(Tables(spark, tables_dir).model_replies)


RUN_ERROR_REPORT_SQL = f"""
WITH {PARSED_CTE.strip()},
okmax AS (SELECT podcast, task, section_no, attempt, max(reply_id) AS last_ok FROM u
          WHERE usable GROUP BY podcast, task, section_no, attempt),
f AS (SELECT u.podcast, u.task,
             CASE WHEN u.reply IS NULL THEN u.error ELSE 'unparseable sentiment' END AS error,
             coalesce(o.last_ok > u.reply_id, false) AS retried
      FROM u LEFT JOIN okmax o ON o.podcast = u.podcast AND o.task = u.task
           AND o.section_no IS NOT DISTINCT FROM u.section_no
           AND o.attempt IS NOT DISTINCT FROM u.attempt
      WHERE NOT u.usable)
SELECT podcast, task, error, count(*) AS calls, count(*) FILTER (WHERE retried) AS retried
FROM f GROUP BY podcast, task, error
"""


def caption_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many catalog images each caption token appears in."""
    return img_ops.token_index(Tables(spark, tables_dir).image_catalog)


CAPTION_TOKEN_INDEX_SQL = f"""
WITH {SEARCH_CTE.strip()}
SELECT token, count(*) AS images, min(image_id) AS least_image_id FROM ct GROUP BY token
"""


def search_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three catalog images per staged image query by shared caption words."""
    t = Tables(spark, tables_dir)
    queries = t.model_replies.filter((F.col("task") == "image_query")
                                     & F.col("reply").isNotNull())
    return img_ops.search(queries, t.image_catalog)


SEARCH_IMAGES_SQL = f"""
WITH {SEARCH_CTE.strip()}
SELECT reply_id, podcast, rank, image_id, url, score FROM hits
"""


def find_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One image per episode from its ordered query attempts, '' after four misses."""
    t = Tables(spark, tables_dir)
    return img_ops.find_images(t.model_replies, t.image_catalog)


FIND_IMAGES_SQL = f"""
WITH {FIND_CTE.strip()}
SELECT podcast, image, attempt, attempts FROM img
"""


def resume_rows(t: Tables, replies: DataFrame | None = None) -> DataFrame:
    """Article rows a stopped run's staged replies (by default ``model_replies``) complete.

    Episodes not yet done with both an article and a headline reply; image
    from the staged image queries ('' when none hits); label from the
    episode's program.
    """
    replies = t.model_replies if replies is None else replies
    art = ops.latest_reply(replies, "article", "article")
    head = ops.latest_reply(replies, "headline", "headline")
    ready = eps_ops.not_done(art.join(head, "podcast"), t.articles)
    images = img_ops.find_images(replies, t.image_catalog).select("podcast", "image")
    labels = eps_ops.episode_labels(eps_ops.episodes(t.podcasts), t.programs)
    return (ready.join(images, "podcast", "left").join(labels, "podcast", "left")
            .select("podcast", "headline", "article",
                    F.coalesce("image", F.lit("")).alias("image"), "episode"))


RESUME_CTE = FIND_CTE + f""",
{EPISODES_CTE.strip()}, {DONE_CTE.strip()},
la AS (SELECT podcast, arg_max(reply, reply_id) AS article FROM model_replies
       WHERE task = 'article' AND reply IS NOT NULL GROUP BY podcast),
lh AS (SELECT podcast, arg_max(reply, reply_id) AS headline FROM model_replies
       WHERE task = 'headline' AND reply IS NOT NULL GROUP BY podcast),
resume AS (
  SELECT la.podcast, lh.headline, la.article, coalesce(img.image, '') AS image,
         p.name || ' ' || CASE WHEN strpos(la.podcast, '_') > 0
                               THEN substr(la.podcast, strpos(la.podcast, '_') + 1)
                               ELSE la.podcast END AS episode
  FROM la JOIN lh USING (podcast)
  LEFT JOIN img USING (podcast)
  LEFT JOIN ep USING (podcast)
  LEFT JOIN programs p ON p.program = ep.program
  WHERE la.podcast NOT IN (SELECT podcast FROM done))"""

def next_run_worklist(spark: SparkSession, tables_dir: str,
                      since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Recent pending episodes the next run must still process, with the stage
    their staged replies reached."""
    t = Tables(spark, tables_dir)
    listed = eps_ops.numbered_newest_first(eps_ops.recent_pending(t.podcasts, t.articles, since))
    resumed = resume_rows(t).select("podcast")
    stages = ops.progress(t.model_replies).select("podcast", "stage")
    return (listed.join(resumed, "podcast", "left_anti").join(stages, "podcast", "left")
            .select("podcast", "stage", "position"))


NEXT_RUN_WORKLIST_SQL = f"""
WITH {RESUME_CTE.strip()}, {PROGRESS_CTE.strip()},
rec AS (SELECT podcast,
               CAST(row_number() OVER (ORDER BY date DESC, podcast DESC) AS INTEGER) AS position
        FROM ep WHERE date > DATE '2024-02-16' AND podcast NOT IN (SELECT podcast FROM done))
SELECT rec.podcast, prog.stage, rec.position FROM rec LEFT JOIN prog USING (podcast)
WHERE rec.podcast NOT IN (SELECT podcast FROM resume)
"""
