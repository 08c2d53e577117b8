"""Model-driven jobs: condense transcripts, write articles, headlines, images
and sentiment, and store them.

All episodes of a run move through each stage together: one batch-inference
pass per stage, not one per episode, so the number of Spark jobs does not
grow with the number of episodes.  Every model stage is staged (written and
read back) before later stages use it, so a recomputed plan never calls the
model twice or sees a different reply.  A run that stops before its results
are stored is continued by the next one of its kind (see ``open_runs``).

The text backend comes from the ``backend`` argument (a factory), else from
the session setting ``castdesk.model.backend``: ``module:function``, or
``extractive`` for the offline backend. Without either, a run fails at its start.
"""

from __future__ import annotations

import datetime as dt
import importlib
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castdesk.functions.prompts import DEFAULT_PROMPTS, Prompts, requests, with_messages
from castdesk.functions.sentiment import parse_reply
from castdesk.functions.text import SECTION_LIMIT, episode_label
from castdesk.operators import episodes as eps_ops
from castdesk.operators import images as img_ops
from castdesk.operators import replies as rep_ops
from castdesk.operators import transcripts as tr_ops
from castdesk.operators.backends import extractive_backend
from castdesk.operators.inference import (BATCH_REQUESTS, REQUEST_DIGEST_KEY, TEMPERATURE,
                                          generate_in_batches, stage)
from castdesk.operators.sections import cut_transcripts
from castdesk.plans import open_runs
from castdesk.plans.transcripts import corrected_episodes
from castdesk.sources.segments import episode_rows
from castdesk.sources.working import WorkingTables

BACKEND_CONF = "castdesk.model.backend"
# Table of replies by request digest that outlasts the runs.
REPLY_MEMORY = "reply_memory"


def resolve_backend(spark: SparkSession, backend=None):
    """The backend factory to use (see module docstring)."""
    if backend is not None:
        return backend
    name = spark.conf.get(BACKEND_CONF, None)
    if not name:
        raise ValueError(f"pass a model backend or set {BACKEND_CONF}")
    if name == "extractive":
        return extractive_backend
    module, _, attr = name.partition(":")
    return getattr(importlib.import_module(module), attr)


@dataclass
class RunSettings:
    """Parameters of a run; defaults match the newsroom's conventions."""

    since: dt.date = eps_ops.DEFAULT_SINCE
    section_limit: int = SECTION_LIMIT
    summary_total: int = tr_ops.SUMMARY_TOTAL
    max_image_attempts: int = rep_ops.MAX_IMAGE_ATTEMPTS
    partitions: int | None = None
    concurrency: int = 1
    batch_requests: int = BATCH_REQUESTS
    # Keep replies beyond the run, and take kept ones for equal requests instead of calling.
    remember: bool = False
    temperature: float = TEMPERATURE
    prompts: Prompts = field(default_factory=lambda: DEFAULT_PROMPTS)


class Run:
    """One run: its tables, backend, settings and staged model replies."""

    def __init__(self, spark: SparkSession, tables_dir: str, backend=None,
                 store_dir: str | None = None, settings: RunSettings | None = None,
                 label: str = "run", continues: bool = False):
        self.spark = spark
        self.tables = WorkingTables(spark, tables_dir, store_dir, label)
        self.backend = resolve_backend(spark, backend)
        self.settings = settings or RunSettings()
        self.label = label
        self.run_id = (open_runs.start(self.tables.store, label) if continues
                       else uuid.uuid4().hex[:12])
        self._stages = 0
        self.staged: list[DataFrame] = []

    def call(self, reqs: DataFrame, name: str) -> DataFrame:
        """Run ``reqs`` through the backend and stage the results as ``name``.

        Replies are stored batch by batch, so a stopped stage loses at most one.
        """
        s, store = self.settings, self.tables.store
        table = open_runs.replies_table(self.run_id, name)
        self._stages += 1
        out = generate_in_batches(reqs, store, table, self.backend, s.partitions,
                                  s.batch_requests, memory=self._memory(),
                                  concurrency=s.concurrency,
                                  temperature=s.temperature, prompts=s.prompts)
        staged = stage(out, store, table, self._stages << 52)
        self.staged.append(staged)
        return staged

    def _memory(self) -> DataFrame | None:
        kept = self.settings.remember and self.tables.store.exists(REPLY_MEMORY)
        return self.tables.store.read(REPLY_MEMORY) if kept else None

    def finish(self) -> None:
        """Close the run, whose results are stored, and remember its replies if asked to."""
        store = self.tables.store
        if self.settings.remember:
            columns = [*REQUEST_DIGEST_KEY, "replied_at", "output"]
            every = reduce(DataFrame.unionByName, [out.select(*columns) for out in self.staged])
            new = (every.filter(F.col("output").isNotNull()).groupBy(*REQUEST_DIGEST_KEY)
                   .agg(F.max(F.struct("replied_at", "output")).alias("_r"))
                   .select(*REQUEST_DIGEST_KEY, "_r.*"))
            old = store.read(REPLY_MEMORY) if store.exists(REPLY_MEMORY) else new.limit(0)
            store.upsert(REPLY_MEMORY, old, new, REQUEST_DIGEST_KEY)
        open_runs.finish(store, self.label)

    def working(self, name: str) -> str:
        """Name of a working table of this run, so that runs in one store stay apart."""
        return f"working/{self.run_id}/{name}"

    def replies(self) -> DataFrame:
        """All staged replies of the run in the ``model_replies`` layout."""
        return reduce(DataFrame.unionByName, map(open_runs.in_reply_layout, self.staged))


def staged_sections(run: Run, transcripts: DataFrame, episodes: DataFrame | None = None) -> DataFrame:
    """The sections of ``transcripts``, or of the ``episodes`` among them, written and read back.

    Sections are read more than once; this keeps the transcripts from being assembled
    and cut again each time.
    """
    s = run.settings
    return run.tables.store.write(run.working("sections"), cut_transcripts(
        transcripts, s.section_limit, s.summary_total, episodes=episodes), compression="zstd")


def section_summaries(run: Run, sections: DataFrame) -> DataFrame:
    """``(podcast, section_no, budget, summary, failed, error)`` per section.

    Empty sections get '' without a call; a failed call yields '' and the
    episode continues.
    """
    todo = sections.filter(F.col("chars") > 0)
    done = run.call(requests(todo, "section", "section", budget="budget",
                             section_no="section_no"), "section")
    called = done.select("podcast", "section_no", "budget",
                         F.coalesce("output", F.lit("")).alias("summary"),
                         (F.coalesce("output", F.lit("")) == "").alias("failed"), "error")
    empty = sections.filter(F.col("chars") == 0).select(
        "podcast", "section_no", "budget", F.lit("").alias("summary"),
        F.lit(False).alias("failed"), F.lit(None).cast("string").alias("error"))
    return called.unionByName(empty)


def condense(run: Run, sections: DataFrame) -> DataFrame:
    """``(podcast, combined, sections, failed)``: one map-and-reduce pass."""
    sums = section_summaries(run, sections)
    return rep_ops.combine(sums.select("podcast", "section_no", "summary", "failed"))


def write_articles(run: Run, combined: DataFrame) -> DataFrame:
    """``(podcast, article, error)`` from each non-blank combined summary."""
    usable = combined.filter(~F.col("combined").rlike(r"^\s*$"))
    out = run.call(requests(usable, "article", "combined"), "article")
    return out.select("podcast", F.col("output").alias("article"), "error")


def article_followups(run: Run, articles: DataFrame, combined: DataFrame) -> DataFrame:
    """Headline and first image query from each article, and sentiment from
    each combined summary, in one inference pass.  Returns the staged results."""
    reqs = (requests(articles, "headline", "article")
            .unionByName(requests(articles, "image_query", "article", attempt=1))
            .unionByName(requests(combined, "sentiment", "combined")))
    return run.call(reqs, "followups")


def _round_hits(out: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(podcast, attempt, url)`` of one image-query round; url NULL on a miss."""
    q = out.filter(F.col("output").isNotNull()).select(
        "reply_id", "podcast", F.col("output").alias("reply"))
    top = img_ops.search(q, catalog, candidates=1).select("reply_id", "url")
    return (out.select("reply_id", "podcast", "attempt").join(top, "reply_id", "left")
            .select("podcast", "attempt", "url"))


def find_images_with_model(run: Run, articles: DataFrame, catalog: DataFrame,
                           first_round: DataFrame | None = None) -> DataFrame:
    """``(podcast, image, attempt, attempts)`` by the image-query retry loop.

    Round ``k`` generates a fresh query for every article still without a
    hit and searches the catalog; a failed query uses up its attempt.  After
    ``max_image_attempts`` rounds the rest get ''.  Each round's hits are stored,
    and no round starts when every article has one.  ``first_round`` may hold
    the staged attempt-1 replies when they were generated together with
    other tasks.
    """
    pending = articles.select("podcast", "article")
    tried = None
    for k in range(1, run.settings.max_image_attempts + 1):
        if k > 1 and pending.isEmpty():
            break
        if k == 1 and first_round is not None:
            out = first_round
        else:
            out = run.call(requests(pending, "image_query", "article", attempt=k),
                           f"image_query_{k}")
        round_rows = run.tables.store.write(run.working(f"image_hits_{k}"),
                                            _round_hits(out, catalog))
        tried = round_rows if tried is None else tried.unionByName(round_rows)
        found = round_rows.filter(F.col("url").isNotNull()).select("podcast")
        pending = pending.join(found, "podcast", "left_anti")
    return img_ops.first_hits(tried, articles.select("podcast"), run.settings.max_image_attempts)


def summary_rows(combined: DataFrame, articles: DataFrame) -> DataFrame:
    """``(podcast, type, text)`` intermediate texts of the episodes in ``articles``."""
    full = (combined.join(articles.select("podcast"), "podcast", "left_semi")
            .select("podcast", F.lit("full_summary").alias("type"),
                    F.col("combined").alias("text")))
    texts = (articles.select("podcast", F.explode(F.array(
        *[F.struct(F.lit(c).alias("type"), F.col(c).alias("text"))
          for c in ("article", "headline", "image")])).alias("_t"))
        .select("podcast", "_t.type", "_t.text"))
    return full.unionByName(texts)


@dataclass
class EpisodeResults:
    """Tables produced for a set of episodes."""

    articles: DataFrame
    sentiment: DataFrame
    summaries: DataFrame
    errors: DataFrame
    blank: DataFrame


def summarize(run: Run, work: DataFrame) -> EpisodeResults:
    """Produce article, sentiment and intermediate rows for ``work``.

    ``work`` holds ``(podcast, episode)``; each episode's current segments
    are assembled, cut into sections and condensed, then article, headline,
    image and sentiment follow.  Episodes with a blank combined summary or
    a failed article or headline get no article and stay pending.
    """
    t = run.tables
    keys = work.select("podcast")
    rows = episode_rows(run.spark, t.tables_dir, t.transcripts, keys, only=False)
    # combined summaries feed several later stages, so they are staged too
    combined = t.store.write(run.working("combined"), condense(run, staged_sections(run, rows, keys)))
    blank = combined.filter(F.col("combined").rlike(r"^\s*$")).select("podcast")
    arts = write_articles(run, combined)
    ok_arts = arts.filter(F.col("article").isNotNull()).select("podcast", "article")
    hs = article_followups(run, ok_arts,
                           combined.join(ok_arts.select("podcast"), "podcast", "left_semi"))
    heads = hs.filter((F.col("task") == "headline") & F.col("output").isNotNull()) \
        .select("podcast", F.col("output").alias("headline"))
    first_queries = hs.filter(F.col("task") == "image_query").join(heads, "podcast",
                                                                   "left_semi")
    parsed = (hs.filter(F.col("task") == "sentiment")
              .select("podcast", parse_reply("output").alias("_p"))
              .filter(F.col("_p.valid")))
    sentiment = parsed.select("podcast", *[F.col(f"_p.{c}").cast("string").alias(c)
                                           for c in ("positive", "negative", "neutral")])
    ready = ok_arts.join(heads, "podcast")
    sentiment = sentiment.join(ready.select("podcast"), "podcast", "left_semi")
    images = find_images_with_model(run, ready, t.image_catalog,
                                    first_queries).select("podcast", "image")
    articles = (ready.join(images, "podcast", "left").join(work, "podcast")
                .select("podcast", "headline", "article",
                        F.coalesce("image", F.lit("")).alias("image"), "episode"))
    summaries = summary_rows(combined, articles)
    errors = rep_ops.error_report(run.replies())
    return EpisodeResults(articles, sentiment, summaries, errors, blank)


def _work_with_labels(t: WorkingTables, eps: DataFrame) -> DataFrame:
    """``(podcast, episode)`` of episodes whose program is known."""
    return (eps_ops.episode_programs(eps, t.programs)
            .select("podcast", episode_label("name", "podcast").alias("episode")))


def store_results(run: Run, res: EpisodeResults) -> DataFrame:
    """Persist a run's results; articles last, since they mark episodes done."""
    t = run.tables
    batch = t.store.write(run.working("article_batch"), res.articles)
    res.summaries = summary_rows(t.store.read(run.working("combined")), batch)
    t.overwrite("run_errors", res.errors)
    t.overwrite("blank_episodes", res.blank)
    t.upsert("sentiment", res.sentiment, ["podcast"], check_unique=False)
    t.upsert("podcastsummaries", res.summaries, ["podcast", "type"], check_unique=False)
    t.upsert("articles", batch, ["podcast"])
    return batch


def summarize_sections(spark: SparkSession, tables_dir: str, backend=None,
                       store_dir: str | None = None) -> DataFrame:
    """Summary of every section of every transcript in about its budget."""
    run = Run(spark, tables_dir, backend, store_dir, label="summarize_sections")
    return section_summaries(run, staged_sections(run, run.tables.transcripts))


def condense_transcripts(spark: SparkSession, tables_dir: str, backend=None,
                         store_dir: str | None = None) -> DataFrame:
    """Every transcript shrunk to about 3000 characters of section summaries."""
    run = Run(spark, tables_dir, backend, store_dir, label="condense_transcripts")
    return condense(run, staged_sections(run, run.tables.transcripts))


def _staged_combined(t: WorkingTables) -> DataFrame:
    return rep_ops.combine(rep_ops.section_summaries(t.model_replies))


def _staged_articles(t: WorkingTables) -> DataFrame:
    return rep_ops.latest_reply(t.model_replies, "article", "article")


def build_requests(spark: SparkSession, tables_dir: str,
                   prompts: Prompts = DEFAULT_PROMPTS) -> DataFrame:
    """Chat requests of all five tasks.

    Section requests come from the transcripts; article and sentiment
    requests from the staged combined summaries; headline and image-query
    requests from the staged articles.
    """
    t = WorkingTables(spark, tables_dir, label="build_requests")
    secs = cut_transcripts(t.transcripts)
    combined = _staged_combined(t)
    arts = _staged_articles(t)
    reqs = (requests(secs.filter(F.col("chars") > 0), "section", "section", budget="budget",
                     section_no="section_no")
            .unionByName(requests(combined, "article", "combined"))
            .unionByName(requests(combined, "sentiment", "combined"))
            .unionByName(requests(arts, "headline", "article"))
            .unionByName(requests(arts, "image_query", "article", attempt=1)))
    return with_messages(reqs, prompts)


def generate_text_job(spark: SparkSession, tables_dir: str, backend=None,
                      store_dir: str | None = None) -> DataFrame:
    """Model output for the article, sentiment, headline and image-query
    requests of the staged replies, one row per request."""
    run = Run(spark, tables_dir, backend, store_dir, label="generate_text")
    t = run.tables
    combined, arts = _staged_combined(t), _staged_articles(t)
    reqs = (requests(combined, "article", "combined")
            .unionByName(requests(combined, "sentiment", "combined"))
            .unionByName(requests(arts, "headline", "article"))
            .unionByName(requests(arts, "image_query", "article", attempt=1)))
    reqs = t.store.write(run.working("requests"), reqs)
    out = run.call(reqs, "requests")
    same = out["podcast"].eqNullSafe(reqs["podcast"]) & (out["task"] == reqs["task"])
    return reqs.join(out, same).select(*[reqs[c] for c in reqs.columns],
                                       "output", "error", "replied_at")


def generate_articles(spark: SparkSession, tables_dir: str, backend=None,
                      store_dir: str | None = None) -> DataFrame:
    """A news article from each episode's staged combined summary."""
    run = Run(spark, tables_dir, backend, store_dir, label="generate_articles")
    return write_articles(run, _staged_combined(run.tables))


def generate_headlines(spark: SparkSession, tables_dir: str, backend=None,
                       store_dir: str | None = None) -> DataFrame:
    """A headline from each staged article, stored as returned."""
    run = Run(spark, tables_dir, backend, store_dir, label="generate_headlines")
    out = run.call(requests(_staged_articles(run.tables), "headline", "article"), "headline")
    return out.select("podcast", F.col("output").alias("headline"), "error")


def generate_image_queries(spark: SparkSession, tables_dir: str, backend=None,
                           store_dir: str | None = None) -> DataFrame:
    """A fresh picture search query per staged article for each of the attempts."""
    run = Run(spark, tables_dir, backend, store_dir, label="generate_image_queries")
    n = run.settings.max_image_attempts
    arts = _staged_articles(run.tables).withColumn(
        "attempt", F.explode(F.sequence(F.lit(1), F.lit(n))))
    out = run.call(requests(arts, "image_query", "article", attempt="attempt"), "image_query")
    return out.select("podcast", "attempt", F.col("output").alias("query"), "error")


def _scores(out: DataFrame) -> DataFrame:
    p = parse_reply("output")
    return out.select("podcast", p["positive"].alias("positive"),
                      p["negative"].alias("negative"), p["neutral"].alias("neutral"),
                      p["valid"].alias("valid"), "error")


def _upsert_scores(run: Run, scores: DataFrame) -> DataFrame:
    valid = scores.filter(F.col("valid")).select(
        "podcast", *[F.col(c).cast("string").alias(c) for c in ("positive", "negative", "neutral")])
    return run.tables.upsert("sentiment", valid, ["podcast"])


def score_sentiment(spark: SparkSession, tables_dir: str, backend=None,
                    store_dir: str | None = None) -> DataFrame:
    """Sentiment of each staged combined summary; valid scores are upserted."""
    run = Run(spark, tables_dir, backend, store_dir, label="score_sentiment")
    out = run.call(requests(_staged_combined(run.tables), "sentiment", "combined"), "sentiment")
    scores = _scores(out)
    _upsert_scores(run, scores)
    return scores


def rescore_all_sentiment(spark: SparkSession, tables_dir: str, backend=None,
                          store_dir: str | None = None) -> DataFrame:
    """Re-score every episode from its stored full summary, no date cutoff."""
    run = Run(spark, tables_dir, backend, store_dir, label="rescore_all_sentiment")
    t = run.tables
    sums = (t.podcastsummaries
            .filter((F.col("type") == "full_summary") & F.col("text").isNotNull())
            .groupBy("podcast").agg(F.min("text").alias("summary")))
    work = eps_ops.episodes(t.podcasts).select("podcast").join(sums, "podcast")
    out = run.call(requests(work, "sentiment", "summary"), "sentiment")
    scores = _scores(out)
    _upsert_scores(run, scores)
    return scores


def summarize_episodes(spark: SparkSession, tables_dir: str, backend=None,
                       store_dir: str | None = None) -> DataFrame:
    """Article row and sentiment scores of every episode with a program and a
    transcript, without storing them."""
    run = Run(spark, tables_dir, backend, store_dir, label="summarize_episodes")
    work = _work_with_labels(run.tables, eps_ops.episodes(run.tables.podcasts))
    res = summarize(run, work)
    return res.articles.join(res.sentiment, "podcast", "left")


def summarize_recent_episodes(spark: SparkSession, tables_dir: str, backend=None,
                              store_dir: str | None = None, redo: bool = False,
                              settings: RunSettings | None = None) -> DataFrame:
    """Main run: process recent pending episodes and store the results.

    With ``redo`` the progress marker is ignored but the date cutoff kept.
    Returns the article rows written by this run.
    """
    run = Run(spark, tables_dir, backend, store_dir, settings,
              label="redo_recent_episodes" if redo else open_runs.MAIN_RUN, continues=True)
    t, s = run.tables, run.settings
    eps = eps_ops.recent_episodes(t.podcasts, s.since)
    if not redo:
        eps = eps_ops.not_done(eps, t.articles)
    batch = store_results(run, summarize(run, _work_with_labels(t, eps)))
    run.finish()
    return batch


def redo_recent_episodes(spark: SparkSession, tables_dir: str, backend=None,
                         store_dir: str | None = None) -> DataFrame:
    """Redo run: regenerate every recent episode, finished or not."""
    return summarize_recent_episodes(spark, tables_dir, backend, store_dir, redo=True)


def redo_chosen_episodes(spark: SparkSession, tables_dir: str, backend=None,
                         store_dir: str | None = None, keys: DataFrame | None = None,
                         settings: RunSettings | None = None) -> DataFrame:
    """Regenerate and store chosen episodes, whatever their date and state.

    ``keys`` has a column ``podcast``; by default these are the finished episodes
    whose transcript was corrected later.  ``newest`` is refreshed for the
    programs of the episodes written.  The stored table ``skipped_episodes``
    says why the other keys gave no article; their stored rows stay.
    """
    run = Run(spark, tables_dir, backend, store_dir, settings, label="redo_chosen_episodes",
              continues=True)
    t = run.tables
    keys = corrected_episodes(t) if keys is None else keys
    keys = t.store.write(run.working("chosen_episodes"), keys.select("podcast").distinct())
    every = eps_ops.episodes(t.podcasts)
    known = every.join(keys, "podcast", "left_semi")
    work = t.store.write(run.working("chosen_work"), _work_with_labels(t, known))
    batch = store_results(run, summarize(run, work))
    programs = known.join(batch.select("podcast"), "podcast", "left_semi").select("program")
    newest = eps_ops.newest_per_program(every.join(programs, "program", "left_semi"))
    t.upsert("newest", newest.select("podcast", "program"), ["program"])
    condensed = t.store.read(run.working("combined")).filter(~F.col("combined").rlike(r"^\s*$"))
    reason = (F.when(F.col("_known").isNull(), "unknown_episode")
              .when(F.col("_named").isNull(), "unknown_program")
              .when(F.col("_text").isNull(), "no_text").otherwise("failed_call"))
    t.overwrite("skipped_episodes", (
        keys.join(batch.select("podcast"), "podcast", "left_anti")
        .join(known.select("podcast", F.lit(True).alias("_known")), "podcast", "left")
        .join(work.select("podcast", F.lit(True).alias("_named")), "podcast", "left")
        .join(condensed.select("podcast", F.lit(True).alias("_text")), "podcast", "left")
        .select("podcast", reason.alias("reason"))))
    run.finish()
    return batch


def backfill_missing_images(spark: SparkSession, tables_dir: str, backend=None,
                            store_dir: str | None = None,
                            keys: DataFrame | None = None) -> DataFrame:
    """Find and store an image for stored articles that lack a usable one.

    ``keys`` with a column ``podcast`` limits the job to chosen episodes.

    Candidates are articles with a NULL or empty image and episodes whose
    stored texts have an article but no non-empty image.  Only the image of
    rows without one changes; every other row and value stays.  The article body
    comes from the article row, else from the stored article text.  Returns
    ``(podcast, image, attempt, attempts)`` of the episodes handled.
    """
    run = Run(spark, tables_dir, backend, store_dir, label="backfill_missing_images")
    t = run.tables
    lacks = F.col("image").isNull() | (F.col("image") == "")
    # an episode may have several rows; one with an image says nothing about the others
    no_image_rows = eps_ops.least_article_rows(t.articles.filter(lacks)).select(
        "podcast", F.col("article").alias("_a1"))
    sums = t.podcastsummaries
    stored_article = (sums.filter((F.col("type") == "article") & F.col("text").isNotNull())
                      .groupBy("podcast").agg(F.min("text").alias("_a2")))
    has_image = sums.filter((F.col("type") == "image") & (F.col("text") != "")).select("podcast")
    no_image_texts = stored_article.join(has_image, "podcast", "left_anti")
    cand = (no_image_rows.join(no_image_texts, "podcast", "full_outer")
            .select("podcast", F.coalesce("_a1", "_a2").alias("article"))
            .filter(F.col("article").isNotNull()))
    if keys is not None:
        cand = cand.join(keys, "podcast", "left_semi")
    found = find_images_with_model(run, cand, t.image_catalog)
    found = t.store.write(run.working("image_batch"), found)
    hits = found.filter(F.col("image") != "")
    stored = t.articles
    # all rows of an episode are replaced together, so its other rows are kept as they are
    updated = (stored.join(hits.select("podcast", F.col("image").alias("_new")), "podcast")
               .withColumn("image", F.when(lacks, F.coalesce("_new", "image"))
                           .otherwise(F.col("image"))).select(*stored.columns))
    t.upsert("podcastsummaries", hits.select("podcast", F.lit("image").alias("type"),
                                             F.col("image").alias("text")), ["podcast", "type"])
    t.upsert("articles", updated, ["podcast"], check_unique=False)
    return found
