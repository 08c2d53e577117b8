"""Runs that have started but not yet stored their results.

A run stores the model replies of each stage batch by batch.  If it stops, the
next run of the same kind continues it and takes those replies instead of calling
the model again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castdesk.operators.replies import MAX_IMAGE_ATTEMPTS
from castdesk.sources.store import TableStore
from castdesk.sources.working import WorkingTables

MAIN_RUN = "summarize_recent_episodes"
# Stages of a run that hold model replies.
REPLY_STAGES = ("section", "article", "followups",
                *(f"image_query_{k}" for k in range(2, MAX_IMAGE_ATTEMPTS + 1)))


def replies_table(run_id: str, stage: str) -> str:
    """Name of the stored table with the replies of one stage of a run."""
    return f"replies/{run_id}/{stage}"


def current(store: TableStore, kind: str) -> str | None:
    """Id of the unfinished run of this kind, if there is one."""
    name = f"open_runs/{kind}"
    row = store.read(name).first() if store.exists(name) else None
    return row["run_id"] if row else None


def start(store: TableStore, kind: str) -> str:
    """Id of the unfinished run of this kind, or of a new one."""
    run_id = current(store, kind)
    if run_id is None:
        run_id = uuid.uuid4().hex[:12]
        _mark(store, kind, run_id)
    return run_id


def finish(store: TableStore, kind: str) -> None:
    """Record that the results of the current run of this kind are stored."""
    _mark(store, kind, None)


def _mark(store: TableStore, kind: str, run_id: str | None) -> None:
    row = store.spark.range(1).select(F.lit(run_id).cast("string").alias("run_id"))
    store.write(f"open_runs/{kind}", row)


def in_reply_layout(results: DataFrame) -> DataFrame:
    """Stored results of model calls with the columns of ``model_replies``."""
    return results.select("reply_id", "podcast", "task", "section_no", "attempt",
                          F.col("output").alias("reply"), "error", "replied_at")


def staged_replies(tables: WorkingTables) -> DataFrame:
    """``model_replies`` and the replies of an unfinished main run, which count as later ones."""
    replies, store = tables.model_replies, tables.store
    run_id = current(store, MAIN_RUN)
    for stage in REPLY_STAGES if run_id else ():
        if store.exists(replies_table(run_id, stage)):
            replies = replies.unionByName(
                in_reply_layout(store.read(replies_table(run_id, stage))))
    return replies
