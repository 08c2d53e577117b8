"""Model-driven runs with in-test backends: failures stay per row, and a
second run skips finished episodes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from castdesk.plans import episodes, runs, transcripts
from castdesk.sources.store import TableStore
from castdesk.sources.tables import load_table
from tests.conftest import data_dir


def flaky_backend():
    class Backend:
        def complete(self, request):
            if "boom" in (request["text"] or ""):
                raise RuntimeError("model unavailable")
            return (request["text"] or "")[:5]
    return Backend()


def test_second_run_skips_finished_episodes(spark):
    tables = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="castdesk-test-run-")
    first = runs.summarize_recent_episodes(spark, tables, runs.extractive_backend, store)
    n_first = first.count()
    assert n_first > 0
    assert first.filter(F.col("headline").isNull()).count() == 0
    second = runs.summarize_recent_episodes(spark, tables, runs.extractive_backend, store)
    assert second.count() == 0
    redo = runs.summarize_recent_episodes(spark, tables, runs.extractive_backend, store, redo=True)
    recent = redo.join(first.select("podcast"), "podcast", "left_semi").count()
    assert recent == n_first
    assert redo.count() >= n_first


def test_chosen_episodes_are_redone_and_others_left_alone(spark):
    tables = data_dir("sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="castdesk-test-redo-"))
    before = load_table(spark, tables, "articles")
    done = sorted(r.podcast for r in episodes.episode_program(spark, tables).join(
        episodes.completed_articles(spark, tables), "podcast", "left_semi").join(
        transcripts.blank_episodes(spark, tables), "podcast", "left_anti").collect())
    keys = spark.createDataFrame([(done[0],), (done[0],), ("nosuch_2024-01-01",)], "podcast string")
    got = runs.redo_chosen_episodes(spark, tables, runs.extractive_backend, store.root, keys)
    assert [r.podcast for r in got.collect()] == [done[0]]
    assert [tuple(r) for r in store.read("skipped_episodes").collect()] == \
        [("nosuch_2024-01-01", "unknown_episode")]
    others = F.col("podcast") != done[0]
    assert store.read("articles").filter(others).exceptAll(before.filter(others)).isEmpty()
    assert before.filter(others).exceptAll(store.read("articles").filter(others)).isEmpty()


class CountingBackend:
    """Echoes texts, notes each call in a file, and ends its process at the text ``last``."""

    def __init__(self, calls: str, last: str | None = None):
        self.calls, self.last = calls, last

    def __call__(self):
        return self

    def complete(self, request):
        os.close(tempfile.mkstemp(prefix=f"{request['text']}-", dir=self.calls)[0])
        if request["text"] == self.last:
            os._exit(1)
        return request["text"].upper()


class RecoveringBackend:
    """Fails the first two calls of each process, then answers."""

    failures = 0

    def __call__(self):
        return self

    def complete(self, request):
        self.failures += 1
        if self.failures < 3:
            raise TimeoutError("busy")
        return "answer"
