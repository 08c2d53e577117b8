"""What runs store: lasting results, failed writes, image backfill and staged replies."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from castdesk.functions.sentiment import parse_reply
from castdesk.operators.replies import section_summaries
from castdesk.plans import episodes, runs
from castdesk.sources.store import TableStore
from tests.conftest import data_dir


def test_results_last_when_a_store_is_set(spark):
    tables = data_dir("sf0.001")
    spark.conf.set("castdesk.store.dir", tempfile.mkdtemp(prefix="castdesk-test-store-"))
    try:
        pending = episodes.pending_episodes(spark, tables).count()
        written = runs.summarize_recent_episodes(spark, tables).count()
        assert written > 0
        assert episodes.pending_episodes(spark, tables).count() == pending - written
        assert runs.summarize_recent_episodes(spark, tables).count() == 0
    finally:
        spark.conf.unset("castdesk.store.dir")


def test_a_write_after_a_failed_one_succeeds(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="castdesk-test-store-"))
    store.write("t", spark.range(1))
    broken = spark.range(2).select(F.raise_error(F.lit("broken on purpose")).alias("id"))
    with pytest.raises(Exception, match="broken on purpose"):
        store.write("t", broken)
    assert store.read("t").count() == 1
    assert store.write("t", spark.range(3)).count() == 3


SCORES = "'positive': '60%', 'negative': 30, 'neutral': '10'"


@pytest.mark.parametrize(("reply", "valid"), [
    (f"{{{SCORES}}}", True), (f"  {{{SCORES}}}\n", True),
    (f"{{{SCORES}, 'why': 'a }} brace {{'}}", True),
    (f"{{{SCORES}, 'more': {{'deep': {{'er': 1}}}}}}", True),
    (f"{{{SCORES}}} {{x}}", False), (f"{{{SCORES}}} hope that helps :-}}", False),
    (f"{{{SCORES}}} {{{SCORES}}}", False), (f"{{{SCORES}}},{{{SCORES}}}", False),
    (f"so: {{{SCORES}}}", False), (f"[{{{SCORES}}}]", False), ("", False)])
def test_only_a_single_json_object_parses(spark, reply, valid):
    row = spark.createDataFrame([(reply,)], "reply string").select(parse_reply("reply")).first()[0]
    assert row["valid"] is valid
    assert row["positive"] == (60 if valid else None)


def test_an_empty_section_reply_counts_as_failed(spark):
    rows = [(1, "a", "section", 1, 1, "text"), (2, "a", "section", 2, 1, ""),
            (3, "a", "section", 3, 1, None)]
    got = section_summaries(spark.createDataFrame(
        rows, "reply_id long, podcast string, task string, section_no int, attempt int, "
              "reply string"))
    assert {r.section_no: r.failed for r in got.collect()} == {1: False, 2: True, 3: True}


def test_a_run_without_a_backend_fails(spark):
    spark.conf.unset("castdesk.model.backend")
    try:
        with pytest.raises(ValueError, match="backend"):
            runs.resolve_backend(spark)
    finally:
        spark.conf.set("castdesk.model.backend", "extractive")
