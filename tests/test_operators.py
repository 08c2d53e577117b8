"""Operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from castdesk.functions.text import episode_label, key_date, tokens
from castdesk.operators import episodes as eps
from castdesk.operators import replies as rep
from castdesk.operators import transcripts as tr
from castdesk.operators.ordering import with_position

D = dt.date
T = dt.datetime

PODCASTS = "podcast string, program string, date date"
TRANSCRIPTS = "podcast string, id bigint, text_en string, ingested_at timestamp"
ARTICLES = "podcast string, headline string, article string, image string, episode string"
REPLIES = ("reply_id bigint, podcast string, task string, section_no int, attempt int, "
           "reply string, error string, replied_at timestamp")


def test_assembly_order_nulls_and_redeliveries(spark):
    at = T(2024, 1, 1)
    rows = [("e", 10, "c", at), ("e", 1, "a", at), ("e", 2, "b", at), ("e", 3, None, at),
            ("e", 4, "", at), ("e", 2, "b2", T(2024, 2, 1)), ("e", 1, "a", at),
            ("f", 5, "x", at), ("f", 5, None, T(2024, 3, 1))]
    df = spark.createDataFrame(rows, TRANSCRIPTS).repartition(5)
    out = {r.podcast: (r.transcript, r.segments)
           for r in tr.assemble(tr.current_segments(df), block=2).collect()}
    assert out == {"e": ("a b2  c", 4)}


def test_combine_keeps_failed_sections_as_spaces(spark):
    rows = [(1, "e", "section", 1, 1, "a", None, T(2024, 1, 1)),
            (2, "e", "section", 2, 1, None, "timeout", T(2024, 1, 1)),
            (3, "e", "section", 3, 1, "b", None, T(2024, 1, 1)),
            (4, "e", "section", 1, 1, None, "timeout", T(2024, 1, 2))]
    out = rep.combine(rep.section_summaries(spark.createDataFrame(rows, REPLIES))).first()
    assert (out.combined, out.sections, out.failed) == ("a  b ", 3, 1)


def test_latest_row_and_done_marker(spark):
    pods = spark.createDataFrame([("a", "p", D(2024, 3, 1)), ("a", "q", None), ("a", "p", D(2024, 3, 1)),
                                  ("b", "p", D(2024, 2, 16)), ("c", "p", D(2024, 2, 17)),
                                  ("d", "p", None), ("e", "p", D(2024, 5, 1))], PODCASTS)
    arts = spark.createDataFrame([("a", None, "x", None, None), ("c", "", "y", "", None),
                                  ("zz", "h", "z", "u", "l")], ARTICLES)
    rows = {r.podcast: (r.program, r.date, r.repeats)
            for r in eps.latest_episode_rows(pods).collect()}
    assert rows["a"] == ("p", D(2024, 3, 1), 3)
    work = {r.podcast for r in eps.recent_pending(pods, arts).collect()}
    assert work == {"a", "e"}


def test_newest_per_program_ties_and_null_dates(spark):
    pods = spark.createDataFrame([("a_1", "p", D(2024, 1, 1)), ("a_2", "p", D(2024, 1, 1)),
                                  ("b_1", "q", None), ("b_2", "q", None)], PODCASTS)
    got = {r.program: r.podcast for r in eps.newest_per_program(pods).collect()}
    assert got == {"p": "a_2", "q": "b_2"}


def test_episode_label_first_underscore(spark):
    df = spark.createDataFrame([("Show", "a_b_c"), ("Show", "a"), (None, "a_b"),
                                ("Café 🔥 ", "x_2024-01-01")], "name string, podcast string")
    got = [r[0] for r in df.select(episode_label("name", "podcast")).collect()]
    assert got == ["Show b_c", "Show a", None, "Café 🔥  2024-01-01"]


def test_key_date(spark):
    df = spark.createDataFrame([("a_b_2024-03-01",), ("a_2024-02-30",), ("a",), ("a_2024-3-1",)],
                               "podcast string")
    got = [r[0] for r in df.select(key_date("podcast")).collect()]
    assert got == [D(2024, 3, 1), None, None, None]


def test_with_position_matches_a_sort(spark):
    rows = [(f"k{i:03d}", D(2024, 1, 1 + i % 28) if i % 7 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "podcast string, date date").repartition(7)
    got = [r.podcast for r in with_position(df, eps.newest_first()).orderBy("position").collect()]
    positions = [r.position for r in with_position(df, eps.newest_first()).collect()]
    expected = sorted(rows, key=lambda r: r[0], reverse=True)
    expected = sorted(expected, key=lambda r: (r[1] is None, -(r[1].toordinal() if r[1] else 0)))
    assert got == [r[0] for r in expected]
    assert sorted(positions) == list(range(1, 301))


def test_tokens_are_distinct_lower_case_letter_runs(spark):
    df = spark.createDataFrame([("Harbour HARBOUR at dawn, 2024 Øresund naïve",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [["harbour", "dawn", "øresund", "naïve"], []]


def test_progress_and_error_report(spark):
    at = T(2024, 1, 1)
    rows = [(1, "e", "section", 1, 1, None, "timeout", at),
            (2, "e", "section", 1, 1, "ok", None, T(2024, 1, 2)),
            (3, "e", "article", None, 1, "art", None, at),
            (4, "e", "headline", None, 1, "head", None, at),
            (5, "e", "sentiment", None, 1, "no json", None, at),
            (6, "f", "section", 1, 1, None, "timeout", at)]
    df = spark.createDataFrame(rows, REPLIES)
    prog = {r.podcast: (r.stage, r.replies, r.complete) for r in rep.progress(df).collect()}
    assert prog == {"e": ("headline", 5, False), "f": (None, 1, False)}
    errs = {(r.podcast, r.task, r.error): (r.calls, r.retried)
            for r in rep.error_report(df).collect()}
    assert errs == {("e", "section", "timeout"): (1, 1),
                    ("e", "sentiment", "unparseable sentiment"): (1, 0),
                    ("f", "section", "timeout"): (1, 0)}


def test_segments_of_many_episodes_spread_a_long_one(spark):
    segments = spark.range(4_000).selectExpr(
        "if(id < 3000, 'long', concat('e', id % 50)) AS podcast", "if(id = 7, NULL, id) AS id",
        "'text' AS text_en", "timestamp '2024-01-01' AS ingested_at")
    keys = spark.createDataFrame([("long",), ("long",), ("e1",), ("gone",), (None,)], "podcast string")
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        wanted = sorted(map(str, segments.filter("podcast IN ('long', 'e1')").collect()))
        for sent in (1, 100):
            found = tr.segments_of(segments, keys, sent_keys=sent)
            assert sorted(map(str, found.collect())) == wanted
            sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
            assert max(sizes) < 1_800
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
