"""Rerun detection against a brute-force version on small built episodes."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from castdesk.operators import transcripts as tr

T = dt.datetime
TRANSCRIPTS = "podcast string, id bigint, text_en string, ingested_at timestamp"
AT = T(2024, 1, 1)


def _comparable(text: str) -> str:
    return " ".join(w for w in re.split(r"[^\w]+|_", text.lower()) if w)


def _air(podcast: str):
    try:
        return dt.date.fromisoformat(podcast[-10:])
    except ValueError:
        return None


def brute_force(rows, min_share=0.5):
    """The rerun rule written out with plain loops."""
    latest = {}
    for podcast, seg_id, text, at in rows:
        key = (podcast, seg_id)
        if key not in latest or (at, text or "") > (latest[key][0], latest[key][1] or ""):
            latest[key] = (at, text)
    episodes = {}
    for (podcast, _), (_, text) in latest.items():
        if text is not None and _comparable(text):
            episodes.setdefault(podcast, set()).add(_comparable(text))

    def order(p):
        d = _air(p)
        return (d is None, d or dt.date.min, p)

    out = set()
    for podcast, texts in episodes.items():
        shared = {p: len(texts & own) for p, own in episodes.items()
                  if order(p) < order(podcast) and texts & own}
        if shared:
            head = min(shared, key=lambda h: (-shared[h], order(h)))
            if shared[head] / len(texts) >= min_share:
                out.add((podcast, _air(podcast), head, _air(head), shared[head], len(texts),
                         shared[head] / len(texts)))
    return out


# Made-up segment texts for the test.
WORDS = ["alpha one.", "beta two, three", "gamma four!", "delta five six.", "epsilon seven",
         "zeta eight.", "eta nine ten", "theta eleven.", "iota twelve", "kappa thirteen."]


def _episode(podcast, texts, start=1, step=1, at=AT):
    return [(podcast, start + i * step, t, at) for i, t in enumerate(texts)]


def _rows():
    rows = []
    # The first airing, with a blank segment and a NULL one in its opening.
    rows += _episode("show_2024-01-01", [""] + WORDS + ["lambda tail."])
    rows.append(("show_2024-01-01", 100, None, AT))
    # A copy with emoji, new spacing, an extra first segment and gapped ids.
    rows += _episode("show_2024-01-05", ["fresh intro."] + [w + " \U0001f525" for w in WORDS],
                     start=10, step=3)
    # Shares only two windows (four segments): not a rerun.
    rows += _episode("other_2024-01-03", WORDS[:4] + ["new one.", "new two.", "new three.",
                                                       "new four.", "new five."])
    # Copies the copy: credited to the first airing.
    rows += _episode("other_2024-02-01", WORDS)
    # No parseable date in the key: sorts last, still a rerun.
    rows += _episode("nodate_key", WORDS)
    # Same air date as the first airing, later key.
    rows += _episode("zshow_2024-01-01", WORDS)
    # Its older delivery copied the opening; the corrected one replaced it.
    rows += _episode("fixed_2024-03-01", WORDS)
    rows += [("fixed_2024-03-01", i, f"corrected {i} text.", T(2024, 3, 2)) for i in (2, 5, 8)]
    # Too few visible segments for one window.
    rows += _episode("tiny_2024-03-02", ["only one.", "", "  ", "two."])
    # Exact repeated rows.
    rows += _episode("show_2024-01-05", ["fresh intro."], start=10)
    # A boilerplate opening shared by many episodes: one window each.
    for day in range(1, 20):
        rows += _episode(f"boiler_2024-04-{day:02d}",
                         ["welcome to the show.", "your host here.", "let us start."]
                         + [f"episode {day} part {k}." for k in range(6)])
    return rows


@pytest.mark.parametrize("min_share", [0.01, 0.5, 0.9, 1.0])
def test_reruns_equal_brute_force(spark, min_share):
    rows = _rows()
    df = spark.createDataFrame(rows, TRANSCRIPTS).repartition(7)
    got = {tuple(r) for r in tr.rerun_originals(
        tr.segment_prints(tr.current_segments(df)), min_share).collect()}
    assert got == brute_force(rows, min_share)


def test_a_copied_opening_is_no_rerun_and_a_full_copy_is_found(spark):
    own = [f"own words {k}." for k in range(40)]
    rows = (_episode("first_2024-01-01", WORDS)
            # opens like the first episode and then goes its own way
            + _episode("second_2024-01-08", WORDS + own)
            # a full copy of the second, copied opening included
            + _episode("third_2024-01-15", WORDS + own))
    df = spark.createDataFrame(rows, TRANSCRIPTS)
    got = {r.podcast: (r.original, r.share)
           for r in tr.rerun_originals(tr.segment_prints(tr.current_segments(df))).collect()}
    assert got == {"third_2024-01-15": ("second_2024-01-08", 1.0)}


def test_a_repeat_of_a_compilation_is_found(spark):
    one, two = [f"one {k}." for k in range(5)], [f"two {k}." for k in range(5)]
    mixed = one[:4] + two[:4] + ["new words.", "more new words."]
    rows = (_episode("one_2024-01-01", one) + _episode("two_2024-01-02", two)
            + _episode("mixed_2024-01-08", mixed) + _episode("again_2024-01-15", mixed))
    prints = tr.segment_prints(tr.current_segments(spark.createDataFrame(rows, TRANSCRIPTS)))
    got = {r.podcast: (r.original, r.share) for r in tr.rerun_originals(prints).collect()}
    assert got == {"again_2024-01-15": ("mixed_2024-01-08", 1.0)}


def test_comparable_text(spark):
    df = spark.createDataFrame([("Hello,  World! \U0001f525",), ("Été 2024\n",), ("",)],
                               "t string")
    got = [r[0] for r in df.select(tr.comparable_text("t")).collect()]
    assert got == ["hello world", "été 2024", ""]


def _write_tables(spark, folder, rows_by_table):
    from castdesk.sources.tables import SCHEMAS
    from tests.compare import TABLES
    for name in TABLES:
        spark.createDataFrame(rows_by_table.get(name, []), SCHEMAS[name]) \
            .coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_reusable_articles_equal_their_sql(spark):
    import tempfile

    from castdesk.plans import transcripts as plans
    from tests.compare import assert_same, duck

    D = dt.date
    opening = WORDS
    transcripts = (_episode("news_2024-03-01", opening)
                   + _episode("news_2024-03-09", opening, start=5)
                   + _episode("news_2024-03-10", opening)
                   + _episode("news_2023-12-01", opening)
                   + _episode("talk_2024-04-01", ["talk " + w for w in opening])
                   + _episode("talk_2024-04-02", ["talk " + w for w in opening])
                   + _episode("lost_2024-04-03", opening)
                   # aired three times, with an article for the second airing only
                   + _episode("talk_2024-05-01", ["tale " + w for w in opening])
                   + _episode("talk_2024-05-02", ["tale " + w for w in opening])
                   + _episode("talk_2024-05-03", ["tale " + w for w in opening]))
    # Reruns of a December episode (one already finished, one of an unknown program), a
    # rerun whose original has only a draft, and a repeated episode row.
    podcasts = [("news_2024-03-01", "news", D(2024, 3, 1)),
                ("news_2024-03-09", "news", D(2024, 3, 9)),
                ("news_2024-03-10", "news", D(2024, 3, 10)),
                ("news_2023-12-01", "news", D(2023, 12, 1)),
                ("talk_2024-04-01", "talk", D(2024, 4, 1)),
                ("talk_2024-04-02", "talk", D(2024, 4, 2)),
                ("lost_2024-04-03", "nowhere", D(2024, 4, 3)),
                ("talk_2024-05-03", "talk", D(2024, 5, 3)),
                ("news_2024-03-09", "news", D(2024, 3, 9))]
    programs = [("news", "Morning News"), ("talk", None)]
    # Made-up article texts for the test.
    articles = [("news_2023-12-01", "Old headline", "Old body", "http://img/1", "Morning News x"),
                ("news_2023-12-01", "Another headline", "Body two", "", "Morning News y"),
                ("news_2023-12-01", None, "Draft", None, None),
                ("news_2024-03-10", "Done already", "Body", "http://img/2", "Morning News z"),
                ("talk_2024-04-01", None, "Draft only", None, None),
                ("talk_2024-05-02", "Tale", "Body", None, "Talk x")]
    sentiment = [("news_2023-12-01", "70", "20", "10"), ("news_2023-12-01", None, "5", "5")]
    folder = os.path.join(tempfile.mkdtemp(prefix="castdesk-test-reuse-"), "tables")
    _write_tables(spark, folder, {"transcripts": transcripts, "podcasts": podcasts,
                                  "programs": programs, "articles": articles,
                                  "sentiment": sentiment})
    got = plans.reusable_articles(spark, folder)
    assert {r.podcast for r in got.collect()} == {
        "news_2024-03-01", "news_2024-03-09", "talk_2024-05-03"}
    assert_same(got, duck(folder), plans.REUSABLE_ARTICLES_SQL)


def test_fingerprints_are_short_and_tell_segments_apart(spark):
    df = spark.createDataFrame(_episode("show_2024-01-01", WORDS), TRANSCRIPTS)
    prints = [bytes(r.fingerprint) for r in tr.segment_prints(tr.current_segments(df)).collect()]
    assert len(set(prints)) == len(WORDS) and {len(p) for p in prints} == {16}
