"""Section cutting: hand-worked cases and the concatenation law."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castdesk.functions.text import sections, word_count
from castdesk.operators.transcripts import (assemble_current, segments_of,
                                            split_sections)

CASES = [
    ("", [" "]),
    ("aaaa bbb. cc", ["aaaa bbb. cc "]),
    ("aaaa bbbb. cc", ["aaaa bbbb. ", "cc "]),
    ("aaaa bbbb.", ["aaaa bbbb. ", ""]),
    ("aaaa bbbb? cc dd! ee", ["aaaa bbbb? cc dd! ee "]),
    ("aaaa bbbb.\ncc dd", ["aaaa bbbb.\ncc dd "]),
    ("aaaa bbbb.  cc", ["aaaa bbbb. ", " cc "]),
    ("aaaa bbbbbb  cc. d", ["aaaa bbbbbb  cc. ", "d "]),
    ("\U0001F600\U0001F600\U0001F600\U0001F600 \U0001F600\U0001F600\U0001F600. cc",
     ["\U0001F600\U0001F600\U0001F600\U0001F600 \U0001F600\U0001F600\U0001F600. cc "]),
]


def sequential(text: str, limit: int) -> list[str]:
    """Straightforward word-by-word cutting, the rule the regex implements."""
    out, current = [], ""
    for word in text.split(" "):
        current += word + " "
        if word and word.endswith(".") and len(current) > limit:
            out.append(current)
            current = ""
    out.append(current)
    return out


def test_hand_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(sections("t", 10)).collect()]
    assert got == [e for _, e in CASES]


def test_sequential_rule_matches_hand_cases():
    for text, expected in CASES:
        assert sequential(text, 10) == expected


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab. \n?", max_size=60), min_size=1, max_size=8),
       st.integers(min_value=1, max_value=12))
def test_regex_equals_sequential_rule(spark, texts, limit):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", sections("t", limit)).collect())
    for i, t in enumerate(texts):
        assert got[i] == sequential(t, limit)
        assert "".join(got[i]) == t + " "


def test_split_sections_budget_and_counts(spark):
    df = spark.createDataFrame([("e", "aaaa bbbb. cccc dddd. ee")],
                               "podcast string, transcript string")
    rows = split_sections(df, limit=10, total=3000).orderBy("section_no").collect()
    assert [r.section for r in rows] == ["aaaa bbbb. ", "cccc dddd. ", "ee "]
    assert {r.sections for r in rows} == {3}
    assert {r.budget for r in rows} == {1000}
    assert [r.chars for r in rows] == [11, 11, 3]


def test_budget_integer_division(spark):
    for n, budget in [(1, 3000), (2, 1500), (7, 428), (3001, 0)]:
        text = " ".join(["a."] * (n - 1)) if n > 1 else "a"
        df = spark.createDataFrame([("e", text)], "podcast string, transcript string")
        rows = split_sections(df, limit=1).select("sections", "budget").distinct().collect()
        assert (rows[0].sections, rows[0].budget) == (n, budget)


def test_word_count_counts_empty_pieces(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("one",)], "t string")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [4, 1, 1]


def test_no_transcript_gives_no_section(spark):
    df = spark.createDataFrame([("e", None), ("f", "")], "podcast string, transcript string")
    assert [(r.podcast, r.section, r.sections) for r in split_sections(df).collect()] == [("f", " ", 1)]
