"""Estimated scores on made-up texts: noise, one telling word, own scores, few rows."""

from __future__ import annotations

import random

import pytest

from castdesk.operators.estimates import estimate_scores

TEXTS = "podcast string, text string, positive int"


def _rows(count, decided):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(count):
        own = rng.sample(words, 60)
        high = rng.random() < 0.5
        score = rng.randint(0, 100)
        if decided:
            own += ["Sunny"] * high
            score = rng.randint(60, 100) if high else rng.randint(0, 40)
        rows.append((f"p{i}", " ".join(own), score if i % 10 else None))
    return rows


def _errors(rows):
    scored = [r for r in rows if r.positive is not None]
    mean = sum(r.positive for r in scored) / len(scored)
    return (sum(abs(r.estimate - r.positive) for r in scored),
            sum(abs(mean - r.positive) for r in scored))


@pytest.mark.parametrize(("decided", "most"), [(False, 1.05), (True, 0.6)])
def test_estimates_follow_telling_words_only(spark, decided, most):
    rows = _rows(600, decided)
    got = estimate_scores(spark.createDataFrame(rows, TEXTS)).collect()
    assert len(got) == 600 and all(0 <= r.estimate <= 100 for r in got)
    error, base = _errors(got)
    assert error <= most * base
    own = {r.podcast: r.estimate for r in got}
    changed = [(p, t, 100 - s if p == "p7" else s) for p, t, s in rows]
    again = estimate_scores(spark.createDataFrame(changed, TEXTS)).filter("podcast = 'p7'").first()
    assert again.estimate == own["p7"]


def test_few_scores(spark):
    def estimates(rows):
        got = estimate_scores(spark.createDataFrame(rows, TEXTS)).collect()
        return {r.podcast: r.estimate for r in got}

    assert estimates([]) == {}
    assert estimates([("a", "", None)]) == {"a": None}
    assert estimates([("a", "x", 40), ("b", "x", None)]) == {"a": None, "b": 40}
    assert estimates([("a", "x", 40), ("b", "x", 80)]) == {"a": 80, "b": 40}
