"""Jobs without reference SQL, checked against brute-force versions.

The model-driven jobs run with the deterministic extractive backend, whose
replies can be recomputed row by row in plain Python.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from castdesk.plans import runs, transcripts
from castdesk.plans.transcripts import SECTION_QUANTILES
from tests.conftest import data_dir


def test_section_length_quantiles_within_rank_tolerance(spark):
    tables = data_dir("sf0.01")
    lengths = sorted(r.chars for r in transcripts.split_sections(spark, tables).collect())
    n = len(lengths)
    got = {r.q: (r.chars, r.sections) for r in
           transcripts.section_length_quantiles(spark, tables).collect()}
    assert set(got) == set(SECTION_QUANTILES)
    for q, (chars, total) in got.items():
        assert total == n
        if q == 1.0:
            assert chars == lengths[-1]
            continue
        ranks = [i + 1 for i, v in enumerate(lengths) if v == chars]
        assert ranks, chars
        lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
        assert any(lo <= r <= hi for r in ranks), (q, chars, ranks[0], ranks[-1], n)


def test_section_summaries_do_not_cut_the_transcripts_again(spark):
    got = runs.summarize_sections(spark, data_dir("sf0.001"), runs.extractive_backend)
    assert not [name for name in got.inputFiles() if "transcripts.parquet" in name]


def test_condense_joins_summaries_with_spaces(spark):
    tables = data_dir("sf0.001")
    sums = runs.summarize_sections(spark, tables, runs.extractive_backend).collect()
    by_episode: dict[str, list] = {}
    for r in sums:
        by_episode.setdefault(r.podcast, []).append((r.section_no, r.summary))
    got = {r.podcast: r.combined for r in
           runs.condense_transcripts(spark, tables, runs.extractive_backend).collect()}
    assert set(got) == set(by_episode)
    for podcast, parts in by_episode.items():
        assert got[podcast] == "".join(s + " " for _, s in sorted(parts))


def test_build_requests_covers_every_task(spark):
    tables = data_dir("sf0.001")
    reqs = runs.build_requests(spark, tables)
    counts = {r.task: r["count"] for r in reqs.groupBy("task").count().collect()}
    sections = transcripts.split_sections(spark, tables).filter(F.col("chars") > 0).count()
    assert counts["section"] == sections
    assert counts["article"] == counts["sentiment"]
    assert counts["headline"] == counts["image_query"]
    first = reqs.filter(F.col("task") == "section").first()
    assert [m.role for m in first.messages] == ["system", "user", "assistant", "user"]
    assert str(first.budget) in first.messages[0].content
