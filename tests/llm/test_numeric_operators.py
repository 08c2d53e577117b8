"""Top-k search, source mix and shards on small built rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from castdesk.llm import mixing, sharding, topk


@pytest.mark.parametrize("clusters", [1, 12])
def test_top_k_equals_brute_force(spark, monkeypatch, clusters):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 400)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 60, (clusters, 6))
    rows = [(i, (centres[i % clusters] + rng.normal(0, 8, 6)).astype(int).tolist())
            for i in range(900)]
    rows += [(900, rows[0][1]), (901, rows[0][1]), (902, None), (903, [1, None, 2, 3, 4, 5]),
             (None, rows[0][1]), (904, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in topk.nearest_by_product(vectors, vectors.filter("vec_id % 20 = 0"), 5).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    known = [(i, v) for i, v in rows if i is not None and v and None not in v and len(v) == 6]
    for query, own in known:
        if query % 20 == 0:
            best = sorted((-int(np.dot(own, v)), i) for i, v in known if i != query)[:5]
            assert sorted(got.pop(query)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got


def test_pairs_of_inner_nodes_are_dropped_whole():
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 500, (8, 6))
    vectors = (centres[np.arange(8_000) % 8] + rng.normal(0, 5, (8_000, 6))).round()
    queries, ids = vectors[:1_600], np.arange(8_000)
    search = topk.DualTreeSearch(queries, ids[:1_600], vectors, ids, 5)
    inner = [(a, b) for a, b in search.dropped
             if search.left.children[a] and search.right.children[b]]
    assert len(inner) >= 8
    scores = queries @ vectors.T
    scores[ids[:1_600], ids[:1_600]] = -np.inf
    best = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :5]
    query, found, _ = search.found()
    assert (query == np.repeat(ids[:1_600], 5)).all() and (found == best.ravel()).all()


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "abcd"[min(3, int(rng.exponential(1)))], int(rng.integers(0, 500)))
            for i in range(4_000)] + [(5_000, None, 40), (5_000, None, 40), (None, "a", 3)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan_mix(sizes).collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in plan) == Counter(rows)
    total, taken, target = Counter(), Counter(), {}
    for r in plan:
        total[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    open_sources = {}
    for source, weight in zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True):
        assert target[source] <= 2 * total[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 500
        if target[source] < 2 * total[source] - 1e-6:
            open_sources[source] = target[source] / weight
    assert len({round(level, 3) for level in open_sources.values()}) <= 1
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(sizes).collect()))
    assert mixing.plan_mix(sizes.limit(0)).count() == 0


def test_mixed_rows_without_ids_come_near_their_target(spark):
    rows = [(i if i % 2 else None, f"w{i} " * 10 if i % 3 else "same text", "ab"[i % 5 == 0], 7)
            for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int")
    plan = mixing.plan_mix(docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size")))
    target = {r.source: r.target for r in plan.select("source", "target").distinct().collect()}
    got = mixing.mix_documents(docs)
    assert got.columns == docs.columns
    taken = Counter()
    for r in got.collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in target)


def test_shards_are_contiguous_and_balanced(spark):
    rng = np.random.default_rng(7)
    rows = [(i, "é" * int(rng.integers(0, 200)), "x") for i in range(1_000)]
    rows += [(7, rows[7][1], "x"), (None, None, None), (2_000, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.assign_shards(sharding.document_sizes(docs), 7,
                                    ["doc_id", "text_crc32"]).collect()
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append((r.slot, -1 if r.doc_id is None else r.doc_id, r["size"]))
    before, share = -2, sum(r["size"] for r in placed) / 7
    assert sorted(shards) == list(range(7))
    for shard in range(7):
        own = sorted(shards[shard])
        assert [slot for slot, _, _ in own] == list(range(len(own)))
        ids = [i for _, i, _ in own]
        assert ids == sorted(ids) and ids[0] >= before
        assert abs(sum(size for _, _, size in own) - share) <= 401
        before = ids[-1]
    dealt = sharding.shard_documents(docs, 7)
    assert dealt.columns == ["doc_id", "text", "shard"] and dealt.count() == len(rows)
    assert {(r.doc_id, r.shard) for r in dealt.collect()} == {(r.doc_id, r.shard) for r in placed}
    assert sharding.shard_documents(docs.limit(0), 7).count() == 0
