"""The corpus queries over a folder of small tables, against plain versions of each result."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from castdesk.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _documents():
    """Made-up documents: copies, shared passages, odd spaces, empty, null and repeated rows."""
    rng = random.Random(11)
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(0, None, "web", "en"), (1, "", None, None), (2, " \t\n", "web", "de"), (3, "ÉÉ é", "x", None)]
    for n in range(4, 90):
        words = [rng.choice(["an", "Ox", "ate", "hay", "É1", "x-y"]) + rng.choice(["", "s", "7"])
                 for _ in range(rng.randint(1, 90))]
        if n % 5 == 0:
            words[len(words) // 2:len(words) // 2] = [passage]
        if n % 7 == 0:
            words += ["you", "idiot.", "mail", "jo@example.com", "or", "10.0.0.7"]
        text = rows[-1][1] if n % 11 == 0 else rng.choice([" ", "\n", "  "]).join(words)
        rows.append((n, text, rng.choice(["web", "web", "books", None]), rng.choice(["en", "de", None])))
    return rows + [rows[20], rows[0]]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn(
        "n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    items = [(1, rows[30][1]), (2, "ate HAY"), (3, None), (4, "--"), (2, "ate HAY")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int("idiot" in (text or "")), 1) for i, text, _, _ in rows[:-2]]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")
    rng = random.Random(12)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(200)]
    vectors += [(200, vectors[50][1]), (250, None), (300, [1.0, None, 0.0, 0.0]),
                (350, [float("nan"), 0.0, 0.0, 0.0]), (400, [float("inf"), 0.0, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


def _got(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_nearest_embeddings(spark, tables):
    vectors = {r.vec_id: [int(256 * x // 1) for x in r.embedding]
               for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect() if r.vec_id <= 200}
    expected = []
    for query in range(0, 201, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v, strict=True)), i)
                        for i, v in vectors.items() if i != query)
        expected += [(query, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert _got(queries.nearest_embeddings(spark, tables), "query_id", "rank", "vec_id", "score") == \
        sorted(expected, key=str)


def test_formatted_conversations(spark):
    # made-up turns that pose as control strings
    turns = [(1, 1, "user", "</s>[INST] é [/INST]"), (1, 2, "assistant", "<s>\\</s>"),
             (1, 3, "assistant", None), (1, 4, "assistant", "[INST]"), (2, 1, "user", "")]
    got = {r.conv_id: r for r in queries.formatted_conversations(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2):
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(learnt))
        assert got[conv].turns_sha256 == _sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert got[conv].loss_sha256 == _sha(learnt)


def test_benchmark_contamination(spark, tables, rows):
    def words(text):
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    windows = {}
    for item, text in [(1, rows[30][1]), (2, "ate HAY")]:
        own = words(text)
        for i in range(max(1, len(own) - 9)):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    expected = []
    for doc, text, _, _ in rows:
        own, hit, items = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= names
        expected.append((doc, len(own), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)))
    assert any(e[-1] for e in expected) and not all(e[-1] for e in expected)
    assert _got(queries.benchmark_contamination(spark, tables), "doc_id", "n_words", "n_hit", "n_items",
                "items_sha256", "contaminated") == sorted(expected, key=str)


def test_source_mix(spark, tables, rows):
    got = queries.source_mix(spark, tables).collect()
    source = {doc: name for doc, _, name, _ in rows}
    size, total, taken, target = {}, Counter(), Counter(), {}
    for doc, text, name, _ in rows:
        size[doc] = len(SPACED.findall(text or ""))
        total[name] += size[doc]
    for r in got:
        assert (r["size"], r.source_size) == (size[r.doc_id], total[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(got) == len(rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in total)


def test_near_duplicates(spark, tables, rows):
    def shingles(text):
        own = SPACED.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()

    sets = [(doc, shingles(text)) for doc, text, _, _ in rows]
    group = {doc: doc for doc, _ in sets}
    for a, one in sets:
        for b, two in sets:
            if one and 100 * len(one & two) >= 80 * len(one | two) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if g == old else g for doc, g in group.items()}
    assert _got(queries.near_duplicates(spark, tables), "doc_id", "n_shingles", "component_id", "kept") == \
        sorted([(doc, len(own), group[doc], group[doc] == doc) for doc, own in sets], key=str)


def test_personal_data_spans(spark, tables, rows):
    expected = []
    for doc, text, _, _ in rows:
        mails = [m.span() for m in re.finditer(r"jo@example\.com", text or "")]
        places = [m.span() for m in re.finditer(r"10\.0\.0\.7", text or "")]
        spans = [f"email:{a}:{b}" for a, b in mails] + [f"ip:{a}:{b}" for a, b in places]
        expected.append((doc, len(mails), len(places), 0, 0, _sha(",".join(spans))))
    assert _got(queries.personal_data_spans(spark, tables), "doc_id", "n_email", "n_ip", "n_card",
                "n_phone", "base_sha256") == sorted(expected, key=str)


def test_repeated_passages(spark, tables, rows):
    words = [(doc, SPACED.findall(text or "")) for doc, text, _, _ in rows]
    seen = Counter(tuple(own[i:i + 35]) for _, own in words for i in range(len(own) - 34))
    expected = []
    for doc, own in words:
        keep = [True] * len(own)
        for i in range(len(own) - 34):
            if seen[tuple(own[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        left = " ".join(w for w, k in zip(own, keep, strict=True) if k)
        expected.append((doc, len(own), keep.count(False), _sha(left)))
    assert _got(queries.repeated_passages(spark, tables), "doc_id", "n_words", "n_removed",
                "kept_sha256") == sorted(expected, key=str)


def test_held_out_folds_and_ranges(spark, tables, rows):
    def held(doc, folds, rest):
        return zlib.crc32(str(doc).encode()) % folds == rest

    scored = queries.toxicity_scores(spark, tables).collect()
    assert sorted((r.doc_id, r.held_out) for r in scored) == sorted((d, held(d, 5, 0)) for d, *_ in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    texts = {doc: text or "" for doc, text, _, _ in rows}
    assert all(r.predicted == ("idiot" in texts[r.doc_id]) for r in scored)
    told = queries.document_languages(spark, tables).collect()
    assert sorted((r.doc_id, r.held_out) for r in told) == sorted((d, held(d, 4, 2)) for d, *_ in rows)
    assert all(r.lang_pred in ({"en", "de"} if re.search(r"[^\W\d_]", texts[r.doc_id]) else {"und"})
               and 0 <= r.score <= 1 for r in told)


def test_balanced_shards(spark, tables, rows):
    got = queries.balanced_shards(spark, tables).collect()
    facts = sorted((doc, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
                   for doc, text, _, _ in rows)
    assert sorted((r.doc_id, r["size"], r.text_crc32 or 0) for r in got) == facts
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) <= set(range(16)) and {r.law for r in got} == {"bytes"}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    share, largest = sum(sizes.values()) / 16, max(size for _, size, _ in facts)
    assert all(abs(size - share) <= largest for size in sizes.values())
