"""Corpus operators on small built rows, against brute-force versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from castdesk.llm import (chat, components, decontamination, language, near_duplicates,
                          personal_data, repeated_passages, toxicity)

DOCS = "doc_id long, text string, mark string, n int"


def _docs(spark, texts):
    """Documents with ids from 0 and two more columns whose names occur inside the operators."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def _random_texts(seed, count, words, letters="abcdef"):
    """Made-up texts with copies, edits, shared passages, odd spaces, empty and null ones."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "One", "é É É"]
    passage = [rng.choice(letters) for _ in range(words // 2)]
    for _ in range(count):
        own = [rng.choice(letters) + rng.choice(letters) for _ in range(rng.randint(1, words))]
        kind = rng.random()
        if kind < 0.3 and texts[-1]:
            own = texts[-1].split()
            own[rng.randrange(len(own))] = "edit"
        elif kind < 0.6:
            at = rng.randrange(len(own))
            own[at:at] = passage
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    return texts + texts[-3:]


def _shingles(text, size):
    own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


@pytest.mark.parametrize("block", [2_000, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block * 40)
    texts = _random_texts(1, 80, 60)
    sets = [_shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicate_groups(_docs(spark, texts), words=4).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i], group[i] == i)
                                       for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(_docs(spark, texts), words=4)
    assert {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if g == i}


def test_texts_that_share_an_id_or_have_none_are_judged_by_themselves(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (2, one + " end"), (2, two), (2, two), (3, two + " end"),
            (None, three), (None, three + " end"), (None, one), (4, None), (5, "")]
    got = near_duplicates.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {(r.doc_id, r.text) for r in got}
    assert len(got) == len(left) == 5
    assert left - {(None, three), (None, three + " end")} == {
        (1, one), (2, two), (4, None), (5, "")}


def test_a_chain_of_a_thousand_nodes_takes_few_steps(spark, monkeypatch):
    written, write = [], components.stage
    monkeypatch.setattr(components, "stage",
                        lambda df, label: written.append(label) or write(df, label))
    links = spark.range(1, 1_000).selectExpr("id a", "id + 1 b")
    got = components.connected_components(links)
    assert got.count() == 1_000 and {r[0] for r in got.select("component").distinct().collect()} == {1}
    assert written.count("joined") <= 15


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (80, 70)],
                                  "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {70: 70, 80: 70}


@pytest.mark.parametrize("shard", [2000, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeated_passages, "SHARD_SNIPPETS", shard)
    texts, size = _random_texts(2, 60, 50), 12
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    expected = []
    for at, own in enumerate(words):
        keep = [True] * len(own)
        for i in range(len(own) - size + 1):
            if seen[tuple(own[i:i + size])] > 1:
                keep[i:i + size] = [False] * size
        expected.append((at, len(own), keep.count(False),
                         " ".join(w for w, k in zip(own, keep, strict=True) if k)))
    got = repeated_passages.remove_repeated_passages(_docs(spark, texts), window=size)
    assert sorted(map(tuple, got.collect())) == expected


def test_shards_of_a_common_passage_stay_small(spark, monkeypatch):
    largest = []
    deal = repeated_passages.deal_snippets

    def watch(snippets):
        shards = deal(snippets)
        largest.append(shards.groupBy("shard").count().agg(F.max("count")).first()[0])
        return shards

    monkeypatch.setattr(repeated_passages, "SHARD_SNIPPETS", 10)
    monkeypatch.setattr(repeated_passages, "deal_snippets", watch)
    passage = " ".join(f"w{i}" for i in range(20))
    texts = [" ".join([*(f"a{n}x{i}" for i in range(9)), passage, f"z{n}"]) for n in range(50)]
    got = repeated_passages.remove_repeated_passages(_docs(spark, texts), window=15).collect()
    assert {r.n_removed for r in got} == {20}
    assert largest[0] <= 10


@pytest.mark.parametrize("pass_words", [300_000, 20])
def test_contamination_equals_brute_force(spark, monkeypatch, pass_words):
    monkeypatch.setattr(decontamination, "PASS_WORDS", pass_words)
    texts, window = _random_texts(3, 60, 40, "ab"), 6
    items = {1: texts[12], 2: "aa bb", 3: None, 4: "", 5: texts[20], 6: texts[20], 7: "-- !"}
    benchmark = spark.createDataFrame([*items.items(), *items.items()], "item_id long, text string")
    runs = {}
    for name, text in items.items():
        own = [w.decode() for w in decontamination.words_of(text)]
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            runs.setdefault(tuple(own[i:i + size]), set()).add(str(name))
    expected = []
    for at, text in enumerate(texts):
        own = [w.decode() for w in decontamination.words_of(text)]
        hit, found = set(), set()
        for run, names in runs.items():
            for i in range(len(own) - len(run) + 1):
                if tuple(own[i:i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found |= names
        expected.append((at, len(own), len(hit), sorted(found)))
    got = decontamination.find_contamination(_docs(spark, texts), benchmark, window).collect()
    assert sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
                  for r in got) == expected


def test_removal_cuts_passages_and_keeps_other_documents(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    own = " ".join(f"own{i}" for i in range(20))
    texts = [None, "", own, f"{own}, A b, c d e f! {own}", "a b c d e f"]
    got = decontamination.remove_contamination(_docs(spark, texts), benchmark, window=6)
    assert {r.doc_id: r.text for r in got.collect()} == {
        0: None, 1: "", 2: own, 3: f"{own}, ! {own}"}
    assert got.columns == ["doc_id", "text", "mark", "n"]


@pytest.mark.parametrize("pass_words", [300_000, 20])
def test_removal_does_not_depend_on_benchmark_parts(spark, monkeypatch, pass_words):
    monkeypatch.setattr(decontamination, "PASS_WORDS", pass_words)
    words = [f"w{i}" for i in range(60)]
    # neighbouring items share four words, fewer than a window
    items = [" ".join(words[i:i + 10]) for i in range(0, 54, 6)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    own = " ".join(f"own{i}" for i in range(70))
    apart = " x ".join([items[0], items[2], items[4], items[6]])
    texts = [f"{own} {' '.join(words[:58])} {own}", f"{apart} {' '.join(own.split()[:20])}"]
    got = decontamination.remove_contamination(_docs(spark, texts), benchmark, window=6)
    assert {r.doc_id: r.text for r in got.collect()} == {0: f"{own}  {own}"}


def test_conversations_survive_formatting(spark):
    # made-up turns that pose as control strings
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"),
             (1, 1, "assistant", "<\\/s> <</s>> [\\\\INST]"), (1, 2, None, None),
             (1, 2, None, None), (2, None, "</s>", "<image>"), (None, 1, "a", "é")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(
        rows.withColumn("parts", chat.text_parts(F.col("text")))).select(
            "*", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        for span, (role, text) in zip(got[conv].spans, own, strict=True):
            part = got[conv].formatted[span.start:span.end]
            assert span.learn == (role == "assistant")
            assert part.replace("\\", "") == text.replace("\\", "")


def test_attachments_leave_placeholders(spark):
    parts = [("text", "see <image>", None, 0.0), ("image", None, "s3://a.png", 2.0),
             ("text", "and", None, None), ("audio", None, "b.wav", 1.5)]
    rows = spark.createDataFrame([(1, 1, "user", parts)],
                                 "conv_id long, turn long, role string, parts array<struct<"
                                 "type:string,text:string,ref:string,units:double>>")
    row = chat.format_conversations(rows).first()
    assert row.formatted == "<s>[INST]user[/INST]see <\\image><image><text>and<audio></s>"
    assert [tuple(a) for a in row.attachments] == [("image", "s3://a.png", 512),
                                                   ("audio", "b.wav", 38)]


def test_personal_data_of_both_kinds(spark):
    # made-up contact data
    texts = [None, "", "é jo.doe@mail.example.com, 10.0.0.1 and 300.1.1.1",
             "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "call +1 (212) 555-0100 or (212) 555-0199.", "in 1999 we sold 20 of 35"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    found = {i: [(s.kind, texts[i][s.start:s.end]) for s in got[i].base] for i in range(2, 6)}
    assert found == {2: [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.1")],
                     3: [("card", "4111 1111 1111 1111")],
                     4: [("phone", "+1 (212) 555-0100")], 5: []}
    more = [(s.kind, texts[4][s.start:s.end]) for s in got[4].spans]
    assert ("phone", "(212) 555-0199") in more and found[4][0] in more
    assert got[0].spans == got[1].spans == got[5].spans == []


def _plain_spans(text):
    """What the four patterns find, each run over the text as it stands."""
    spans = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


@pytest.mark.parametrize("letters", ["01.", "19.@a+ ", "0123456789 -", "+12() .-", "a.@-é\n1"])
def test_patterns_equal_plain_regular_expressions(letters):
    rng = random.Random(letters)
    for _ in range(400):
        text = "".join(rng.choices(letters, k=rng.randint(0, 60)))
        assert personal_data.pattern_spans(text) == _plain_spans(text)


def test_long_numbers_are_read_once():
    start = time.perf_counter()
    assert personal_data.pattern_spans("7" * 1_000_000) == []
    assert personal_data.pattern_spans("0" * 5_000 + "1.2.3.4") == [("ip", 0, 5_007)]
    assert personal_data.pattern_spans("1.2.3." + "9" * 5_000) == []
    assert toxicity.Grammar({"idiot": 5.0}).weigh(
        "you idiot. " * 50_000, toxicity.Grammar({"idiot": 5.0}).matcher()) > 0
    assert time.perf_counter() - start < 10


def test_toxicity_reads_clauses(spark):
    grammar = toxicity.Grammar({"idiot": 5.0})
    matcher = grammar.matcher()
    weigh = {t: grammar.weigh(t, matcher) for t in (
        "You idiot.", "You are not an idiot.", "He said you idiot.", "An idiotic idea", "videots",
        "I kill time", "I kill you", "")}
    assert weigh["You idiot."] > weigh["He said you idiot."] > weigh["You are not an idiot."] > 0
    assert weigh["An idiotic idea"] > 0 and weigh["I kill you"] > 0
    assert weigh["videots"] == weigh["I kill time"] == weigh[""] == 0
    scored = toxicity.score_toxicity(_docs(spark, [None, "", "you idiot"]), grammar)
    scores = {r.doc_id: r.toxicity for r in scored.collect()}
    assert scores[0] == scores[1] < 0.5 < scores[2]


def test_composed_clause_machine_equals_its_parts_in_turn():
    grammar = toxicity.Grammar({"idiot": 5.0, "moro": 3.0})
    parts = [toxicity.insult_picker(), toxicity.threat_picker(), toxicity.negation_weigher(),
             toxicity.target_weigher(), toxicity.report_weigher()]
    rng = random.Random(8)
    words = "idiotic moron kill hurt you not never said a b c".split()
    for _ in range(300):
        clause = rng.choices(words, k=rng.randint(0, 7))
        marks, own = zip(*map(grammar.marks, clause), strict=True) if clause else ((), ())
        tapes = {marks: 1.0}
        for part in parts:
            written = Counter()
            for tape, weight in tapes.items():
                for after, factor in part.rewrite(tape).items():
                    written[after] += weight * factor
            tapes = written
        assert tapes == pytest.approx(toxicity.clause_machine().rewrite(marks))
        total = sum(weight * own[[toxicity.PICKED in m for m in tape].index(True)]
                    for tape, weight in tapes.items())
        assert grammar.clause_weight(clause) == pytest.approx(total)
        assert grammar.clause_weight(clause) == pytest.approx(_plain_weight(grammar, clause))


def _plain_weight(grammar, clause):
    """The weight of a clause, stated word by word."""
    target, total = any(w in toxicity.TARGETS for w in clause), 0.0
    for at, word in enumerate(clause):
        near = clause[max(0, at - toxicity.NEGATION_REACH):at + 1]
        force = toxicity.NEGATED if toxicity.NEGATIONS & set(near) else 1.0
        if word in toxicity.THREATS:
            total += toxicity.THREAT_WEIGHT * force * target
        else:
            total += grammar.insult(word) * force * (toxicity.WITH_TARGET if target else 1.0)
    return total * (toxicity.REPORTED if toxicity.REPORTS & set(clause) else 1.0)


def test_very_long_words_are_weighed_at_once():
    grammar = toxicity.Grammar({"idiot": 5.0})
    start = time.perf_counter()
    assert grammar.weigh("idiot" + "x" * 3_000_000, grammar.matcher()) == 5.0
    assert time.perf_counter() - start < 5


def test_toxicity_without_labels_keeps_the_built_in_insults(spark):
    docs = _docs(spark, ["a harmless text", None])
    for rows in ([], [(0, 1)], [(0, 0), (1, 1)], [(7, 0), (8, 1), (None, 1), (0, None)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert toxicity.learn_grammar(docs, labels).stems.keys() == set(toxicity.INSULTS)


def test_forward_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab"]
    weights = np.random.default_rng(1).random((len(pieces), 2))
    model = language.SegmentModel(["x", "y"], pieces, weights, np.ones(2))

    def total(text, k):
        if not text:
            return 1.0
        return sum(weights[i, k] * total(text[len(p):], k) for i, p in enumerate(pieces)
                   if text.startswith(p))

    words = ["a", "ab", "abba", "aabab"]
    expected = [[np.log(total("▁" + w, k)) for k in (0, 1)] for w in words]
    assert np.allclose(model.forward(words), expected)
    assert np.isfinite(model.forward(["ü" * 5_000])).all()


def test_without_known_languages_every_text_is_undetermined(spark):
    rows = spark.createDataFrame([("some words", None), (None, "en")], "text string, lang string")
    model = language.learn_languages(rows, language.read_pieces())
    got = language.identify_language(_docs(spark, ["some words", None]), model).collect()
    assert [(r.lang_pred, r.lang_score) for r in got] == [("und", 0.0)] * 2


def test_number_signs_are_no_letters():
    assert language.letter_words("½ ² ① 12_") == []
    assert language.letter_words("Ab x²y Été_3") == ["ab", "x", "y", "été"]


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    sounds = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "ber"]}
    rows = [(" ".join("".join(rng.choices(own, k=3)) for _ in range(20)), lang)
            for lang, own in sounds.items() for _ in range(30)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"),
                                     language.read_pieces())
    texts = [None, "", "12 !?", "Katomi mikato", "schungber berung"]
    got = {r.doc_id: r.lang_pred for r in
           language.identify_language(_docs(spark, texts), model).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "xx", 4: "yy"}
