"""Score toxicity by matching clauses with a weighted finite-state grammar.

A clause is read as the marks of its words. Five small weighted transducers for
insults, threats, negation, targets and reported speech each pass the marks on: the first two
pick one word that offends, the others weigh it by what else the clause says.
Composed, they are one machine, and a clause weighs the sum of all the machine's
paths, so every offending word counts once. "You are not an
idiot" and "she said he was an idiot" weigh less than "you idiot"; a threat
counts only with a target. A document's score is a
logistic function of the weight of all its clauses and of its length.

The insult stems, their weights and the logistic function are learnt from
labelled documents. Stems also cover inflected words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from castdesk.llm.staging import stage
from castdesk.llm.transducers import Transducer
from castdesk.operators.inference import ship_package

#: Labelled documents of either class that are learnt from, at most about.
LEARN_DOCUMENTS = 3_000
#: Lengths of the word beginnings tried as stems.
STEM_LENGTHS = (4, 5, 6, 8)
#: Words that insult on their own, for corpora with few or no labels.
INSULTS = ("idiot", "moron", "scumbag", "imbecile", "dumbass", "asshole", "bastard", "arschloch",
           "vollidiot", "connard", "salope", "gilipollas", "pendejo")
THREATS = frozenset("kill hurt destroy beat stab shoot burn strangle töten umbringen verletzen "
                    "tuer frapper matar golpear".split())
TARGETS = frozenset("you your u him her them he she they dich dir du euch ihn sie te toi tu vous "
                    "lui ti usted ustedes".split())
NEGATIONS = frozenset("not never isn't aren't wasn't nicht kein keine nie pas jamais nunca "
                      "ni".split())
REPORTS = frozenset("said says quoted called wrote claims sagte schrieb dit écrit dijo "
                    "escribió".split())
_CLAUSE_END = ".!?;\n"
_FIRST_CLAUSE_END = re.compile(f"[{_CLAUSE_END}]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Weight of a threat, and what the other marks do to the weight of a clause's match.
THREAT_WEIGHT, WITH_TARGET, NEGATED, REPORTED = 6.0, 1.25, 0.25, 0.5
#: Words over which a negation reaches forward.
NEGATION_REACH = 3


#: What a word can do in a clause: one mark of each group, or none.
_MARKS = [frozenset(marks) - {""} for marks in product(
    ("", "insult", "threat"), ("", "target"), ("", "negation"), ("", "report"))]
_NO_MARKS: frozenset[str] = frozenset()
_GROUPS = {"threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}
_WORD_MARKS = {word: frozenset(mark for mark, words in _GROUPS.items() if word in words)
               for word in frozenset().union(*_GROUPS.values())}
#: A mark that the machine puts on the word it picked.
PICKED = "picked"


def insult_picker() -> Transducer:
    """Picks one insult, or none."""
    def step(state, marks):
        stay = [(marks, state, 1.0)]
        if "insult" in marks and state == "open":
            return [*stay, (marks | {PICKED}, "done", 1.0)]
        return stay

    return Transducer.of("open", _MARKS, step, lambda state: 1.0)


def threat_picker() -> Transducer:
    """Picks one threat if no insult is picked; refuses a clause without any pick."""
    def step(state, marks):
        if PICKED in marks:
            return [(marks, "done", 1.0)] if state == "open" else []
        stay = [(marks, state, 1.0)]
        if "threat" in marks and state == "open":
            return [*stay, (marks | {PICKED}, "done", 1.0)]
        return stay

    return Transducer.of("open", _picked_marks(), step, lambda state: float(state == "done"))


def negation_weigher() -> Transducer:
    """Weakens a picked word that is at most NEGATION_REACH words after a negation."""
    def step(left, marks):
        left = NEGATION_REACH + 1 if "negation" in marks else left
        return [(marks, max(0, left - 1), NEGATED if left and PICKED in marks else 1.0)]

    return Transducer.of(0, _picked_marks(), step, lambda state: 1.0)


def target_weigher() -> Transducer:
    """Strengthens an insult in a clause with a target; drops a threat in one without."""
    def step(state, marks):
        kind, target = state
        if PICKED in marks:
            kind = "insult" if "insult" in marks else "threat"
        return [(marks, (kind, target or "target" in marks), 1.0)]

    ends = {("insult", True): WITH_TARGET, ("insult", False): 1.0, ("threat", True): 1.0}
    return Transducer.of(("", False), _picked_marks(), step, lambda state: ends.get(state, 0.0))


def report_weigher() -> Transducer:
    """Weakens a clause that reports what someone said."""
    return Transducer.of(
        False, _picked_marks(), lambda state, marks: [(marks, state or "report" in marks, 1.0)],
        lambda state: REPORTED if state else 1.0)


def _picked_marks() -> list[frozenset[str]]:
    return _MARKS + [marks | {PICKED} for marks in _MARKS if marks & {"insult", "threat"}]


@cache
def clause_machine() -> Transducer:
    """The five transducers composed."""
    return (insult_picker().then(threat_picker()).then(negation_weigher())
            .then(target_weigher()).then(report_weigher()))


@cache
def _numbered_machine() -> tuple[dict[frozenset[str], list[list[tuple[int, float, bool]]]],
                                 list[float], int]:
    """The composed machine with numbered states: steps by marks and state, ends, start."""
    machine = clause_machine()
    number = {state: n for n, state in enumerate(dict.fromkeys(s for s, _ in machine.arcs))}
    steps = {marks: [[(number[after], factor, PICKED in written)
                      for written, after, factor in machine.arcs[state, marks]]
                     for state in number] for marks in _MARKS}
    return steps, [machine.final.get(state, 0.0) for state in number], number[machine.start]


@dataclass(frozen=True)
class Grammar:
    """Insult stems with their weights, and the logistic function of a document.

    ``curve`` holds the constant and the factors of log(1 + weight) and
    log(1 + characters).
    """

    stems: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 2.5, 0.0)

    def matcher(self) -> ahocorasick.Automaton:
        """Finds where a clause may hold an insult or a threat."""
        starts = ahocorasick.Automaton()
        for stem in {*self.stems, *THREATS}:
            starts.add_word(stem, len(stem))
        starts.make_automaton()
        return starts

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.stems), default=0)

    def insult(self, word: str) -> float:
        """Weight of the longest stem that ``word`` begins with, or 0."""
        for end in range(min(len(word), self._longest), 2, -1):
            if (weight := self.stems.get(word[:end])) is not None:
                return weight
        return 0.0

    def marks(self, word: str) -> tuple[frozenset[str], float]:
        """What ``word`` can do in a clause, and its weight if it offends."""
        marks = _WORD_MARKS.get(word, _NO_MARKS)
        if "threat" in marks:
            return marks, THREAT_WEIGHT
        weight = self.insult(word)
        return (marks | {"insult"} if weight else marks), weight

    def clause_weight(self, words: list[str]) -> float:
        """Sum of the composed machine's paths over one clause."""
        steps, ends, start = _numbered_machine()
        live = {start: 1.0}
        for word in words:
            marks, own = self.marks(word)
            table, after = steps[marks], {}
            for state, weight in live.items():
                for to, factor, picked in table[state]:
                    after[to] = after.get(to, 0.0) + weight * factor * (own if picked else 1.0)
            live = after
        return sum(weight * ends[state] for state, weight in live.items())

    def weigh(self, text: str | None, matcher: ahocorasick.Automaton) -> float:
        """Weight of all clauses of ``text``."""
        total, done = 0.0, 0
        text = (text or "").lower()
        for last, length in matcher.iter(text):
            at = last - length + 1
            if at < done or (at and text[at - 1].isalpha()):
                continue
            start = max(max(text.rfind(mark, done, at) for mark in _CLAUSE_END) + 1, done)
            end = _FIRST_CLAUSE_END.search(text, at)
            done = end.start() if end else len(text)
            total += self.clause_weight(_WORD.findall(text, start, done))
        return total


def learn_grammar(docs: DataFrame, labels: DataFrame, least_evidence: float = 35.0) -> Grammar:
    """Learn insult stems from ``docs`` by their ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Evidence for a stem is counted in distinct contexts (the words next to it),
    so a document and its copies count once. A stem is kept if the likelihood
    ratio of its counts exceeds ``least_evidence`` in favour of toxic
    documents. At most about LEARN_DOCUMENTS labels of either class are used,
    chosen by a hash of their id. Labels and documents with a null are passed
    over. Without documents of both classes, the built-in insults remain.
    """
    labels = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    stems = {word: 5.0 for word in INSULTS}
    if not toxic or not clean:
        return Grammar(stems)
    share = F.when(F.col("toxic") == 1, LEARN_DOCUMENTS / toxic).otherwise(LEARN_DOCUMENTS / clean)
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # the chosen labels are few at any size, so the other texts stay where they are
    sample = stage(docs.select("doc_id", "text").filter("text is not null")
                   .join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                   .repartition(docs.sparkSession.sparkContext.defaultParallelism),
                   "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return Grammar(stems)
    stems |= _learn_stems(sample, least_evidence)
    return Grammar(stems, _fit_curve(sample, Grammar(stems), toxic / clean))


def _learn_stems(sample: DataFrame, least_evidence: float) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with their log odds."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    contexts = (sample.select("toxic", words.alias("w"))
                .select("toxic", F.posexplode("w").alias("at", "word"), "w")
                .filter(F.length("word") > 2)
                .select("toxic", "word", F.xxhash64(F.get("w", F.col("at") - 1),
                                                    F.get("w", F.col("at") + 1)).alias("near"))
                .distinct())
    sizes = F.array(*[F.when(F.length("word") > n, F.substring("word", 1, n))
                      for n in STEM_LENGTHS], F.col("word"))
    counts = stage(contexts.groupBy("word").agg(F.sum("toxic").alias("t"),
                                                F.sum(1 - F.col("toxic")).alias("c")),
                   "toxicity-words")
    t, c = counts.agg(F.sum("t"), F.sum("c")).first()
    if not t or not c:
        return {}
    base = t / (t + c)
    found = (counts.withColumn("stem", F.explode(F.array_distinct(F.array_compact(sizes))))
             .groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    part = F.col("t") / (F.col("t") + F.col("c"))
    evidence = 2 * (F.col("t") * F.log(part / base) + F.when(
        F.col("c") > 0, F.col("c") * F.log((1 - part) / (1 - base))).otherwise(0.0))
    odds = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5) * F.lit((1 - base) / base))
    strong = (found.filter((F.col("t") > 0) & (part > base))
              .select("stem", evidence.alias("evidence"), odds.alias("odds"))
              .filter((F.col("evidence") > least_evidence) & (F.col("odds") > 2)))
    kept: dict[str, float] = {}
    # they come from a bounded sample; of stems that begin alike, the clearest stays
    for row in sorted(strong.collect(), key=lambda r: (-r["evidence"], r["stem"])):
        stem = row["stem"]
        if not any(stem.startswith(other) or other.startswith(stem) for other in kept):
            kept[stem] = min(8.0, row["odds"])
    return kept


def _fit_curve(sample: DataFrame, grammar: Grammar, odds: float) -> tuple[float, float, float]:
    """Logistic regression of the labels, for a corpus with these odds of toxic documents."""
    rows = np.array([(1.0, math.log1p(r["weight"]), math.log1p(r["chars"]), r["toxic"])
                     for r in weigh_clauses(sample, grammar, "weight").select(
                         "weight", F.length("text").alias("chars"), "toxic").toLocalIterator()])
    x, y = rows[:, :3], rows[:, 3]
    scale = np.where(y == 1, odds * (y == 0).sum() / max(1, (y == 1).sum()), 1.0)
    curve = np.zeros(3)
    for _ in range(25):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (scale * (y - p)) - 0.1 * curve
        bend = (x * (scale * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        curve += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(curve.tolist())


def weigh_clauses(docs: DataFrame, grammar: Grammar, name: str) -> DataFrame:
    """``docs`` with the weight of each text's clauses in a new column ``name``."""
    ship_package(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = grammar.matcher()
        for batch in batches:
            values = [grammar.weigh(text.as_py(), matcher) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(values, pa.float64())],
                schema=batch.schema.append(pa.field(name, pa.float64())))

    return docs.mapInArrow(weigh, StructType([*docs.schema, StructField(name, DoubleType())]))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a null text counts as empty.

    All rows and other columns are kept; a column named ``toxicity`` is replaced.
    """
    constant, slope, length = grammar.curve
    characters = F.length(F.coalesce("text", F.lit("")))
    score = F.lit(constant) + slope * F.log1p("toxicity") + length * F.log1p(characters)
    return (weigh_clauses(docs.drop("toxicity"), grammar, "toxicity")
            .withColumn("toxicity", 1 / (1 + F.exp(-score))))
