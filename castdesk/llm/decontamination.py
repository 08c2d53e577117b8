"""Find and remove benchmark passages in training documents.

The benchmark's items, as lower-case words, are indexed by a generalised suffix
automaton. A document's words are streamed through it, which gives at every
word the length of the longest passage ending there that also occurs in an
item. A passage at least as long as a window is a hit, and so is an item that
is shorter than a window and occurs whole.

Most of a corpus shares no passage with the benchmark. So a document is first
cut into runs of words whose neighbouring pairs all occur in the benchmark.
Every passage to find lies within such a run, and only runs that are long enough
are streamed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castdesk.llm.suffix_automaton import SuffixAutomaton
from castdesk.operators.inference import ship_package

#: Words of the benchmark indexed at once. A larger benchmark takes more passes.
PASS_WORDS = 300_000
#: Lower-cases A-Z and blanks all other ASCII characters but digits and letters.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                    else 32 for b in range(256))


def words_of(text: str | bytes | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all non-ASCII characters."""
    if text is None:
        return []
    raw = text.encode() if isinstance(text, str) else text
    return raw.translate(_WORD_BYTES).split()


class ItemAutomaton(SuffixAutomaton):
    """Automaton of items' word sequences that knows which items a passage is from."""

    def __init__(self, items: list[list[int]], window: int):
        super().__init__()
        self.window = window
        ends: dict[int, list[int]] = {}
        # short items that end at a state, as (length, item)
        self._short: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(items):
            states = self.add(words)
            for state in states:
                ends.setdefault(state, []).append(number)
            if 0 < len(words) < window:
                self._short.setdefault(states[-1], []).append((len(words), number))
        self._items = self._gather(ends)
        self._ends_short = self._suffix_has_short()

    def _gather(self, ends: dict[int, list[int]]) -> dict[int, frozenset[int]]:
        """Items holding the last ``window`` words of a state, by the state of those words."""
        found: dict[int, set[int]] = {}
        for state, numbers in ends.items():
            if self.length[state] >= self.window:
                found.setdefault(self.suffix_state(state, self.window), set()).update(numbers)
        return {state: frozenset(numbers) for state, numbers in found.items()}

    def _suffix_has_short(self) -> list[bool]:
        has = [False] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            has[state] = state in self._short or has[self.link[state]]
        return has

    def stream(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of the words that lie in a found passage, and the items found."""
        state, length = 0, 0
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= self.window:
                spans.append((at - length, at))
                items |= self._items[self.suffix_state(state, self.window)]
            if self._ends_short[state]:
                suffix = state
                while suffix > 0:
                    for size, number in self._short.get(suffix, ()):
                        if size <= length:
                            spans.append((at - size, at))
                            items.add(number)
                    suffix = self.link[suffix]
        return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


class BenchmarkMatcher:
    """Finds the passages of benchmark items, given as (name, text), in documents."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = [(name, words_of(text)) for name, text in items]
        words = [(name, own) for name, own in words if own]
        self.names = [name for name, _ in words]
        self.vocabulary: dict[bytes, int] = {}
        coded = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in own]
                 for _, own in words]
        self.automaton = ItemAutomaton(coded, window)
        self.shortest = min((min(len(own), window) for own in coded), default=0)
        self.base = len(self.vocabulary) + 1
        self.pairs = np.unique(np.array(
            [a * self.base + b for own in coded for a, b in zip(own, own[1:], strict=False)],
            dtype=np.int64))
        self.size = 1 << 22
        self.seen = np.zeros(self.size, dtype=bool)
        self.seen[self._slot(self.pairs)] = True

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs * np.int64(0x9E3779B97F4A7C1 | 1) >> np.int64(17)) & np.int64(self.size - 1)

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Merged spans of hit words, and the names of the items found."""
        if not self.names or len(words) < self.shortest:
            return [], []
        known = self.vocabulary.get
        codes = np.array([known(w, 0) for w in words], dtype=np.int64)
        if self.shortest == 1:
            runs = [(0, len(codes))]
        else:
            pairs = codes[:-1] * self.base + codes[1:]
            joined = np.zeros(len(codes) + 1, dtype=np.int8)
            joined[1:-1] = self.seen[self._slot(pairs)] & (codes[:-1] > 0) & (codes[1:] > 0)
            steps = np.diff(joined)
            starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) + 1
            long = ends - starts >= self.shortest
            runs = zip(starts[long].tolist(), ends[long].tolist(), strict=True)
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in runs:
            found, numbers = self.automaton.stream(codes[start:end].tolist())
            items |= numbers
            spans += [(start + a, start + b) for a, b in found]
        return merge_spans(spans), sorted({self.names[n] for n in items})


def benchmark_matchers(benchmark: DataFrame, window: int) -> list[BenchmarkMatcher]:
    """Index the benchmark in parts of about PASS_WORDS words, or one item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text",
                             F.octet_length("text").alias("bytes")).filter("bytes > 0")
    total = items.agg(F.sum("bytes")).first()[0] or 0
    parts = int(total // (4 * PASS_WORDS)) + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return [BenchmarkMatcher([(r["name"] or "", r["text"])
                              for r in items.filter(part == n).toLocalIterator()], window)
            for n in range(parts)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Passages of benchmark items in each document.

    Returns ``doc_id``, ``n_words``, ``spans`` (start and end of the hit words by
    word number, merged, end exclusive) and ``items`` (ids of the items with a
    passage in the document, sorted as strings). A passage is ``window`` words of
    an item in a row, or the whole item if it is shorter. Null and empty texts
    have no words; items without words are never found; a null item id is "". A
    repeated document is a row of its own. The index is built on the driver and
    sent to the executors; a benchmark over PASS_WORDS words takes one pass over
    the documents for each such part, and the passes' results are merged.
    """
    ship_package(docs.sparkSession)
    schema = ("doc_id long, mark long, n_words long, "
              "spans array<struct<start:long,end:long>>, items array<string>")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("mark"),
                       F.col("text").cast("binary").alias("text"))
    context = docs.sparkSession.sparkContext
    found = [rows.mapInArrow(_finder(context.broadcast(matcher)), schema)
             for matcher in benchmark_matchers(benchmark, window)]
    if len(found) == 1:
        return found[0].drop("mark")
    return _merge_passes(found)


def _finder(shared):
    arrow = pa.schema([
        ("doc_id", pa.int64()), ("mark", pa.int64()), ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = shared.value
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                hits, names = matcher.match(words)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in hits])
                items.append(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"), pa.array(counts, pa.int64()),
                 pa.array(spans, arrow.field("spans").type),
                 pa.array(items, arrow.field("items").type)], schema=arrow)
    return run


def _merge_passes(found: list[DataFrame]) -> DataFrame:
    """One row per document from one row per document and pass."""
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    # equal documents have equal results, so they are merged and then repeated
    merged = every.groupBy("doc_id", "mark", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count(F.lit(1)) / len(found)).cast("int").alias("_copies"))
    joined = F.aggregate(
        "spans", F.array().cast("array<struct<start:long,end:long>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return (merged.withColumn("spans", joined)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("doc_id", "n_words", "spans", "items"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans``, from each first to each last letter."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                         most_words: int = 200, most_share: float = 0.5) -> DataFrame:
    """``docs`` without the benchmark's passages.

    A passage is cut out of its text. A document is dropped if a single passage
    has more than ``most_words`` words, or if passages make up more than
    ``most_share`` of its words. All other rows and columns stay as they are,
    null and empty texts included. The passages of all parts of the benchmark are
    found in the original text and judged together, so the result does not depend
    on how the benchmark is divided.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast(matcher) for matcher in benchmark_matchers(benchmark, window)]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, keep = [], []
            for value in batch.column(at):
                text = value.as_py()
                words = words_of(text)
                spans = merge_spans([s for part in parts for s in part.value.match(words)[0]])
                hit = sum(b - a for a, b in spans)
                keep.append(not spans or hit <= most_share * len(words)
                            and max(b - a for a, b in spans) <= most_words)
                texts.append(cut_spans(text.encode(), spans).decode() if spans else text)
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(
                pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
