"""Remove passages that repeat across or within documents, by suffix automata.

A window is a number of words in a row. Every word inside a window that also
starts anywhere else is to go. Comparing each document with an automaton of
all others would not scale, so the reference is cut into shards that can be
matched on their own:

1. Each window has an anchor, the run of few words with the least hash in it.
   Equal windows have equal anchors. Anchors that occur once are passed over.
2. Around each other anchor, the windows that it stands for make up a snippet.
   Equal snippets are counted and kept once.
3. The snippets of one anchor are a reference shard. Its suffix automaton counts
   where runs end, and streaming the snippets through it tells which windows
   occur more than once.
4. A passage that very many documents hold has a different snippet in nearly
   each of them, as their own words stand at its edges. The snippets of such a
   common anchor are not matched in one shard but dealt out one by one, and
   their windows are counted by digest, which equal windows share.
5. Every document gets back the spans of its snippets' repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as SqlWindow
from pyspark.sql import functions as F

from castdesk.llm.hashing import group_bounds, hash_runs, hash_words, whole_groups
from castdesk.llm.staging import stage
from castdesk.llm.suffix_automaton import SuffixAutomaton
from castdesk.operators.inference import ship_package

#: Words of an anchor, at most.
ANCHOR_WORDS = 12
#: Snippets matched in one shard, at most. An anchor that occurs more often is common.
SHARD_SNIPPETS = 2000


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows: hash, first window and number of windows in a row.

    The anchor of a window is its leftmost run of least hash.
    """
    size = min(ANCHOR_WORDS, window)
    runs = hash_runs(words, size)
    count = len(words) - window + 1
    if count <= 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    inside = np.lib.stride_tricks.sliding_window_view(runs, window - size + 1)
    places = np.arange(count) + inside.argmin(axis=1)
    bounds = group_bounds(places)
    return runs[places[bounds[:-1]]].view(np.int64), bounds[:-1], np.diff(bounds)


def repeated_windows(snippets: list[list[bytes]], counts: list[int],
                     window: int) -> list[np.ndarray]:
    """For each snippet, whether each of its windows occurs more than once.

    ``counts`` says how often each snippet, all different, occurs.
    """
    if len(snippets) == 1:
        return [np.full(len(snippets[0]) - window + 1, counts[0] > 1)]
    numbers: dict[bytes, int] = {}
    automaton = SuffixAutomaton()
    ends = [automaton.add([numbers.setdefault(w, len(numbers)) for w in own]) for own in snippets]
    seen = [0] * len(automaton.length)
    windows = [[automaton.suffix_state(state, window) for state in own[window - 1:]]
               for own in ends]
    for states, count in zip(windows, counts, strict=True):
        for state in states:
            seen[state] += count
    return [np.array([seen[state] > 1 for state in states]) for states in windows]


def _list_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            found = [np.unique(anchors(own, window)[0], return_counts=True)
                     for own in hash_words(texts)]
            marks = np.repeat(batch.column("mark").to_numpy(), [len(own) for own, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *(own for own, _ in found)])),
                 pa.array(marks),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)]))],
                names=["anchor", "mark", "n"])
    return run


def _cut_snippets(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = batch.column("text").to_pylist()
                rows: list[tuple[int, int, int, bytes, bytes, bool]] = []
                for text, own, mark, wanted, common in zip(
                        texts, hash_words(texts), batch.column("mark").to_pylist(),
                        batch.column("anchors"), batch.column("common").to_pylist(), strict=True):
                    keys, starts, counts = anchors(own, window)
                    at = np.flatnonzero(np.isin(keys, wanted.values.to_numpy()))
                    words, often = text.split() if len(at) else [], set(common)
                    for key, start, count in zip(keys[at].tolist(), starts[at].tolist(),
                                                 counts[at].tolist(), strict=True):
                        snippet = b" ".join(words[start:start + count + window - 1])
                        digest = hashlib.blake2b(snippet, digest_size=16).digest()
                        rows.append((key, mark, start, digest, snippet, key in often))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["anchor", "mark", "start", "digest", "snippet", "common"])
    return run


def _window_digests(words: list[bytes], window: int) -> list[bytes]:
    return [hashlib.blake2b(b" ".join(words[at:at + window]), digest_size=16).digest()
            for at in range(len(words) - window + 1)]


def _match_shards(window: int):
    """Repeated parts of each snippet, or the digests of its windows if its anchor is common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            keys, counts = table.column("shard").to_numpy(), table.column("n").to_pylist()
            texts, digests = table.column("snippet").to_pylist(), table.column("digest").to_pylist()
            common = table.column("common").to_pylist()
            found: list[tuple[bytes, int, list[dict[str, int]] | None, list[bytes] | None]] = []
            bounds = group_bounds(keys).tolist()
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                snippets = [t.split(b" ") for t in texts[start:end]]
                if common[start]:
                    found += [(digest, n, None, _window_digests(own, window)) for digest, n, own in
                              zip(digests[start:end], counts[start:end], snippets, strict=True)]
                    continue
                for digest, repeated in zip(digests[start:end], repeated_windows(
                        snippets, counts[start:end], window), strict=True):
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])))
                    if len(edges):
                        found.append((digest, 0, [
                            {"start": a, "end": b + window - 1}
                            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(),
                                            strict=True)], None))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            kinds = [pa.binary(), pa.int64(), pa.list_(span), pa.list_(pa.binary())]
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["digest", "n", "parts", "windows"])
    return run


def deal_snippets(snippets: DataFrame) -> DataFrame:
    """The different snippets, how often each occurs, and the ``shard`` it is matched in.

    A shard holds all snippets of an anchor, or a single one of a common anchor.
    """
    return (snippets.groupBy("anchor", "digest")
            .agg(F.count(F.lit(1)).alias("n"), F.first("snippet").alias("snippet"),
                 F.first("common").alias("common"))
            .withColumn("shard", F.when(F.col("common"), F.xxhash64("anchor", "digest"))
                        .otherwise(F.col("anchor"))))


def _common_parts(matched: DataFrame, window: int) -> DataFrame:
    """Repeated parts of the snippets of common anchors, from the digests of their windows."""
    windows = matched.filter("windows is not null").select(
        "digest", "n", F.posexplode("windows").alias("start", "own"))
    repeated = windows.groupBy("own").agg(F.sum("n").alias("n")).filter("n > 1").select("own")
    part = F.struct(F.col("start").cast("long").alias("start"),
                    (F.col("start") + window).cast("long").alias("end"))
    return (windows.join(repeated, "own", "left_semi")
            .groupBy("digest").agg(F.collect_list(part).alias("parts")))


def _drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(),
                               strict=True):
            words = (text or b"").split()
            keep = np.ones(len(words), dtype=bool)
            for span in spans or ():
                keep[span["start"]:span["end"]] = False
            counts.append(len(words))
            removed.append(int((~keep).sum()))
            kept.append(b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)
                        if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each document without the words of repeated windows.

    Words are divided by ASCII white space and compared as they are. A word goes
    if a window of ``window`` words around it also starts anywhere else, in the
    same document included; all copies go. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined
    by one space. Null texts count as empty. Repeated rows are documents of
    their own, so their windows repeat.
    """
    ship_package(docs.sparkSession)
    # rows with the same mark have the same text and get the same spans
    rows = docs.select(F.xxhash64("doc_id", "text").alias("mark"),
                       F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))
    everywhere = SqlWindow.partitionBy("anchor")
    repeated = stage(
        rows.mapInArrow(_list_anchors(window), "anchor long, mark long, n long")
        .withColumn("n", F.sum("n").over(everywhere)).filter(F.col("n") > 1)
        .groupBy("mark").agg(
            F.collect_set("anchor").alias("anchors"),
            F.collect_set(F.when(F.col("n") > SHARD_SNIPPETS, F.col("anchor"))).alias("common")),
        "repeated-anchors")
    snippets = rows.join(repeated, "mark").mapInArrow(
        _cut_snippets(window),
        "anchor long, mark long, start long, digest binary, snippet binary, common boolean")
    shards = deal_snippets(snippets).repartition("shard").sortWithinPartitions("shard")
    found = stage(shards.mapInArrow(
        _match_shards(window), "digest binary, n long, parts array<struct<start:long,end:long>>, "
        "windows array<binary>"), "repeated-parts")
    matched = (found.filter("parts is not null").select("digest", "parts")
               .unionByName(_common_parts(found, window)))
    spans = (snippets.select("mark", "start", "digest").join(matched, "digest")
             .select("mark", F.transform("parts", lambda p: F.struct(
                 (p["start"] + F.col("start")).alias("start"),
                 (p["end"] + F.col("start")).alias("end"))).alias("parts"))
             .groupBy("mark").agg(F.flatten(F.collect_set("parts")).alias("spans")))
    return rows.join(spans, "mark", "left").mapInArrow(
        _drop_words, "doc_id long, n_words long, n_removed long, kept string")
