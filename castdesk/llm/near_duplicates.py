"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. A document is the set of its word shingles. Documents with equal sets are
   one class, and only one of each class goes on.
2. Each class gets a MinHash signature. Classes that agree in a whole band of it
   are candidates.
3. Candidates compare their signatures batch by batch. After each batch, the
   matches so far give the posterior distribution of their similarity, and a
   pair is dropped once it is almost surely not similar enough. The survivors
   make up families.
4. Within a family, the full sets decide which documents are linked.

Neither step lists all pairs of a group: comparisons run on arrays inside a
task, and only links that join something new are returned. Large buckets and
families are dealt into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castdesk.llm.components import connected_components
from castdesk.llm.hashing import group_bounds, hash_runs, hash_words, mix, whole_groups
from castdesk.llm.staging import stage
from castdesk.operators.inference import ship_package

#: Bands of the signature, hashes in a band, and hashes compared at a time.
BANDS, BAND_HASHES, BATCH_HASHES = 32, 5, 32
#: Chance accepted of dropping a pair that is similar enough.
MISS = 1e-5
#: Rows of a bucket's block, and shingles of a family's block.
BLOCK_ROWS, BLOCK_SHINGLES = 2_000, 1_500_000
_HASHES = BANDS * BAND_HASHES
_RANDOM = np.random.default_rng(20)
_SLOPES = (_RANDOM.integers(0, 1 << 32, _HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _RANDOM.integers(0, 1 << 32, _HASHES, dtype=np.uint32)[:, None]


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles.

    A text of fewer than ``words`` words has one shingle, all of it; a text
    without words has none.
    """
    for own in hash_words([(t or "").encode() for t in texts], lower=True):
        short = min(len(own), words)
        runs = hash_runs(own, short) if short else own
        yield np.unique(runs if short == words else runs + np.uint64(short))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte for each hash function: the last of the least value over the set."""
    least = np.full(_HASHES, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2_048):
        part = values[start:start + 2_048] * _SLOPES + _SHIFTS
        np.minimum(least, part.min(axis=1), out=least)
    return (mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)


def least_matches(similarity: float, miss: float = MISS) -> list[tuple[int, int]]:
    """For each batch, the hashes compared so far and the matches needed to go on.

    With m matches out of n and every similarity equally likely beforehand, the
    posterior is a beta distribution. A pair goes on while the probability of
    ``similarity`` or more is at least ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(BATCH_HASHES, _HASHES + 1, BATCH_HASHES):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                needed.append((n, m))
                break
    return needed


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, signatures = [], [], []
            for own in shingle_sets(batch.column("text").to_pylist(), words):
                sizes.append(len(own))
                # two sums of mixed hashes identify the set
                both = [own.sum(dtype=np.uint64), mix(own ^ np.uint64(77)).sum(dtype=np.uint64)]
                marks.append(np.array(both, dtype=np.uint64).tobytes())
                signatures.append(signature(own).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(marks, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "mark", "signature"])
    return run


class _Joined:
    """Which rows have been joined, as a forest over their positions."""

    def __init__(self, count: int):
        self.parent = np.arange(count)

    def join(self, a: int, b: int) -> bool:
        """Join the trees of two rows; whether they were apart."""
        a, b = self._top(a), self._top(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b

    def _top(self, a: int) -> int:
        while self.parent[a] != a:
            self.parent[a] = a = self.parent[self.parent[a]]
        return a

    def tops(self) -> np.ndarray:
        while True:
            onward = self.parent[self.parent]
            if (onward == self.parent).all():
                return onward
            self.parent = onward


def _bucket_links(needed: list[tuple[int, int]], similarity: float):
    """Links between the rows of a bucket whose signatures stay similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            keys = table.column("bucket").to_numpy()
            ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()),
                                  dtype=np.uint8).reshape(len(keys), _HASHES)
            bounds = group_bounds(keys)
            after = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(keys))
            joined, links = _Joined(len(keys)), []
            tops = joined.tops()
            for apart in range(1, int(np.diff(bounds).max())):
                left = np.flatnonzero(after > apart)
                left = left[tops[left] != tops[left + apart]]
                small = np.minimum(sizes[left], sizes[left + apart])
                left = left[small >= similarity * np.maximum(sizes[left], sizes[left + apart])
                            - 1e-9]
                matches, done = np.zeros(len(left), dtype=np.int64), 0
                for n, least in needed:
                    matches += (signs[left, done:n] == signs[left + apart, done:n]).sum(axis=1)
                    left, matches, done = left[matches >= least], matches[matches >= least], n
                links += [(ids[a], ids[a + apart]) for a in left.tolist()
                          if joined.join(a, a + apart)]
                if len(left):
                    tops = joined.tops()
            yield _links(links)
    return run


def _family_links(words: int, percent: int):
    """Links between a family's documents whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "family"):
            keys, ids = table.column("family").to_numpy(), table.column("doc_id").to_numpy()
            bounds, links = group_bounds(keys), []
            texts = table.column("text")
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                sets = list(shingle_sets(texts.slice(start, end - start).to_pylist(), words))
                links += [(ids[start + a], ids[start + b]) for a, b in link_sets(sets, percent)]
            yield _links(links)
    return run


def link_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by a Jaccard similarity of ``percent`` or more.

    From each set reached, all sets not yet reached are compared with it at once.
    """
    left = np.array([i for i, own in enumerate(sets) if len(own)], dtype=int)
    if len(left) < 2:
        return
    names, codes = np.unique(np.concatenate([sets[i] for i in left]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in left])
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked, reached = np.zeros(len(names), dtype=bool), []
    waiting = np.arange(len(left))
    while len(waiting):
        if reached:
            at = reached.pop()
        else:
            at, waiting = int(waiting[0]), waiting[1:]
            codes = np.concatenate([own[i] for i in waiting]) if len(waiting) else codes[:0]
        if not len(waiting):
            return
        marked[own[at]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[waiting])[:-1]])
        shared = np.add.reduceat(marked[codes].astype(np.int64), starts)
        marked[own[at]] = False
        near = 100 * shared >= percent * (sizes[at] + sizes[waiting] - shared)
        if near.any():
            for other in waiting[near].tolist():
                yield int(left[at]), int(left[other])
                reached.append(other)
            codes = codes[np.repeat(~near, sizes[waiting])]
            waiting = waiting[~near]


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                      names=["a", "b"])


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal each group into ``_blocks`` blocks, and let every two blocks meet in a task.

    ``key`` becomes a hash of the group and two of its blocks. A row is repeated
    for each other block; a group of one block stays as it is.
    """
    return (rows.withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.col("_blocks") - 1)))
            .filter((F.col("_blocks") == 1) | (F.col("_own") != F.col("_other")))
            .withColumn(key, F.xxhash64(key, F.least("_own", "_other"),
                                        F.greatest("_own", "_other")))
            .drop("_blocks", "_own", "_other"))


def _candidate_families(classes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``family`` of the classes that may have a near duplicate."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        band, F.substring("signature", band * BAND_HASHES + 1, F.lit(BAND_HASHES))))
    members = (classes.select("doc_id", F.explode(bands).alias("bucket"))
               .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
               .filter(F.col("_rows") > 1)
               .withColumn("_blocks", F.ceil(F.col("_rows") / BLOCK_ROWS).cast("long")))
    rows = (_in_blocks(members.drop("_rows"), "bucket")
            .join(classes.select("doc_id", "n_shingles", "signature"), "doc_id")
            .repartition("bucket").sortWithinPartitions("bucket"))
    links = rows.mapInArrow(_bucket_links(least_matches(percent / 100), percent / 100),
                            "a long, b long")
    return connected_components(links).withColumnRenamed("component", "family")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents are linked if 100 * (shared shingles) >= ``percent`` * (all
    shingles of both), for the sets of their ``words``-word shingles, without
    the case of A-Z. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to, its
    own included) and ``kept`` (whether that is its own id). Texts without words
    and null texts are linked with nothing. Rows with the same id are one
    document; a row without an id is linked with nothing, has no component, and
    is kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(docs.mapInArrow(
        _sign(words), "doc_id long, n_shingles long, mark binary, signature binary"), "signed")
    named = signed.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stage(named.groupBy("mark").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "classes")
    families = _candidate_families(classes, percent)
    sizes = (classes.join(families, F.col("doc_id") == F.col("node"))
             .groupBy("family").agg(F.sum("n_shingles").alias("_size"))
             .select("family", F.ceil(F.col("_size") / BLOCK_SHINGLES).cast("long")
                     .alias("_blocks")))
    members = _in_blocks(families.join(sizes, "family").withColumnRenamed("node", "doc_id"),
                         "family")
    links = (docs.join(members, "doc_id").repartition("family").sortWithinPartitions("family")
             .mapInArrow(_family_links(words, percent), "a long, b long"))
    copies = (named.select("doc_id", "mark")
              .join(classes.select("mark", F.col("doc_id").alias("a")), "mark")
              .filter(F.col("doc_id") != F.col("a")).select("a", F.col("doc_id").alias("b")))
    groups = connected_components(links.unionAll(copies))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles")
            .join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of the least id.

    Rows with the same id and text are one document. Different texts are
    documents of their own even if they share an id. Documents without an id are
    compared like all others, and stay only if no near duplicate has an id.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_key"), F.struct("*").alias("row"))
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "row.text"),
                                   words, percent)
    least = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_key"))
    kept = (keyed.select("_key", "row.doc_id")
            .join(groups.select(F.col("doc_id").alias("_key"), "component_id").distinct(), "_key")
            .groupBy("component_id").agg(least["_key"].alias("_key")).select("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")
