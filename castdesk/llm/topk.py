"""Exact top-k search by inner product with a dual-tree cover-tree search.

Queries and vectors are dealt into blocks of bounded size, and each pair of a
query block with a vector block is one task's work. There, both blocks are
indexed by cover trees. The search walks the two trees together: a pair of
nodes is dropped once no vector of the one can reach the worst kth score of the
queries of the other, judged by the nodes' centres and covering radii. Inner nodes
are dropped with all below them. What is left is scored exactly. The best k of each block are then merged per query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castdesk.operators.inference import ship_package

#: Rows of a query block and of a vector block.
QUERY_BLOCK, VECTOR_BLOCK = 2_000, 50_000
#: A node with this many points or fewer is not divided.
LEAF = 64
#: Ratio of the covering radii of two levels of a tree.
SHRINK = 0.6


class CoverTree:
    """Nodes with a centre, a covering radius and a contiguous run of points.

    ``order`` lists the points so that every node holds a run of them. A node's
    children lie around centres that are further apart than the children's
    radius. Where nearly every point would be a centre of its own, as in data
    without clusters, the node stays a leaf, or is halved if it is large.
    """

    def __init__(self, points: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.runs: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self.order = np.arange(len(points))
        todo = [(self._add(points, 0, len(points)), 0, len(points))]
        while todo:
            node, start, end = todo.pop()
            if end - start <= LEAF or self.radii[node] == 0:
                continue
            own = self.order[start:end]
            groups = self._cover(points[own], self.radii[node] * SHRINK)
            self.order[start:end] = own[np.concatenate(groups)]
            for group in groups:
                child = self._add(points, start, start + len(group))
                self.children[node].append(child)
                todo.append((child, start, start + len(group)))
                start += len(group)

    def _add(self, points: np.ndarray, start: int, end: int) -> int:
        own = points[self.order[start:end]]
        centre = own.mean(axis=0)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())))
        self.runs.append((start, end))
        self.children.append([])
        return len(self.radii) - 1

    @staticmethod
    def _cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
        """Positions of the points around each centre; small groups are put together."""
        left, groups, single = np.arange(len(points)), [], []
        while len(left):
            distance = ((points[left] - points[left[0]]) ** 2).sum(axis=1)
            near = distance <= radius * radius
            near[0] = True
            (groups if near.sum() > LEAF // 4 else single).append(left[near])
            left = left[~near]
            if sum(map(len, single)) > 4 * LEAF and len(groups) < len(single) // 16:
                single.append(left)
                break
        if single:
            rest = np.concatenate(single)
            groups += np.array_split(rest, 2 if not groups and len(rest) > LEAF else 1)
        return groups


class DualTreeSearch:
    """The best ``k`` of ``vectors`` for each of ``queries``, found by a walk over both trees.

    ``own`` holds, for each query, the position of its own row among the
    vectors, or -1. Ties go to the smaller id. Scores are exact integers if the
    vectors hold integers and no score exceeds 2**53.

    The walk starts from the pair of roots and takes the pair with the highest bound
    next. A pair is dropped, with all pairs below it, if its bound is under the
    worst kth score of the queries below its query node. Otherwise its wider node is
    divided. ``dropped`` lists the dropped pairs of a query node and a vector node.
    """

    def __init__(self, queries: np.ndarray, own: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int):
        self.queries, self.own, self.vectors, self.ids, self.k = queries, own, vectors, ids, k
        self.left, self.right = CoverTree(queries), CoverTree(vectors)
        self.best = np.full((len(queries), k), -np.inf)
        self.best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.worst = [-np.inf] * len(self.left.radii)
        self.parent = {child: node for node, below in enumerate(self.left.children)
                       for child in below}
        self.dropped: list[tuple[int, int]] = []
        self._walk()

    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of nodes, its highest possible score, and whether to divide the query node.

        q.v <= c.d + r|d| + s|c| + rs for q, v within r, s of the centres c, d.
        """
        c, d = np.array(self.left.centres), np.array(self.right.centres)
        r, s = np.array(self.left.radii)[:, None], np.array(self.right.radii)
        from_c, from_d = np.sqrt((c ** 2).sum(axis=1))[:, None], np.sqrt((d ** 2).sum(axis=1))
        bounds = c @ d.T + r * from_d + s * from_c + r * s
        return bounds + 1e-9 * (from_c + r) * (from_d + s) + 1e-9, r * from_d > s * from_c

    def _walk(self) -> None:
        bounds, wide = self._bounds()
        pairs = [(-bounds[0, 0], 0, 0)]
        while pairs:
            bound, node, other = heapq.heappop(pairs)
            if -bound < self.worst[node]:
                self.dropped.append((node, other))
                continue
            below, beside = self.left.children[node], self.right.children[other]
            if below and (wide[node, other] or not beside):
                new = [(child, other) for child in below]
            elif beside:
                new = [(node, child) for child in beside]
            else:
                self._score(node, other)
                continue
            for pair in new:
                heapq.heappush(pairs, (-bounds[pair], *pair))

    def _score(self, node: int, other: int) -> None:
        """Compare the queries of a leaf with the vectors of a leaf."""
        group = self.left.order[slice(*self.left.runs[node])]
        run = self.right.order[slice(*self.right.runs[other])]
        scores = self.queries[group] @ self.vectors[run].T
        scores[self.own[group][:, None] == run] = -np.inf
        rows = np.flatnonzero(scores.max(axis=1) >= self.best[group, -1])
        if not len(rows):
            return
        at = group[rows]
        scores = np.hstack([self.best[at], scores[rows]])
        names = np.hstack([self.best_id[at],
                           np.broadcast_to(self.ids[run], (len(rows), len(run)))])
        top = np.lexsort((names, -scores), axis=1)[:, :self.k]
        self.best[at] = np.take_along_axis(scores, top, axis=1)
        self.best_id[at] = np.take_along_axis(names, top, axis=1)
        self.worst[node] = self.best[group, -1].min()
        while node := self.parent.get(node, 0):
            self.worst[node] = min(self.worst[child] for child in self.left.children[node])
        self.worst[0] = min((self.worst[child] for child in self.left.children[0]),
                            default=self.worst[0])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query position, id and score of every match."""
        query, rank = np.nonzero(np.isfinite(self.best))
        return query, self.best_id[query, rank], self.best[query, rank]


def _search(k: int):
    def run(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": "int64", "copy": "int64", "vec_id": "int64", "score": "int64"}
        if left.empty or right.empty:
            return pd.DataFrame({n: pd.Series(dtype=t) for n, t in columns.items()})
        queries, vectors = np.stack(left["vector"]), np.stack(right["vector"])
        ids = right["vec_id"].to_numpy()
        places: dict[int, list[int]] = {}
        for at in np.flatnonzero(np.isin(ids, left["vec_id"].to_numpy())):
            places.setdefault(ids[at], []).append(at)
        own = np.array([next((at for at in places.get(i, []) if (vectors[at] == q).all()), -1)
                        for i, q in zip(left["vec_id"], queries, strict=True)])
        query, found, score = DualTreeSearch(queries, own, vectors, ids, k).found()
        return pd.DataFrame({"query_id": left["vec_id"].to_numpy()[query],
                             "copy": left["copy"].to_numpy()[query],
                             "vec_id": found, "score": score.astype("int64")})
    return run


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both sides have ``vec_id`` and ``vector``, an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id, and fewer than k rows if there are fewer vectors. One row with
    a query's own id and vector is its own row and no match. Repeated rows are
    rows of their own, on both sides. Rows with a null id, a null vector or a
    null element take no part; vectors of different lengths do not match.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def valid(rows: DataFrame) -> DataFrame:
        return (rows.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                        & (F.size("vector") > 0)
                        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)))
                .withColumn("length", F.size("vector")))

    vectors, queries = valid(vectors), valid(queries)
    repeats = Window.partitionBy("vec_id").orderBy("vector")
    queries = queries.withColumn("copy", F.row_number().over(repeats).cast("long"))
    left_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    right_blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    # every query block meets every vector block once
    right = (vectors.withColumn("right", F.pmod(F.xxhash64("vec_id"), F.lit(right_blocks)))
             .withColumn("left", F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1)))))
    left = (queries.withColumn("left", F.pmod(F.hash("vec_id"), F.lit(left_blocks)))
            .withColumn("right", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1)))))
    keys = ["length", "left", "right"]
    found = (left.groupBy(*[left[c].cast("long").alias(c) for c in keys])
             .cogroup(right.groupBy(*[right[c].cast("long").alias(c) for c in keys]))
             .applyInPandas(_search(k), "query_id long, copy long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantise(vector: str, scale: int = 256) -> str:
    """SQL expression for floor(scale * x) of each component; null if one is not finite."""
    broken = f"exists({vector}, x -> x is null or isnan(x) or abs(x) = double('Infinity'))"
    return (f"case when not {broken} then "
            f"transform({vector}, x -> floor({scale} * double(x))) end")
