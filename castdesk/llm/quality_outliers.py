"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Each text is described by a few counts. Documents that break a plain limit fail.
The others are compared with their like: for each language and source, the counts
are turned into a vector, and the minimum covariance determinant gives its centre
and spread over the three quarters of documents that lie closest together. So junk
cannot hide by making itself usual. A document far from the centre, measured by the
Mahalanobis distance, is rejected.

The estimate starts from medians and is improved by concentration steps: measure
all distances, keep the nearest documents, and estimate again from them. No step
raises the determinant. Each step is two aggregates over all documents, whose partial
sums are small, so a source with a third of all documents is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castdesk.llm.hashing import hash_runs, hash_words
from castdesk.llm.staging import stage
from castdesk.operators.inference import ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BLANKS, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
#: Share of a group's documents that the estimate rests on, and concentration steps.
CORE, STEPS = 0.75, 4
#: Usual words added to each text before its rates are taken, so short texts vary less.
USUAL_WORDS, USUAL_LENGTH = 50, 5
#: Spread of each entry of the vector that is always allowed.
LEAST_SPREAD = np.array([0.3, 0.05, 0.05, 0.05, 0.1])
#: The spread common to all groups counts like this many documents in each.
COMMON_DOCUMENTS = 50
#: Squared distance above which a document is rejected. In a normal distribution of
#: five dimensions, one in a million documents lies beyond 36; half lie beyond 4.35.
FARTHEST, MEDIAN = 36.0, 4.35
_SIZE = len(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]


def text_counts(text: str, words: np.ndarray) -> tuple[int, ...]:
    """COUNTS of a text, given the hashes of its words."""
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    repeated = 0
    runs = hash_runs(words, 5)
    if len(runs):
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        starts = np.flatnonzero(times[which] > 1)
        change[starts] += 1
        change[starts + 5] -= 1
        repeated = int((np.cumsum(change) > 0).sum())
    return (len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and COUNTS of each document; null texts are empty.

    Words are divided by ASCII white space. ``word_chars`` are the characters in
    words. ``n_dup_lines`` are lines with a word that equal an earlier one.
    ``n_repeat_words`` are the words in runs of five that occur more than once.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            hashed = hash_words([t.encode() for t in texts])
            rows = [text_counts(t, own) for t, own in zip(texts, hashed, strict=True)]
            columns = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(pa.array, columns)], names=["doc_id", "lang", "source",
                                                                      *COUNTS])

    return docs.selectExpr("cast(doc_id as long) doc_id", "lang", "source", "text").mapInArrow(
        count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _vector() -> list[Column]:
    """Length, word length, and rates of symbols, repeated lines and repeated words."""
    words = F.col("n_words") + USUAL_WORDS
    return [F.log(F.col("n_words") + 1),
            F.log((F.col("word_chars") + USUAL_WORDS * USUAL_LENGTH) / words),
            *[F.sqrt(F.col(c) / words) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]]


def _same_group(other: DataFrame, rows: DataFrame) -> Column:
    return (rows["lang"].eqNullSafe(other["_lang"])) & (rows["source"].eqNullSafe(other["_source"]))


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the squared distance to their group's centre."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(_SIZE)]
    terms = [off[i] * off[j] * F.col("weights")[at] for at, (i, j) in enumerate(_PAIRS)]
    return (rows.join(groups, _same_group(groups, rows), "left")
            .withColumn("distance", sum(terms[1:], terms[0]))
            .drop("_lang", "_source", "centre", "weights"))


def _weights(spreads: np.ndarray) -> np.ndarray:
    """Weights of the products of deviations, for covariance matrices given by their pairs."""
    whole = np.zeros((len(spreads), _SIZE, _SIZE))
    for at, (i, j) in enumerate(_PAIRS):
        whole[:, i, j] = whole[:, j, i] = spreads[:, at]
    inverse = np.linalg.inv(whole + np.diag(LEAST_SPREAD ** 2))
    return np.stack([inverse[:, i, j] * (1 if i == j else 2) for i, j in _PAIRS], axis=1)


def _estimates(moments: DataFrame) -> DataFrame:
    """``centre`` and ``weights`` of each group, from its ``n``, ``centre`` and ``spreads``.

    A group's spread is averaged with the spread within all groups, so that a
    few documents alone do not decide what is usual.
    """
    moments = stage(moments, "quality-moments")
    within = [F.sum(F.col("n") * F.col("spreads")[at]) / F.sum("n") for at in range(len(_PAIRS))]
    common = np.array([x or 0.0 for x in moments.agg(*within).first()])

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in batches:
            n = own["n"].to_numpy()[:, None]
            spreads = np.array(own["spreads"].tolist()).reshape(-1, len(_PAIRS))
            mixed = (n * spreads + COMMON_DOCUMENTS * common) / (n + COMMON_DOCUMENTS)
            yield own[["_lang", "_source", "centre"]].assign(weights=list(_weights(mixed)))

    return stage(moments.mapInPandas(
        invert, "_lang string, _source string, centre array<double>, weights array<double>"),
        "quality-groups")


def robust_groups(rows: DataFrame) -> DataFrame:
    """Centre and weights of each language and source by the minimum covariance determinant."""
    named = [F.col("lang").alias("_lang"), F.col("source").alias("_source")]
    xs = [f"x{i}" for i in range(_SIZE)]
    quarters = [F.percentile_approx(x, [0.25, 0.5, 0.75]) for x in xs]
    # in a normal distribution the quarters are 1.35 standard deviations apart
    spreads = [F.pow((quarters[i][2] - quarters[i][0]) / 1.35, 2) if i == j else F.lit(0.0)
               for i, j in _PAIRS]
    groups = _estimates(rows.groupBy(*named).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[q[1] for q in quarters]).alias("centre"),
        F.array(*spreads).alias("spreads")))
    for _ in range(STEPS):
        far = _with_distance(rows, groups)
        limits = far.groupBy(*named).agg(F.percentile_approx("distance", CORE).alias("limit"))
        core = far.join(limits, _same_group(limits, far)).filter("distance <= limit")
        groups = _estimates(core.groupBy("_lang", "_source").agg(
            F.count(F.lit(1)).alias("n"), F.array(*map(F.avg, xs)).alias("centre"),
            F.array(*[F.covar_pop(xs[i], xs[j]) for i, j in _PAIRS]).alias("spreads")))
    return groups


def judge_quality(docs: DataFrame) -> DataFrame:
    """COUNTS of each document, ``base_failed``, ``distance`` and ``kept``.

    A document fails the plain limits with fewer than 10 words, or with more than
    a fifth of its words in repeated runs. Only those that pass take part in the
    estimates and can be outliers; the others have no ``distance``. Distances are scaled so
    that a group's median is no greater than in a normal distribution. Null languages
    and sources are values of their own. A group of one document keeps it.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    vector = [x.alias(f"x{i}") for i, x in enumerate(_vector())]
    rows = stage(count_texts(docs).select("*", failed.alias("base_failed"), *vector), "quality-rows")
    usual = rows.filter("not base_failed")
    groups = robust_groups(usual)
    far = _with_distance(rows, groups)
    scales = (far.filter("not base_failed")
              .groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source"))
              .agg(F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5) / MEDIAN)
                   .alias("scale")))
    distance = F.when(~F.col("base_failed"), F.col("distance") / F.col("scale"))
    return (far.join(scales, _same_group(scales, far), "left")
            .select("doc_id", "lang", "source", *COUNTS, "base_failed", distance.alias("distance"))
            .withColumn("kept", F.coalesce(F.col("distance") <= FARTHEST, F.lit(False))))
