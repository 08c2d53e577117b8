"""Tell a text's language by piece probabilities, summed over all segmentations.

The pieces come from a fixed public vocabulary. Each language has its own
probability for every piece. A word's probability in a language is the sum over
all ways to cut it into pieces, which the forward algorithm gives in one pass.
The probabilities are learnt by expectation maximisation, where a piece's
expected count likewise runs over all segmentations.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from castdesk.operators.inference import ship_package

#: Labelled documents of each language that are learnt from, at most about.
LEARN_DOCUMENTS = 250
LEARN_PASSES = 2
#: Weight of a letter that no piece covers.
UNKNOWN = 1e-7
#: Words whose probabilities a task remembers at once.
CACHE_WORDS = 1_000_000
#: Texts looked at together.
BATCH_TEXTS = 256
_LETTERS = re.compile(r"[^\W\d_]+")
_WORD_START = "▁"


def letter_words(text: str) -> list[str]:
    """Lower-case runs of letters. Signs such as ½ and ² count as numbers and divide words."""
    found = _LETTERS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def read_pieces(path: str | None = None) -> list[str]:
    """Lower-case pieces of letters of the SentencePiece vocabulary at ``path``.

    The default is ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if _LETTERS.fullmatch(p.removeprefix(_WORD_START) or "-")
                   or p == _WORD_START})


class SegmentModel:
    """Piece probabilities of each language."""

    def __init__(self, languages: list[str], pieces: list[str], weights: np.ndarray,
                 priors: np.ndarray):
        self.languages, self.priors, self.weights = languages, priors, weights
        self.place = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        # two more rows: a letter that is no piece, and a longer run that is none
        self.unknown, self.absent = len(pieces), len(pieces) + 1
        self.rows = np.vstack([weights, np.full(len(languages), UNKNOWN),
                               np.zeros(len(languages))])
        self.weight = self.rows.T.tolist()

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations.

        Words of equal length go through the forward algorithm together. The
        running sums are rescaled at each letter, so long words do not underflow.
        """
        found = np.zeros((len(words), len(self.languages)))
        by_length: dict[int, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            by_length[len(word) + 1].append(at)
        for length, places in by_length.items():
            own = [_WORD_START + words[at] for at in places]
            sums = [np.ones((len(own), len(self.languages)))]
            scale = np.zeros((len(own), 1))
            for end in range(1, length + 1):
                here = np.zeros_like(sums[0])
                for start in range(max(0, end - self.longest), end):
                    missing = self.unknown if start == end - 1 else self.absent
                    rows = [self.place.get(w[start:end], missing) for w in own]
                    here += sums[start - end] * self.rows[rows]
                size = here.max(axis=1, keepdims=True)
                scale += np.log(size)
                sums = [s / size for s in sums[1 - self.longest:]] + [here / size]
            found[places] = np.log(np.maximum(sums[-1], 1e-300)) + scale
        return found

    def expected_counts(self, word: str, language: int) -> dict[str, float]:
        """Expected number of each piece in ``word``'s segmentations."""
        word = _WORD_START + word
        edges = []
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                missing = self.unknown if start == end - 1 else self.absent
                if (row := self.place.get(word[start:end], missing)) != self.absent:
                    edges.append((start, end, word[start:end], self.weight[language][row]))
        ahead, back = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
        for start, end, _, p in edges:
            ahead[end] += ahead[start] * p
        for start, end, _, p in reversed(edges):
            back[start] += back[end] * p
        counts: dict[str, float] = {}
        for start, end, piece, p in edges:
            if piece in self.place and ahead[-1] > 0:
                share = ahead[start] * p * back[end] / ahead[-1]
                counts[piece] = counts.get(piece, 0.0) + share
        return counts


def learn_languages(labelled: DataFrame, pieces: list[str]) -> SegmentModel:
    """Learn a model from rows of ``text`` and ``lang``.

    At most about LEARN_DOCUMENTS documents of each language are read, chosen by
    a hash of their text. Rows with a null are passed over.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # one row per language; the words come from a bounded number of documents
    priors = {r["lang"]: r["n"] for r in sizes.collect()}
    languages = sorted(priors)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < LEARN_DOCUMENTS / F.col("n") * (1 << 20)
    words = (rows.join(F.broadcast(sizes), "lang").filter(chosen)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
                     .alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    seen = [(r["lang"], r["word"], r["n"]) for r in words.toLocalIterator()]
    share = np.array([priors[x] for x in languages], dtype=float)
    weights = np.full((len(pieces), len(languages)), 1 / max(1, len(pieces)))
    model = SegmentModel(languages, pieces, weights, share)
    for _ in range(LEARN_PASSES):
        counts = np.full(model.weights.shape, 0.01)
        for lang, word, n in seen:
            k = languages.index(lang)
            for piece, expected in model.expected_counts(word, k).items():
                counts[model.place[piece], k] += n * expected
        model = SegmentModel(languages, pieces, counts / counts.sum(axis=0), share)
    return model


def identify_language(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the language's probability.

    A text without letters, an empty or a null one is ``und`` with score 0, and
    so is every text if the model knows no language. All rows and other columns
    are kept; columns of the two names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(shared.value)
        for batch in batches:
            found = judge.languages([text.as_py() or "" for text in batch.column("text")])
            schema = batch.schema.append(pa.field("lang_pred", pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())],
                schema=schema.append(pa.field("lang_score", pa.float64())))

    return docs.mapInArrow(identify, StructType([
        *docs.schema, StructField("lang_pred", StringType()),
        StructField("lang_score", DoubleType())]))


@lru_cache(maxsize=1)
def _judge(model: SegmentModel) -> _Judge:
    """One judge for all tasks of a worker process, which shares the words it has seen."""
    return _Judge(model)


class _Judge:
    """Judges texts, remembering the words seen lately."""

    def __init__(self, model: SegmentModel):
        self.model, self.known = model, {}
        self.rows = np.zeros((CACHE_WORDS, len(model.languages)))
        self.prior = np.log(model.priors / model.priors.sum())

    def languages(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.model.languages:
            return [("und", 0.0)] * len(texts)
        found = []
        for start in range(0, len(texts), BATCH_TEXTS):
            words = [letter_words(t) for t in texts[start:start + BATCH_TEXTS]]
            self._learn({w for own in words for w in own})
            found += [self._language(own) for own in words]
        return found

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > len(self.rows):
            self.known.clear()
            self.rows.resize((max(CACHE_WORDS, len(words)), self.rows.shape[1]), refcheck=False)
        new = [w for w in words if w not in self.known]
        first = len(self.known)
        self.known.update(zip(new, range(first, first + len(new)), strict=True))
        self.rows[first:first + len(new)] = self.model.forward(new)

    def _language(self, words: list[str]) -> tuple[str, float]:
        if not words:
            return "und", 0.0
        total = self.prior + self.rows[list(map(self.known.__getitem__, words))].sum(axis=0)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())
