"""Hashes of all words of many texts at once, and runs of rows with equal keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once.
SLICE_BYTES = 1 << 21
_BLANKS = (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[ord(blank) for blank in _BLANKS]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_CODE[_SPACE] = 0
_LOWER_CODE = _CODE.copy()
_LOWER_CODE[65:91] = _CODE[97:123]


def hash_words(texts: list[bytes], lower: bool = False) -> Iterator[np.ndarray]:
    """64-bit hashes of each text's words, which ASCII white space divides.

    ``lower`` ignores the case of A-Z. The texts are hashed in slices of bounded size;
    a longer text is cut at blanks.
    """
    for long, group in groupby(texts, lambda text: len(text) > SLICE_BYTES):
        if long:
            yield from (np.concatenate([*_hash_short(_cut(text), lower)]) for text in group)
        else:
            yield from _hash_short(list(group), lower)


def _cut(text: bytes) -> list[bytes]:
    """Pieces of at most SLICE_BYTES, or of one word where that is longer."""
    parts, start = [], 0
    while start < len(text):
        end = start + SLICE_BYTES
        if end < len(text):
            end = 1 + max(text.rfind(blank, start, end) for blank in _BLANKS)
            if end <= start:
                after = [at for blank in _BLANKS if (at := text.find(blank, start)) >= 0]
                end = min(after, default=len(text)) + 1
        parts.append(text[start:end])
        start = end
    return parts


def _hash_short(texts: list[bytes], lower: bool) -> Iterator[np.ndarray]:
    code = _LOWER_CODE if lower else _CODE
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < SLICE_BYTES):
            size += len(texts[last]) + 1
            last += 1
        joined = np.frombuffer(b" " + b" ".join(texts[first:last]) + b" ", dtype=np.uint8)
        space = _SPACE[joined]
        starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
        ends = np.cumsum([1] + [len(t) + 1 for t in texts[first:last]])
        bounds = np.searchsorted(starts, ends)
        if len(starts):
            inside = np.arange(starts[0], len(joined)) - np.repeat(
                starts, np.diff(np.append(starts, len(joined))))
            # sum of byte code times factor ** place; blanks add nothing
            powers = np.cumprod(np.full(int(inside.max()) + 1, _FACTOR, dtype=np.uint64))
            hashes = mix(np.add.reduceat(code[joined[starts[0]:]] * powers[inside],
                                         starts - starts[0]))
        else:
            hashes = np.zeros(0, dtype=np.uint64)
        yield from (hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        first = last


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words in a row."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    runs = np.zeros(count, dtype=np.uint64)
    for place in range(length):
        runs = runs * _FACTOR + words[place:place + count]
    return mix(runs)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of rows sorted by ``key``, cut only where the key changes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        change = np.flatnonzero(keys[1:] != keys[:-1])
        if len(change):
            cut = int(change[-1]) + 1
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
