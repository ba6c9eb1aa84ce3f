"""Words and shingles of Arrow text columns as numpy hashes, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once: bounds a worker's memory whatever the size of a record batch.
SLICE_BYTES = 2 << 20
_MAX_ROWS = 1 << 15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15  # multiplier of the rolling hash; any odd number has an inverse
_tables: dict[str, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``max_bytes`` of ``column``.

    A single longer text makes a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, base + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + _MAX_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset of each text (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_tables.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 4096)
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    up, down = _tables["up"][:n], _tables["down"][:n]
    if n > SLICE_BYTES + 4096:  # a huge text: don't hold its tables
        _tables.clear()
    return up, down


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, hash)`` of every word, in order; words are runs without ASCII white space."""
    if not len(data):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    word = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True  # a text starts here
    starts = word.copy()
    starts[1:] &= ~word[:-1] | first[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    if "byte" not in _tables:
        _tables["byte"] = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    byte = _tables["byte"]
    up, down = _powers(len(data))
    total = np.cumsum(byte[data] * up, dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    hashes = mix((total[ends] - before) * down[starts] + (ends - starts).astype(np.uint64))
    return np.searchsorted(offsets, starts, side="right") - 1, hashes


def shingles(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, hash)`` of every run of ``words`` words, in order.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    data, offsets = text_bytes(texts)
    text, hashes = word_hashes(data, offsets)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    count = np.bincount(text, minlength=len(texts))
    n = max(0, len(hashes) - words + 1)
    run = np.zeros(n, dtype=np.uint64)
    for k in range(words):
        run += hashes[k:k + n] * factors[k]
    whole = text[:n] == text[len(text) - n:] if n else np.zeros(0, dtype=bool)
    owner, found = text[:n][whole], mix(run[whole])
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        begin = np.cumsum(count) - count
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(words - 1):
            has = count[short] > k
            extra[has] += hashes[begin[short][has] + k] * factors[k]
        owner = np.concatenate([owner, short])
        found = np.concatenate([found, mix(extra + count[short].astype(np.uint64))])
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    return owner, found
