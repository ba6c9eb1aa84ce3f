"""Byte-level BPE encoding and decoding on numpy matrices.

A text is cut by the tokenizer's split pattern, and every match is encoded by itself. The
distinct new matches of a run of texts are sorted into buckets by length, and each bucket
becomes a matrix with one row per match and one token per cell, single bytes at first.
Each round looks up the merge rank of every adjacent pair in a hash table and merges the
leftmost pair of lowest rank in every row; rows without a pair left leave the matrix.
Encoded matches are remembered within a task up to a fixed number.

Matches over ``LONG_BYTES`` (unbroken runs of one character class) take one merge per
round too, but would make a matrix as wide as themselves, so their pairs wait in a heap.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.text_arrays import slices
from tabscore.sources.tables import read_table

# The split pattern published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
LONG_BYTES = 128
_REMEMBERED = 400_000
_NONE = np.int64(1 << 40)
_HASH = np.uint64(0x9E3779B97F4A7C15)
_EVERY_CHARACTER = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token (open addressing)."""

    def __init__(self, ranks: dict[bytes, int]):
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, _NONE, dtype=np.int64)
        key, value = np.array(keys, dtype=np.int64), np.array(values, dtype=np.int64)
        slot = self._slot(key)
        while len(key):  # place what finds a free slot, move the rest on by one
            free = self.keys[slot] < 0
            self.keys[slot[free]] = key[free]  # of several keys for one slot, the last stays
            placed = self.keys[slot] == key
            self.values[slot[placed]] = value[placed]
            key, value, slot = key[~placed], value[~placed], (slot[~placed] + 1) & (1 << self.bits) - 1

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * _HASH >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of every pair, which is also its rank; ``_NONE`` without one."""
        shape = left.shape
        key = (left << 32 | right).ravel()
        slot = self._slot(key)
        out = np.full(len(key), _NONE, dtype=np.int64)
        at = np.flatnonzero((left >= 0).ravel() & (right >= 0).ravel())
        while len(at):
            found = self.keys[slot[at]]
            hit = found == key[at]
            out[at[hit]] = self.values[slot[at[hit]]]
            at = at[~hit & (found >= 0)]
            slot[at] = (slot[at] + 1) & (1 << self.bits) - 1
        return out.reshape(shape)


def _characters(kind: str) -> set[str]:
    """All characters that the tiktoken library counts as ``kind``, such as ``\\p{L}``."""
    import tiktoken

    single = {bytes([b]): b for b in range(256)}
    matches = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single, special_tokens={})
    return set(bytes(matches.encode_ordinary(_EVERY_CHARACTER)).decode())


def _pinned(pattern: str) -> tuple[str, set[str]]:
    """``pattern`` with letters and digits as the tiktoken library has them, and the characters that
    the regex package classes otherwise, as it follows another version of Unicode."""
    import regex

    differ: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        theirs, ours = _characters(kind), set(regex.findall(kind, _EVERY_CHARACTER))
        more, fewer = ("".join(map(regex.escape, sorted(x))) for x in (theirs - ours, ours - theirs))
        exact = f"[{kind}{more}]"
        pattern = pattern.replace(kind, f"[{exact}--[{fewer}]]" if fewer else exact)
        differ |= theirs ^ ours
    return "(?V1)" + pattern, differ


class BytePairs:
    """Encoder and decoder for one rank table and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks = ranks
        self._split = regex.compile(pattern).findall
        exact, self._differ = _pinned(pattern)
        self._split_exactly = regex.compile(exact).findall
        self.pairs = PairTable(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The matches of the split pattern."""
        plain = text.isascii() or self._differ.isdisjoint(text)
        return self._split(text) if plain else self._split_exactly(text)

    def _matrix(self, pieces: list[bytes]) -> list[bytes]:
        """Little-endian ids of pieces of similar length."""
        width = max(map(len, pieces))
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        ids = self.single[padded.reshape(len(pieces), width)]
        length = np.array([len(p) for p in pieces])
        ids[np.arange(width) >= length[:, None]] = -1
        row = np.arange(len(pieces))
        out: list[bytes] = [b""] * len(pieces)
        rank = self.pairs.merged(ids[:, :-1], ids[:, 1:])
        while True:
            best = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(ids), dtype=np.int64)
            line = np.arange(len(ids))
            more = rank[line, best] < _NONE if rank.shape[1] else np.zeros(len(ids), dtype=bool)
            for r, n, tokens in zip(row[~more], length[~more], ids[~more].astype("<u4")):
                out[r] = tokens[:n].tobytes()
            if not more.any():
                return out
            ids, rank, best, row, length = ids[more], rank[more], best[more], row[more], length[more] - 1
            line = line[:len(ids)]
            # Merge: the pair's token replaces its left half; what follows moves up by one.
            ids[line, best] = rank[line, best]
            later = np.arange(ids.shape[1] - 1) > best[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[line, length] = -1
            rank[:, :-1] = np.where(later[:, :-1], rank[:, 1:], rank[:, :-1])
            width = int(length.max())
            ids, rank = ids[:, :width].copy(), rank[:, :width - 1].copy()
            # Only the pairs on either side of the merged token are new.
            for at in (best - 1, best):
                ok = (at >= 0) & (at < width - 1)
                x, y = line[ok], at[ok]
                rank[x, y] = self.pairs.merged(ids[x, y], ids[x, y + 1])
            rank[np.arange(width - 1) >= length[:, None] - 1] = _NONE

    def _heap(self, piece: bytes) -> bytes:
        """The same merges for one long piece, with its pairs in a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        first = self.pairs.merged(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r < _NONE]
        heapq.heapify(heap)
        token = self.tokens
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids):
                    r = self.ranks.get(token[ids[x]] + token[ids[y]])
                    if r is not None:
                        heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([t for t in ids if t >= 0], dtype="<u4").tobytes()

    def _learn(self, new: list[str]) -> None:
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_BYTES:
                self.known[piece] = self._heap(data)
            else:
                buckets.setdefault(-(-len(data) // 4), []).append((piece, data))
        for bucket in buckets.values():
            for at in range(0, len(bucket), 16384):
                part = bucket[at:at + 16384]
                self.known.update(zip((p for p, _ in part), self._matrix([d for _, d in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of every text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        pieces = [self.split(text) for text in texts]
        new = set().union(*pieces).difference(self.known) if pieces else ()
        self._learn(list(new))
        known = self.known
        return [b"".join([known[p] for p in own]) for own in pieces]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


_made: dict[str, BytePairs] = {}


def _encoder(packed: bytes, pattern: str, names: list[str], outputs):
    """A ``mapInArrow`` function over ``(id, text)`` that yields the id and ``outputs``."""
    key = hashlib.sha256(packed + pattern.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _made:  # once in each Python worker
            _made.clear()
            _made[key] = BytePairs(
                {base64.b64decode(t): int(r) for t, r in map(bytes.split, packed.splitlines())}, pattern)
        codec = _made[key]
        for batch in slices(batches, "text"):
            ids = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), *outputs(codec, ids)], names)
    return run


def _digests(codec: BytePairs, ids: list[bytes]) -> list[pa.Array]:
    return [pa.array([len(i) // 4 for i in ids], pa.int64()),
            pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
            pa.array([hashlib.sha256(codec.decode(i)).hexdigest() for i in ids], pa.string())]


def _lists(codec: BytePairs, ids: list[bytes]) -> list[pa.Array]:
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))]


def _packed(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(df: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) of every row; a null text has no tokens.

    The rank file is read once, where the job is started, and travels with the tasks.
    """
    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, token_ids array<int>"
    return rows.mapInArrow(_encoder(_packed(rank_file), pattern, [id_col, "token_ids"], _lists), schema)


def token_digests(df: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                  pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode the ids again, and return the token count with SHA-256
    digests of the ids (little-endian unsigned 32-bit integers) and of the decoded bytes."""
    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))
    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
    schema = (f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, n_tokens bigint, "
              "ids_sha256 string, decoded_sha256 string")
    return rows.mapInArrow(_encoder(_packed(rank_file), pattern, names, _digests), schema)


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every row of ``documents``.

    The rank file is taken from the folder in the environment variable TOKENIZER_DIR.
    """
    return token_digests(read_table(spark, table_dir, "documents"), default_rank_file())
