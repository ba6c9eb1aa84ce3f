"""Which tokens of two tokenizers stand for the same text.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece BPE that puts a space before each
text. Both cut the same bytes. Where a token of A and a token of B end at the same byte, the two
are linked, and the tokens since the last such place form a group.

Most groups hold one token of each kind with the same bytes. An array from each A id to the B id
of the same bytes recognises their links, and these are counted in vectors as long as the
vocabulary. Only links between different tokens are counted by a shuffle of id pairs.

Defined results: a text that is null or empty, or whose tokens don't spell a space and the text
(as when B can't tell U+2581 from a space), has no tokens. Repeated rows count each time.
Long texts are encoded in parts, cut at single spaces, where both tokenizers always end a token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.byte_pairs import SPLIT_PATTERN
from tabscore.llm.scratch import Scratch
from tabscore.llm.skew import join_lookup
from tabscore.llm.text_arrays import slices
from tabscore.sources.tables import read_table

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PART = 1 << 19  # characters encoded at once
_CUT = re.compile(r"(?<=\S) (?=\S)")
_HOT = 4096


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with its entries as bytes.

    Printable characters of Latin-1 spell their own byte, and the characters from U+0100 on
    the other bytes, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)).difference(plain))
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
    return {bytes(map(byte.__getitem__, token)): number for token, number in vocabulary.items()}


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece of a SentencePiece model stands for."""
    def one(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        special = model.is_control(i) or model.is_unknown(i)
        return b"" if special else model.id_to_piece(i).replace("▁", " ").encode()
    return list(map(one, range(model.get_piece_size())))


class Aligner:
    """Encodes texts with both tokenizers and finds the links between their tokens."""

    def __init__(self, a_vocabulary: bytes, b_model: bytes):
        import sentencepiece
        import tiktoken

        ranks = byte_level_tokens(json.loads(a_vocabulary)["model"]["vocab"])
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        self.b_bytes = piece_bytes(self.b)
        of_bytes = {token: i for i, token in reversed(list(enumerate(self.b_bytes))) if token}
        self.same = np.array([of_bytes.get(token, -1) for token in self.a_bytes])
        self.a_size, self.b_size = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        # Every id in four spellings: inside A's or B's part of a group, and at its end.
        self.spelled = [f"{i}{end}" for end, size in ((",", self.a_size), ("|", self.a_size), (",", self.b_size),
                                                      (";", self.b_size)) for i in range(len(size))]

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of every text by both tokenizers; none where they don't spell the text."""
        a = [self.a.encode_ordinary(" " + text) if text else [] for text in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            if (b"".join(map(self.b_bytes.__getitem__, b[i])) != whole
                    or b"".join(map(self.a_bytes.__getitem__, a[i])) != whole):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> list[tuple[int, int, np.ndarray, np.ndarray, str]]:
        """For each text: its number of A and B tokens, the A and B ids of its links, and its
        groups as text (``a1,a2|b1;a3|b2,b3;``)."""
        ids_a, ids_b = self._encode(texts)
        a, b = (np.fromiter((i for own in ids for i in own), np.int64) for ids in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        place = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[place] == end_a) if len(b) else place
        last_b = place[last_a]
        # Write both sides of each group one after the other.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        spelled = np.empty(len(a) + len(b), dtype=np.int64)
        close_a, close_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        close_a[last_a], close_b[last_b] = len(self.a_size), len(self.b_size)
        spelled[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + close_a
        spelled[np.arange(len(b)) + (last_a + 1)[group_b]] = b + close_b + 2 * len(self.a_size)
        pieces = list(map(self.spelled.__getitem__, spelled.tolist()))
        ends_a, ends_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        links = np.searchsorted(last_a, ends_a)
        found_a, found_b = a[last_a], b[last_b]
        return [(len(ids_a[i]), len(ids_b[i]), found_a[links[i]:links[i + 1]], found_b[links[i]:links[i + 1]],
                 "".join(pieces[ends_a[i] + ends_b[i]:ends_a[i + 1] + ends_b[i + 1]])) for i in range(len(texts))]


def parts(text: str, size: int = PART) -> list[str]:
    """``text`` cut at single spaces, which are left out, into parts of about ``size`` characters."""
    out, start = [], 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        out.append(text[start:cut.start()])
        start = cut.end()
    return [*out, text[start:]]


_made: dict[str, Aligner] = {}
_TEXT_COLUMNS = ["row", "n_a", "n_b", "n_links", "groups_sha256"]
_TEXT_TYPES = "row bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string"
_LINK_TYPES = "same array<int>, same_times array<int>, pair array<bigint>, pair_times array<int>"


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays), kind))


def _linker(a_vocabulary: bytes, b_model: bytes, part: int):
    """A ``mapInArrow`` function from ``(id, row, text)`` to the links of each text.

    ``same`` holds the distinct A ids linked with their own bytes, ``pair`` the other id pairs.
    """
    key = hashlib.sha256(a_vocabulary + b_model).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _made:  # once in each Python worker
            _made.clear()
            _made[key] = Aligner(a_vocabulary, b_model)
        aligner = _made[key]
        for batch in slices(batches, "text", part):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            if len(texts) == 1:
                found = [_joined(aligner.align([p])[0] for p in parts(texts[0], part))]
            else:
                found = [_joined([one]) for one in aligner.align(texts)]
            same, same_times, pair, pair_times = [], [], [], []
            for _, _, a, b, _ in found:
                own = aligner.same[a] == b
                for code, values, times in ((a[own], same, same_times), (a[~own] << 32 | b[~own], pair, pair_times)):
                    value, n = np.unique(code, return_counts=True)
                    values.append(value)
                    times.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"),
                 *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)),
                 pa.array([len(f[2]) for f in found], pa.int64()), pa.array([f[4] for f in found], pa.string()),
                 _lists(same, pa.int32()), _lists(same_times, pa.int32()),
                 _lists(pair, pa.int64()), _lists(pair_times, pa.int32())],
                ["id", *_TEXT_COLUMNS, "same", "same_times", "pair", "pair_times"])
    return run


def _joined(found) -> tuple[int, int, np.ndarray, np.ndarray, str]:
    """The parts of one text as a whole, with the digest of its groups."""
    n_a = n_b = 0
    a, b, digest, held = [], [], hashlib.sha256(), ""
    for part_a, part_b, links_a, links_b, groups in found:
        if not part_a:  # one part that isn't spelled by its tokens: the text has none
            return 0, 0, np.empty(0, np.int64), np.empty(0, np.int64), ""
        n_a, n_b = n_a + part_a, n_b + part_b
        a.append(links_a)
        b.append(links_b)
        digest.update((held + groups[:-1]).encode())
        held = ";"
    return n_a, n_b, np.concatenate(a), np.concatenate(b), digest.hexdigest()


def _identity_counts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            np.add.at(total, batch.column("same").flatten().to_numpy(), batch.column("same_times").flatten().to_numpy())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["a", "times"])
    return run


def _identity_sums(count: np.ndarray, best: np.ndarray):
    """Adds up, for each text, the counts of its links between equal tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times"))
            ends = np.append(0, np.cumsum(batch.column("same").value_lengths().to_numpy()))
            sums = [np.append(0, np.cumsum(table[ids] * times.astype(np.int64))) for table in (count, best)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ["id", *_TEXT_COLUMNS]), *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)],
                ["id", *_TEXT_COLUMNS, "count_sum", "n_best"])
    return run


def align_tokens(df: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text",
                 part: int = PART) -> DataFrame:
    """One row per text: ``id_col``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the commonest of all texts for its B token), ``count_sum``
    (how often the pairs of its links are linked in all texts, added up) and
    ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens).

    The tokenizer files are read once, where the job is started, and travel with the tasks.
    """
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        a_vocabulary, b_model = a.read(), b.read()
    aligner = Aligner(a_vocabulary, b_model)
    same = aligner.same
    scratch = Scratch(df.sparkSession, "token_alignment")
    id_type = f"id {df.schema[id_col].dataType.simpleString()}"
    texts = df.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                      F.col(text_col).alias("text"))
    links = scratch.save(texts.mapInArrow(_linker(a_vocabulary, b_model, part),
                                          f"{id_type}, {_TEXT_TYPES}, {_LINK_TYPES}"), "links")

    pairs = scratch.save(links.select(F.explode(F.arrays_zip("pair", "pair_times")).alias("p"))
                         .groupBy(F.col("p.pair").alias("pair")).agg(F.sum("p.pair_times").alias("times")), "pairs")
    # At most one row per vocabulary entry comes back from each of these.
    count = np.zeros(len(same), dtype=np.int64)
    for row in (links.select("same", "same_times").mapInArrow(_identity_counts(len(same)), "a int, times bigint")
                .groupBy("a").agg(F.sum("times").alias("times")).collect()):
        count[row["a"]] = row["times"]
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    most = np.zeros(len(aligner.b_bytes), dtype=np.int64)
    for row in pairs.groupBy(b_id.alias("b")).agg(F.max("times").alias("times")).collect():
        most[row["b"]] = row["times"]
    np.maximum.at(most, same[same >= 0], count[same >= 0])

    total = pairs.agg(F.sum("times")).first()[0] or 0
    highest = df.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(most)], "b int, most bigint")
    ranked = scratch.save(pairs.join(F.broadcast(highest), b_id == F.col("b")).select(
        "pair", "times", (F.col("times") == F.col("most")).cast("int").alias("best")), "ranked")
    rows = links.select("row", F.explode(F.arrays_zip("pair", "pair_times")).alias("p")).select(
        "row", F.col("p.pair").alias("pair"), F.col("p.pair_times").alias("own"))
    # Fewer than _HOT pairs can hold more than this share of all links.
    hot = ranked.filter(F.col("times") * _HOT > total)
    rest = join_lookup(rows, ranked, "pair", scratch, hot).groupBy("row").agg(
        F.sum(F.col("own") * F.col("times")).alias("more_sum"), F.sum(F.col("own") * F.col("best")).alias("more_best"))

    plain = links.select("id", *_TEXT_COLUMNS, "same", "same_times").mapInArrow(
        _identity_sums(count, (count == most[same]).astype(np.int64)),
        f"{id_type}, {_TEXT_TYPES}, count_sum bigint, n_best bigint")
    return plain.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_token_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links between the tokens of two tokenizers for every row of ``documents``.

    The tokenizer files are taken from the folder in the environment variable TOKENIZER_DIR.
    """
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, table_dir, "documents"), os.path.join(folder, A_FILE),
                        os.path.join(folder, B_FILE))
