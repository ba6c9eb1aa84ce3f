"""Toxic documents, also where toxic words are disguised.

Disguise is treated as a noisy channel. A disguised word is a lattice of characters: a digit
or sign may stand for the letters it looks like (``1d10t``), a repeated letter for one or two
of it (``stuuupid``). The Viterbi algorithm finds the most likely path under a character
trigram model, which is counted over all documents. Separators between single letters stand
for nothing or for the end of a word (``a n i d i o t``); the most likely words decide,
counted over all documents too. A sign at the edge of a word may be
a letter or punctuation (``a$$``, ``stupid$$$``), and a doubled letter may be meant, so a word
can have several spellings. Its strongest one is scored.

Evidence is learned per word from every labelled document that is not held out: how much more often
the word, or one of its beginnings, occurs in toxic documents than in others, drawn towards zero for
rare ones. A document's score is a logistic function of its two strongest words, of all clear evidence
and of its length. While that function is fitted, each document is left out of the counts that judge it.

Defined results: null and empty texts have no evidence and score low. Without labels of
both kinds every document scores 0.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.labelled import held_out, known_labels
from tabscore.llm.scratch import Scratch
from tabscore.llm.text_arrays import slices, text_bytes
from tabscore.sources.tables import read_table

THRESHOLD = 0.7
_BUCKETS = 1 << 18  # hashed words and beginnings of words
_BEGINNINGS = (4, 5, 6)
_PRIOR = 4.0  # documents' worth of doubt about each word
_DOUBT = 0.1  # holds the weights of the score near zero
_REMEMBERED = 500_000  # words as written, by each task
_COMMON = 10_000  # a word is known if one in so many documents holds it, and two at least
_LONGEST_KNOWN = 32  # letters; longer words are found as unknown ones

# Signs and digits, and the letters they are used for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
_ALIKE = str.maketrans({sign: letters[0] for sign, letters in LOOKALIKES.items()} | {"l": "i"})  # 1 is either
_EDGE = ".,;:!?*&%#$|\"'()[]{}<>~-_/\\"
_SYMBOLS = 28  # end of a word, a to z, any other letter
_PUNCTUATION = "".join(mark for mark in _EDGE if mark not in LOOKALIKES)
_LETTER, _SIGN = re.compile(r"[^\W\d_]"), re.compile(r"[0-9@$!|+€]|([^\W\d_])\1")
_REPEATED, _CHANGED = re.compile(r"(.)\1"), re.compile(r"[0-9@$!|+€]|(.)\1\1")
_SIGNS = np.array([ord(sign) for sign in LOOKALIKES], dtype="<u4")
_PIECE = re.compile(r"(?:([a-z])(?!\1))+|(.)\2*", re.DOTALL)  # letters that stand alone, or a run of one sign
_RUN = re.compile(r"(.)\1+")
_SPACED = re.compile(r"""(?<![^\s"'(\[])[\w@$!|+€](?:[ .\-_*][\w@$!|+€]){3,}(?=[.,;:!?"')\]]*(?:\s|$))""")

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27
_BETWEEN = np.zeros(256, dtype=bool)
_BETWEEN[list(b" .-_*\n\t")] = True


def trigram_counts(texts: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in ``texts(text)``, over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, dtype=np.int64)
        for batch in slices(batches, "text"):
            symbol = _SYMBOL[text_bytes(batch.column("text"))[0]]
            total += np.bincount((symbol[:-2] * _SYMBOLS + symbol[1:-1]) * _SYMBOLS + symbol[2:],
                                 minlength=len(total))
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "n"])

    rows = texts.mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(_SYMBOLS ** 3)
    counts[[r["code"] for r in rows]] = [r["n"] for r in rows]
    return counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)


def word_counts(texts: DataFrame) -> dict[str, int]:
    """In how many rows of ``texts(text)`` each word stands, for words that are not rare.

    The bar rises with the number of rows, so that the vocabulary doesn't grow with it.
    """
    least = max(2, texts.count() // _COMMON)
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    found = (texts.select(words.alias("word")).filter(F.length("word").between(1, _LONGEST_KNOWN))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least).toPandas())
    return dict(zip(found["word"], found["n"].tolist()))


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


class Restorer:
    """Viterbi decoder for disguised words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int]):
        self.words: dict[str, float] = {}  # by how they look
        for word, n in words.items():
            look = word.translate(_ALIKE)
            self.words[look] = self.words.get(look, 0) + n
        total = 1 + sum(self.words.values())
        self.words = {look: math.log(n / total) for look, n in self.words.items()}
        self.unknown = -math.log(total)
        after = counts + 0.5
        pair = np.log(after / after.sum(axis=2, keepdims=True))
        self.logs = pair.tolist()

    def _steps(self, word: str, doubled: bool) -> Iterator[list[str]]:
        """For each sign, run of signs or stretch of plain letters, what it may stand for."""
        for piece in _PIECE.finditer(word):
            sign, times = piece[2], len(piece[0])
            if sign is None:
                yield [piece[0]]
            elif letters := LOOKALIKES.get(sign, sign if sign.isalpha() else ""):
                yield [letter * n for letter in letters for n in range(min(times, 2) if doubled else 1, min(times, 2) + 1)]

    def _once_or_twice(self, run: re.Match) -> str:
        """What a repeated letter stands for; among letters only those next to it matter."""
        word, (start, end) = run.string, run.span()
        before, letter, after = (_symbol(word[i]) if 0 <= i < len(word) else 0 for i in (start - 1, start, end))
        once = self.logs[before][letter][after]
        return run[1] * (1 + (self.logs[before][letter][letter] + self.logs[letter][letter][after] > once))

    def decode(self, word: str, doubled: bool = False) -> str:
        """The most likely spelling of a word in lower case; if ``doubled``, of those where
        what is repeated stands for two letters."""
        if word.isalpha() and not doubled:
            return _RUN.sub(self._once_or_twice, word)
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        logs = self.logs
        for options in self._steps(word, doubled):
            further: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            only = len(paths) == len(options) == 1  # nothing to choose, so its score doesn't matter
            for (a, b), (score, before) in paths.items():
                for letters in options:
                    x, y, total = a, b, score
                    for letter in letters[-2:] if only else letters:
                        z = _symbol(letter)
                        if not only:
                            total += logs[x][y][z]
                        x, y = y, z
                    if (x, y) not in further or further[x, y][0] < total:
                        further[x, y] = (total, (before, letters))
            paths = further
        (_, path), found = max(paths.items(), key=lambda p: p[1][0] + logs[p[0][0]][p[0][1]][0])[1], []
        while path:
            path, letters = path
            found.append(letters)
        return "".join(reversed(found))

    def spellings(self, word: str) -> tuple[str, ...]:
        """The word in lower case without marks at its edges, and what it may be a disguise of."""
        word = word.lower()
        found = {word.strip(_EDGE): None}
        if _SIGN.search(word) and _LETTER.search(word):
            for part in dict.fromkeys(word.strip(marks) for marks in (_PUNCTUATION, _PUNCTUATION + "!", _EDGE)):
                if _SIGN.search(part):
                    found[self.decode(part)] = None
                    if _REPEATED.search(part) and _CHANGED.search(part):  # others are as written
                        found[self.decode(part, doubled=True)] = None
        return tuple(found)

    def all_spellings(self, words: list[str]) -> list[tuple[str, ...]]:
        """The :meth:`spellings` of each word; words without signs or repeated letters have only one."""
        lower = "\n".join(words).lower()
        letters = np.frombuffer(lower.encode("utf-32-le"), dtype="<u4")
        marked = np.isin(letters, _SIGNS)
        marked[1:] |= letters[1:] == letters[:-1]
        several = np.zeros(len(words) + 1, dtype=bool)
        several[np.searchsorted(np.flatnonzero(letters == ord("\n")), np.flatnonzero(marked))] = True
        return [self.spellings(word) if more else (word.strip(_EDGE),)
                for word, more in zip(lower.split("\n"), several[:len(words)].tolist())]

    def split(self, letters: str) -> list[str]:
        """The most likely words that ``letters`` are made of; an unknown word is less likely
        by a factor of ten for each letter."""
        look = letters.translate(_ALIKE)
        best, starts = [0.0], [0]  # of the words up to each place, and where the last one starts
        unknown, since = -math.inf, 0  # the best that ends in an unknown word
        for end in range(1, len(look) + 1):
            if best[-1] + self.unknown > unknown:
                unknown, since = best[-1] + self.unknown, end - 1
            unknown -= math.log(10)
            found = [(unknown, since)]
            for start in range(max(0, end - _LONGEST_KNOWN), end):
                if (known := self.words.get(look[start:end])) is not None:
                    found.append((best[start] + known, start))
            score, start = max(found)
            best.append(score)
            starts.append(start)
        words, end = [], len(look)
        while end:
            words.append(letters[starts[end]:end])
            end = starts[end]
        return words[::-1]

    def spaced(self, text: str) -> list[tuple[str, ...]]:
        """The spellings of words that were written with a separator after every letter."""
        runs = (re.sub(r"[ .\-_*]", "", m[0].lower()) for m in _SPACED.finditer(text))
        return [self.spellings(word) for run in runs for word in self.split(run)]


def _may_be_spaced(texts: pa.Array) -> np.ndarray:
    """Texts where three single characters stand between separators."""
    data, offsets = text_bytes(texts)
    gap = _BETWEEN[data]
    n = len(gap) - 4
    found = np.flatnonzero(gap[:n] & ~gap[1:n + 1] & gap[2:n + 2] & ~gap[3:n + 3] & gap[4:]) if n > 0 else []
    flags = np.zeros(len(texts), dtype=bool)
    flags[np.searchsorted(offsets, found, side="right") - 1] = True
    return flags


def _keys(word: str) -> list[int]:
    """Buckets of the word and its beginnings."""
    data = word.encode()
    size, whole = len(data), zlib.crc32(b"=" + data) % _BUCKETS
    if size < _BEGINNINGS[0]:
        return [whole] * (1 + len(_BEGINNINGS))
    return [whole, *[zlib.crc32(data[:n]) % _BUCKETS if size >= n else whole for n in _BEGINNINGS]]


def _buckets(words: Collection[tuple[str, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all spellings of the words, a row each, and the row where each word starts."""
    keys: list[int] = []
    for word in words:
        for spelling in word:
            keys += _keys(spelling)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return np.array(keys, dtype=np.int64).reshape(-1, 1 + len(_BEGINNINGS)), np.cumsum(sizes) - sizes


class Evidence(NamedTuple):
    """In how many documents of each kind a bucket's words stand, and the share of toxic ones."""

    toxic: np.ndarray
    other: np.ndarray
    share: float

    def of(self, words: Collection[tuple[str, ...]]) -> np.ndarray:
        """Log odds of each word, from the strongest bucket of its spellings.

        The first row is for documents that were not counted. The others are for one that was, as
        another or as a toxic document, and doesn't count for itself.
        """
        if not words:
            return np.empty((3, 0))
        keys, starts = _buckets(words)
        toxic, other = self.toxic[keys], self.other[keys]
        rows = []
        for own_toxic, own_other in ((0, 0), (0, 1), (1, 0)):
            odds = ((np.maximum(toxic - own_toxic, 0) + _PRIOR * self.share)
                    / (np.maximum(other - own_other, 0) + _PRIOR * (1 - self.share)))
            rows.append(np.maximum.reduceat(np.log(odds.max(axis=1) * (1 - self.share) / self.share), starts))
        return np.stack(rows)


def summary(text: np.ndarray, evidence: np.ndarray, texts: int) -> np.ndarray:
    """For each of ``texts`` texts: its two strongest words, all clear evidence together, and the
    number of words. Word ``i`` stands in text ``text[i]`` and has ``evidence[i]``."""
    def strongest(values: np.ndarray) -> np.ndarray:
        top = np.zeros(texts)
        np.maximum.at(top, text, values)
        return top

    first = strongest(evidence)
    found = np.flatnonzero(evidence == first[text])
    _, one = np.unique(text[found], return_index=True)
    others = evidence.copy()
    others[found[one]] = 0
    clear = np.bincount(text, np.maximum(evidence - 1, 0), texts)
    return np.column_stack([first, strongest(others), np.log1p(clear), np.log1p(np.bincount(text, minlength=texts))])


def _distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words as written, and the pairs of a text and a word in it, each once, as places in both."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = pc.list_flatten(split).dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    code, text = coded.indices.to_numpy(), pc.list_parent_indices(split).to_numpy()
    if "" in words:  # beside white space at the ends of a text
        there = code != words.index("")
        code, text = code[there], text[there]
    pairs = np.sort(text * np.int64(len(words)) + code)
    first = np.ones(len(pairs), dtype=bool)
    first[1:] = pairs[1:] != pairs[:-1]
    return words, *np.divmod(pairs[first], max(1, len(words)))


def _document_words(
        batch: pa.RecordBatch, restorer: Restorer) -> Iterator[tuple[set[str], list[tuple[str, ...]]]]:
    """Each text's distinct words as written, and the spellings of those that were spaced out."""
    for text, look in zip(batch.column("text").to_pylist(), _may_be_spaced(batch.column("text"))):
        yield set((text or "").split()), restorer.spaced(text) if look else []


def count_evidence(training: DataFrame, restorer: Restorer) -> Evidence | None:
    """Evidence from all rows of ``training(label, text)``; None without labels of both kinds."""
    def buckets(spellings: tuple[str, ...]) -> set[int]:
        return {key for spelling in spellings if spelling for key in _keys(spelling)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, _BUCKETS), dtype=np.int64)
        known: dict[str, tuple[int, ...]] = {}  # buckets of words as written
        for batch in slices(batches, "text"):
            if len(known) > _REMEMBERED // 2:  # buckets take room too
                known.clear()
            documents = list(_document_words(batch, restorer))
            new = list(set().union(*(words for words, _ in documents)).difference(known))
            known.update((word, tuple(buckets(found))) for word, found in zip(new, restorer.all_spellings(new)))
            for label, (words, spaced) in zip(batch.column("label").to_pylist(), documents):
                found = set().union(*map(known.__getitem__, words), *map(buckets, spaced))
                seen[label, list(found)] += 1
        bucket = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (bucket, *seen[:, bucket])], ["key", "other", "toxic"])

    labels = dict(training.groupBy("label").count().collect())
    if len(labels) < 2:
        return None
    found = (training.mapInArrow(count, "key bigint, other bigint, toxic bigint").groupBy("key")
             .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas())  # a row per bucket at most
    tables = np.zeros((2, _BUCKETS))
    tables[:, found["key"]] = found["toxic"], found["other"]
    return Evidence(*tables, labels[1] / (labels[0] + labels[1]))


def summarise(docs: DataFrame, evidence: Evidence, restorer: Restorer,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` of every row and the :func:`summary` of its text: ``found``, and ``without_0`` and
    ``without_1``, where a document with that label doesn't count for itself."""
    names = ["found", "without_0", "without_1"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}  # places of words as written in the table of their evidence
        table = np.empty((3, 0))
        for batch in slices(batches, "text"):
            if len(known) > _REMEMBERED:
                known, table = {}, np.empty((3, 0))
            texts = batch.column("text")
            words, text, word = _distinct_words(texts)
            new = [w for w in words if w not in known]
            known.update(zip(new, range(len(known), len(known) + len(new))))
            table = np.concatenate([table, evidence.of(restorer.all_spellings(new))], axis=1)
            values = table[:, np.fromiter(map(known.__getitem__, words), np.int64, len(words))][:, word]
            spaced = [(i, spellings) for i in np.flatnonzero(_may_be_spaced(texts)).tolist()
                      for spellings in restorer.spaced(texts[i].as_py())]
            if spaced:
                text = np.concatenate([text, [i for i, _ in spaced]])
                values = np.concatenate([values, evidence.of([spellings for _, spellings in spaced])], axis=1)
            columns = [pa.FixedSizeListArray.from_arrays(summary(text, v, len(texts)).ravel(), 4).cast(
                pa.list_(pa.float64())) for v in values]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    kinds = ", ".join(f"{name} array<double>" for name in names)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, {kinds}")
            .withColumnRenamed("id", id_col))


def _probability(weights: list[float], values: list[Column]) -> Column:
    margin = sum((F.lit(w) * v for w, v in zip(weights, values)), F.lit(0.0))
    return 1 / (1 + F.exp(-F.greatest(F.least(margin, F.lit(30.0)), F.lit(-30.0))))


def fit_weights(judged: DataFrame) -> list[float]:
    """Intercept and weights of the score, from all rows of ``judged(label, own)``.

    Newton's method, with weights held near zero; each step is one aggregation of all rows.
    """
    x = [F.lit(1.0), *(F.col("own")[i] for i in range(4))]
    pairs = [(i, j) for i in range(5) for j in range(i + 1)]
    weights = np.zeros(5)
    for _ in range(50):
        rows = judged.select("label", "own", _probability(weights.tolist(), x).alias("p"))
        sums = rows.agg(*[F.sum((F.col("p") - F.col("label")) * v).alias(f"s{i}") for i, v in enumerate(x)],
                        *[F.sum(F.col("p") * (1 - F.col("p")) * x[i] * x[j]).alias(f"c{i}{j}") for i, j in pairs]).first()
        curve = _DOUBT * np.eye(5)
        for (i, j), value in zip(pairs, sums[5:]):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        step = np.linalg.solve(curve, np.array(sums[:5]) + _DOUBT * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    # Sums over partitions differ in their last digits from run to run.
    return [round(float(w), 6) for w in weights]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of all ``docs``, learned from
    ``labels.toxic`` of all documents that are not held out."""
    known = known_labels(labels, "toxic")
    restorer = Restorer(trigram_counts(docs.select("text")), word_counts(docs.select("text")))
    # Both tables grow alike, so neither is copied to every task.
    training = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id").select("label", "text")
    evidence = count_evidence(training, restorer)
    if evidence is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    scratch = Scratch(docs.sparkSession, "toxicity")
    judged = scratch.save(summarise(docs, evidence, restorer), "evidence")
    own = F.when(F.col("label") == 1, F.col("without_1")).otherwise(F.col("without_0")).alias("own")
    weights = fit_weights(scratch.save(judged.join(known, "doc_id").select("label", own), "judged"))
    found = [F.lit(1.0), *(F.col("found")[i] for i in range(4))]
    return judged.select("doc_id", _probability(weights, found).alias("score"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``: a score, and 1 if it is at least 0.7."""
    scores = toxicity_scores(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
