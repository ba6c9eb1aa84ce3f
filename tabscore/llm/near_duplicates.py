"""Near-duplicate documents by weighted MinHash.

Texts are bags of five-word shingles; two texts are near copies when the weighted Jaccard
similarity of their bags (shared shingles with repeats, over all shingles with repeats)
reaches the threshold.

1. Every text gets a BagMinHash signature (Ertl, 2018). Each shingle is a Poisson process
   of points in time; repeats are discretised weight levels, split hierarchically into
   bands that double in width, so a shingle that occurs a million times costs twenty
   streams and not a million. A slot of the signature is the earliest point that falls
   into it, and two texts agree in a slot with probability equal to their similarity.
2. Exact copies are folded into their smallest document.
3. Signatures are cut into bands. Documents that share a band meet in a bucket.
4. Links merge documents into classes, and a bucket is never expanded into all its pairs. First
   its head, the document with the most company in all its buckets and so most likely the
   original, is compared with the others on their full bags.
5. In buckets that still hold several classes, the documents outside the head's class look for
   links to other classes. These documents get a second, much longer signature, kept as one bit
   for each slot, as most of them lie just below the threshold. Blocks of signatures are compared
   inside a task, and only the few pairs that agree most are verified on full bags. A document whose best
   pairs all fail asks again for the next best, four times as many each round, until no pair
   that may reach the threshold is left.

Defined results: a null text, or a row without an id, links with nothing. Rows that share an id
are one document. Texts without words (empty, blank) link
only with exact copies. Texts of one to four words have one shingle, all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.components import components
from tabscore.llm.scratch import Scratch
from tabscore.llm.text_arrays import mix, shingles, slices
from tabscore.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6  # a pair at 0.8 shares a band with probability 0.9993
_FIRST_ASKED, _MORE_ASKED = 2, 4
_BLOCK = 1024  # signatures in a block
_FINE_SLOTS = 2048  # tells a similarity of 0.76 from 0.8
_STREAM, _POINT, _SLOT, _LEVEL = (np.uint64(x) for x in (
    0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7, 0xABC98388FB8FAC03, 0x139408DCBBF7A44B))


def bags(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text index, shingle, repeats)`` of the distinct shingles of every text, sorted."""
    owner, code = shingles(texts, words)
    key = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (code >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
    repeats = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), repeats


def signatures(owner: np.ndarray, shingle: np.ndarray, repeats: np.ndarray,
               texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row of ``slots`` arrival times per text.

    Weight band 0 is the first occurrence, band ``j`` the occurrences from ``2**(j-1) + 1``
    to ``2**j``. A band is a Poisson process whose rate is its width; each point carries a
    level inside the band and counts only if the shingle occurs that often. Points are
    drawn up to a time by which all slots are expected to be filled; texts with an empty
    slot are drawn again up to twice that time, so signatures are exact.
    """
    best = np.full(texts * slots, np.inf)
    weight = np.bincount(owner, repeats, minlength=texts)
    until = slots / np.maximum(weight, 1) * (np.log(slots) + 4)
    depth = np.ceil(np.log2(repeats)).astype(np.int64) if len(repeats) else repeats
    todo = weight > 0
    while todo.any():
        for band in range(int(depth.max()) + 1):
            live = np.flatnonzero(todo[owner] & (depth >= band))
            low = 0 if band == 0 else 1 << (band - 1)
            width = max(1, low)
            text, count = owner[live], repeats[live]
            seed = mix(shingle[live] + np.uint64((band + 1) * int(_STREAM) & (1 << 64) - 1))
            time = np.zeros(len(live))
            point = 0
            while len(seed):
                point += 1
                draw = mix(seed + np.uint64(point * int(_POINT) & (1 << 64) - 1))
                time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / width
                keep = time < until[text]
                seed, time, text, count, draw = seed[keep], time[keep], text[keep], count[keep], draw[keep]
                hit = text * slots + (mix(draw ^ _SLOT) % np.uint64(slots)).astype(np.int64)
                at = time
                if width > 1:
                    level = low + 1 + (mix(draw ^ _LEVEL) % np.uint64(width)).astype(np.int64)
                    hit, at = hit[level <= count], time[level <= count]
                np.minimum.at(best, hit, at)
        todo &= np.isinf(best.reshape(texts, slots)).any(axis=1)
        until[todo] *= 2
    return best.reshape(texts, slots)


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per text and band, different between bands."""
    values = signature.view(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2])
    for k in range(values.shape[2]):
        key = mix(key * _STREAM + values[:, :, k])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, buckets and compact signature (a byte for each slot) of every text."""
    for batch in slices(batches, "text"):
        owner, shingle, repeats = bags(batch.column("text"))
        n = np.bincount(owner, repeats, minlength=batch.num_rows).astype(np.int64)
        found = signatures(owner, shingle, repeats, batch.num_rows)
        keys = band_keys(found)[n > 0]
        lists = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32), keys.ravel())
        short = (mix(found.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), pa.array(n), lists,
             pa.array([row.tobytes() for row in short], pa.binary())], ["id", "digest", "n", "bands", "signature"])


def _full_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bag as 32-bit codes: a shingle's k-th occurrence has a code of its own.

    Codes of different shingles rarely agree: in bags of ``n`` shingles about one in
    ``2**32 / n`` counts as shared without being so, far below what moves a similarity.
    """
    for batch in slices(batches, "text"):
        owner, shingle, repeats = bags(batch.column("text"))
        first = np.cumsum(repeats) - repeats
        nth = np.arange(int(repeats.sum())) - np.repeat(first, repeats)
        code = (mix(np.repeat(shingle, repeats) + nth.astype(np.uint64) * _STREAM) >> np.uint64(32)).astype(np.uint32)
        ends = np.searchsorted(np.repeat(owner, repeats), np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([code[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
            ["id", "bag"])


def _fine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bit for each slot of a long signature, from full bags."""
    for run in slices(batches, "bag"):
        for at in range(0, run.num_rows, 1024):
            batch = run.slice(at, 1024)
            codes = [np.frombuffer(bag.as_buffer(), np.uint32) for bag in batch.column("bag")]
            code = np.concatenate(codes).astype(np.uint64)
            owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
            found = signatures(owner, code, np.ones(len(code), np.int64), len(codes), _FINE_SLOTS)
            bits = np.packbits((mix(found.view(np.uint64)) & np.uint64(1)).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([row.tobytes() for row in bits], pa.binary())], ["id", "fine"])


def _similar(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column("bag_a"), batch.column("bag_b"))):
                both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y)]))
                shared = int((both[1:] == both[:-1]).sum())
                linked[i] = shared >= threshold * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked)], ["a", "b", "linked"])
    return verify


def _block(rows: pa.ListScalar) -> dict[str, np.ndarray]:
    """The columns of a block's documents, signatures as matrices of bytes."""
    fields = {f.name: rows.values.field(f.name) for f in rows.values.type}
    return {name: np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(len(v), -1)
            if pa.types.is_binary(v.type) else v.to_numpy() for name, v in fields.items()}


def _least(slots: int, share: float) -> int:
    """Slots in which a pair agrees at least, with probability 0.999, if each agrees with probability ``share``."""
    return int(slots * share - 3 * (slots * share * (1 - share)) ** 0.5)


def _best_pairs(threshold: float, most: int):
    """For each document of block ``a``, the ``most`` documents of ``b`` in other classes whose
    long signatures agree best with its own, among those that it hasn't been compared with and
    that may reach the threshold by both signatures.
    """
    least = _least(BANDS * ROWS, threshold)
    least_fine = _least(_FINE_SLOTS, (1 + threshold) / 2)  # single bits also agree by chance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, others, agreed = [], [], []
            for band, x, y in zip(batch.column("band").to_pylist(), batch.column("a"), batch.column("b")):
                a, b = _block(x), _block(y)
                for i, signature in enumerate(a["signature"]):
                    same = b["signature"] == signature
                    sizes = np.minimum(b["n"], a["n"][i]) >= threshold * np.maximum(b["n"], a["n"][i])
                    near = np.flatnonzero((same.sum(axis=1) >= least) & (b["label"] != a["label"][i]) & sizes)
                    # A pair counts only in the first of the buckets that it shares.
                    shared = same[near].reshape(len(near), BANDS, ROWS).all(axis=2)
                    near = near[shared.argmax(axis=1) == band]
                    agree = _FINE_SLOTS - np.bitwise_count(b["fine"][near] ^ a["fine"][i]).sum(axis=1, dtype=np.int64)
                    new = (agree < a["agree"][i]) | (agree == a["agree"][i]) & (b["id"][near] > a["other"][i])
                    near, agree = near[new & (agree >= least_fine)], agree[new & (agree >= least_fine)]
                    best = np.lexsort((b["id"][near], -agree))[:most]
                    ids.append(np.full(len(best), a["id"][i]))
                    others.append(b["id"][near[best]])
                    agreed.append(agree[best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(v).astype(np.int64)) for v in (ids, agreed, others)], ["id", "agree", "other"])
    return run


def _merged(labels: DataFrame, linked: DataFrame, scratch: Scratch) -> DataFrame:
    """``labels(id, label)`` after the links ``linked(a, b)`` have joined classes."""
    of = labels.select(F.col("id").alias("i"), "label")
    classes = (linked.select("a", "b").join(of.toDF("a", "la"), "a", "left").join(of.toDF("b", "lb"), "b", "left")
               .select(F.coalesce("la", "a").alias("a"), F.coalesce("lb", "b").alias("b")))
    merged = scratch.save(components(classes, scratch).toDF("label", "to"), "merged")
    moved = labels.join(merged, "label", "left").select("id", F.coalesce("to", "label").alias("label"))
    new = merged.join(labels, merged["label"] == labels["id"], "left_anti").select(
        F.col("label").alias("id"), F.col("to").alias("label"))
    return scratch.save(moved.unionByName(new), "labels")


def _link_buckets(members: DataFrame, signature: DataFrame, bag: DataFrame, threshold: float,
                  scratch: Scratch) -> DataFrame:
    """``(id, label)`` of the documents in ``members(band, bucket, id)`` that link with others."""
    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that reach the threshold, by their full bags."""
        return scratch.save(
            pairs.distinct().join(bag.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")
            .join(bag.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
            .mapInArrow(_similar(threshold), "a bigint, b bigint, linked boolean").filter("linked"), name)

    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    company = scratch.save(members.join(sizes, "bucket").groupBy("id").agg(F.sum("size").alias("company")), "company")
    heads = members.join(company, "id").groupBy("bucket").agg(
        F.max_by("id", F.struct("company", -F.col("id"))).alias("head"), F.count(F.lit(1)).alias("size"))
    members = scratch.save(members.join(heads, "bucket"), "headed")
    first = linked(members.filter("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")), "first")
    labels = scratch.save(components(first, scratch), "labels")

    fine = None  # both signatures of the documents in open buckets, which only become fewer
    asked = None  # the last pair that every document asked for, or none if it has no more
    most = _FIRST_ASKED
    while True:
        now = members.filter("size > 2").join(labels, "id", "left").select(
            "band", "bucket", "id", "size", "head", F.coalesce("label", "id").alias("label"))
        top = now.groupBy("bucket").agg(F.max(F.when(F.col("id") == F.col("head"), F.col("label"))).alias("top"),
                                        F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
        now = now.join(top, "bucket")
        if fine is None:
            fine = scratch.save(signature.join(bag.join(now.select("id").distinct(), "id").select("id", "bag")
                                               .mapInArrow(_fine, "id bigint, fine binary"), "id"), "fine")
        now = scratch.save(now.join(fine, "id").withColumn(
            "part", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / _BLOCK))), "open")
        asks = now.filter("label <> top")
        if asked is None:
            asks = asks.withColumns({"agree": F.lit(1 << 30), "other": F.lit(0).cast("bigint")})
        else:
            asks = asks.join(asked, "id")
        if asks.isEmpty():
            return labels
        a = asks.groupBy("band", "bucket", "part").agg(
            F.collect_list(F.struct("id", "label", "n", "agree", "other", "signature", "fine")).alias("a")).drop("part")
        b = now.groupBy("bucket", "part").agg(
            F.collect_list(F.struct("id", "label", "n", "signature", "fine")).alias("b")).drop("part")
        best = scratch.save(
            a.join(b, "bucket").select("band", "a", "b").mapInArrow(_best_pairs(threshold, most), "id bigint, agree bigint, other bigint")
            .groupBy("id").agg(F.slice(F.sort_array(F.collect_set(
                F.struct((-F.col("agree")).alias("differ"), "other"))), 1, most).alias("best")), "best")
        pairs = best.select("id", F.explode("best.other").alias("other"))
        more = linked(pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")), "more")
        if not more.isEmpty():
            labels = _merged(labels, more, scratch)
        last = F.element_at("best", -1)
        asked = best.filter(F.size("best") == most).select(
            "id", (-last["differ"]).alias("agree"), last["other"].alias("other"))
        most *= _MORE_ASKED
        scratch.drop(now)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id among its near copies,
    itself included), ``copy_of`` (the smallest document with exactly this text) and
    ``kept`` (true for the one document of each class that stays).

    Ids are whole numbers. See the module's notes for the rules on missing and repeated ids and on
    null, empty and short texts.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    digest = F.coalesce(F.unhex(F.md5("text")), F.col("id").cast("string").cast("binary"))
    sketch = scratch.save(texts.select("id", digest.alias("digest"), "text").mapInArrow(
        _sketch, "id bigint, digest binary, n bigint, bands array<bigint>, signature binary"), "sketch")

    known = sketch.filter("id is not null")
    copies = known.groupBy("digest").agg(F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("copies"))
    repeated = scratch.save(known.select("id", "digest").join(copies.filter("copies > 1"), "digest")
                            .groupBy("id").agg(F.min("copy_of").alias("copy_of")), "copies")
    distinct = known.join(repeated.filter("id <> copy_of"), "id", "left_anti")

    banded = distinct.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select("bucket")
    members = scratch.save(banded.join(shared, "bucket"), "members")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bag = scratch.save_bucketed(texts.join(members.select("id").distinct(), "id").repartition(parts, "id")
                                .mapInArrow(_full_bags, "id bigint, bag binary"), "id", "bags")
    labels = _link_buckets(members, sketch.select("id", "n", "signature"), bag, threshold, scratch)
    scratch.drop(members, bag)

    return (sketch.select("id").join(repeated, "id", "left")
            .select("id", F.coalesce("copy_of", "id").alias("copy_of"))
            .join(labels.select(F.col("id").alias("copy_of"), "label"), "copy_of", "left")
            .select(F.col("id").alias(id_col), F.coalesce("label", "copy_of").alias("class_id"), "copy_of")
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("class_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near copies, all columns as they were.

    Of rows that share an id, one stays.
    """
    found = near_duplicate_classes(docs, id_col, text_col, threshold)
    kept = docs.join(found.filter(~F.col("kept")).select(id_col), id_col, "left_anti").select(*docs.columns)
    repeated = Scratch(docs.sparkSession, "near_duplicates").save(
        docs.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
        .select(id_col), "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col]))


def document_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, table_dir, "documents"))
