"""Text operators against brute force, the tokenizers' own libraries and held-out labels."""

import collections
import os
import random

import numpy as np
import pytest

from tabscore.llm import byte_pairs, near_duplicates, quality, toxicity
from tabscore.llm.token_counts import ChunkCounter

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
# Made up for the tests: empty, blank, repetitive, unbroken and mixed texts.
ODD = ["", " ", "a", "x" * 3000, "é" * 400, "a  b\n\n c ", "the " * 500, "😀é 's're <|endoftext|>", " " * 900, "ab" * 700]


def words(rng, n):
    return " ".join(rng.choice(["red", "blue", "tree", "stone", "river", "cloud"]) + str(rng.randrange(40))
                    for _ in range(n))


@needs_tokenizers
def test_byte_pairs_equal_the_library():
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(TOKENIZERS, byte_pairs.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abet hensr\n1é!") for _ in range(rng.randint(1, 200))) for _ in range(500)]
    codec = byte_pairs.BytePairs(ranks)
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@needs_tokenizers
def test_all_characters_are_split_as_the_library_does():
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(TOKENIZERS, byte_pairs.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    texts = ["a".join(every[i:i + 500]) + "1".join(every[i:i + 500]) for i in range(0, 0x32400, 500)]
    for text, ids in zip(texts, byte_pairs.BytePairs(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


@needs_tokenizers
def test_spliced_chunks_count_as_the_whole_text():
    import sentencepiece

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=model), ChunkCounter(model, 200, 10)
    rng = random.Random(2)
    for text in ODD + ["".join(rng.choice("abc  dé\n▁") for _ in range(1500)) for _ in range(40)]:
        assert counter.count([text]) == [len(library.encode(text))]


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(3)
    base = words(rng, 120).split()
    texts = [None, None, "", "", "one two", "one two", "one three"]
    for i in range(60):  # copies with a few changed words, some of them repeated exactly
        copy = list(base)
        for _ in range(i % 5):
            copy[rng.randrange(120)] = "changed"
        texts.append(" ".join(copy))
    texts += [words(rng, rng.randrange(1, 200)) for _ in range(40)] + ["again " * 50, "again " * 55]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")

    def bag(text):
        w = text.split()
        return collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else collections.Counter()

    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a is None or b is None:
                continue
            shared, all_ = sum((bag(a) & bag(b)).values()), sum((bag(a) | bag(b)).values())
            if a == b or (shared and shared >= 0.8 * all_):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: (r["class_id"], r["kept"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: (c, c == i) for i, c in enumerate(label)}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    import pyarrow as pa

    a, b = "k " * 4 + "a b c d e f g h i j", "k " * 9 + "a b c d e f g h i z"
    owner, shingle, repeats = near_duplicates.bags(pa.array([a, b]), 1)
    x, y = near_duplicates.signatures(owner, shingle, repeats, 2, slots=4096)
    assert abs((x == y).mean() - 13 / 20) < 0.04  # shared 4 + 9, all 9 + 11


@pytest.mark.parametrize("job, label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_documents_are_judged_well(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.1")
    scores = job(spark, folder)
    judged = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert judged["score"].between(0, 1).all()
    assert (judged["predicted"] == judged[label]).mean() > 0.97


def test_toxicity_is_learned_from_every_labelled_document(spark):
    from pyspark.sql import functions as F

    # Made up for the test: of 32,000 documents the 500 with the highest hashes are toxic.
    ids = spark.range(32_000).select(F.col("id").alias("doc_id"))
    last = {r["doc_id"] for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(500).collect()}
    toxic = F.col("doc_id").isin(last)
    docs = ids.select("doc_id", F.when(toxic, "what a zorbleck you are").otherwise("what a day it is").alias("text"))
    scores = toxicity.toxicity_scores(docs, ids.select("doc_id", toxic.cast("int").alias("toxic"))).collect()
    assert len(scores) == 32_000
    assert all((r["score"] >= toxicity.THRESHOLD) == (r["doc_id"] in last) for r in scores)


def test_quality_is_learned_from_every_labelled_document(spark):
    from pyspark.sql import functions as F

    # Made up for the test: of 32,000 documents the 500 with the highest hashes are bad.
    ids = spark.range(32_000).select(F.col("id").alias("doc_id"))
    last = {r["doc_id"] for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(500).collect()}
    good = ~F.col("doc_id").isin(last)
    docs = ids.select("doc_id", F.when(good, "what a day it is").otherwise("what a zorbleck it is").alias("text"),
                      F.lit(20).alias("n_chars"))
    scores = quality.quality_scores(docs, ids.select("doc_id", good.cast("int").alias("quality"))).collect()
    assert len(scores) == 32_000
    assert all((r["score"] < quality.THRESHOLD) == (r["doc_id"] in last) for r in scores)


def test_words_are_counted_over_all_documents(spark, monkeypatch):
    from pyspark.sql import functions as F

    seen = []
    monkeypatch.setattr(toxicity, "word_counts", lambda texts: seen.append(texts.count()) or {})
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a day").alias("text"))
    toxicity.toxicity_scores(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert seen == [300]


def restorer_of(*words):
    counts = np.zeros((28, 28, 28))
    for word in words * 50:
        symbols = [0, 0, *(ord(c) - 96 for c in word), 0]
        for x, y, z in zip(symbols, symbols[1:], symbols[2:]):
            counts[x, y, z] += 1
    return toxicity.Restorer(counts, dict.fromkeys(words, 50))


def test_disguised_words_are_restored():
    restorer = restorer_of("idiot", "stupid", "hello", "there", "hate", "shit", "ass")  # made up to stand for a corpus
    for word, meant in {"1d10t": "idiot", "$tupid!": "stupid", "stuuupid": "stupid", "HELLO": "hello", "th3re,": "there",
                        "hat3": "hate", "5h17": "shit", "stuupid": "stupid", "a$$": "ass", "a$$!": "ass",
                        "!diot": "idiot", "stupid$$$": "stupid"}.items():
        assert meant in restorer.spellings(word)
    assert restorer.spellings("2020") == ("2020",) and restorer.spellings("there!?")[0] == "there"


def test_spaced_words_are_told_apart():
    restorer = restorer_of("a", "you", "idiot", "stupid", "moron", "loser", "or", "on")  # made up to stand for a corpus
    for text, words in {"so i d i o t s.t.u.p.i.d end": ["idiot", "stupid"], "an i-d-i-o-t": ["idiot"],
                        "a m o r o n": ["a", "moron"], "y o u 1 d 1 0 t!": ["you", "idiot"],
                        "y o u b l a r g l o s e r": ["you", "blarg", "loser"]}.items():
        found = restorer.spaced(text)
        assert len(found) == len(words) and all(word in spellings for word, spellings in zip(words, found))


def test_words_spelled_together_are_spelled_as_one_by_one():
    restorer = restorer_of("stupid", "idiot", "letter")
    # Made up for the test: disguised, doubled, foreign and plain words.
    written = ["1d10t", "stuuupid!!", "a$$", "Letter,", "plain", "...", "Éé", "ΣΑΣ", "İI", "€uro", "42"]
    assert restorer.all_spellings(written) == [restorer.spellings(word) for word in written]
    assert restorer.all_spellings([]) == []


def test_each_distinct_word_of_a_text_is_found_once():
    import pyarrow as pa

    texts = [" a  b a", None, "", "b\u2003c\x1cb", "  "]
    words, text, word = toxicity._distinct_words(pa.array(texts))
    assert sorted((i, words[w]) for i, w in zip(text.tolist(), word.tolist())) == [
        (0, "a"), (0, "b"), (3, "b"), (3, "c")]
    assert not len(toxicity._distinct_words(pa.array([None, ""]))[1])
