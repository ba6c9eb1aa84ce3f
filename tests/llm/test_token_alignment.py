import hashlib
import os
from collections import Counter

import pytest

from tabscore.llm.token_alignment import A_FILE, B_FILE, align_tokens, parts

TEXTS = ["The cat sat.", "Größe: 12 345 km²", "", None, "two  spaces\nand\ttabs ", "a ▁ sign", "<|endoftext|> <s>",
         "The cat sat.", "надо же, как холодно сегодня", "x" * 300, "नमस्ते दुनिया", " leading", "12345678 cats' tails don't"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (A_FILE, B_FILE)]


def token_bytes(files, text):
    """The tokens of both libraries with their bytes, found by each library's own decoder."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    to_byte = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    rest = [c for c in range(256) if c not in to_byte.values()]
    to_byte |= {chr(256 + i): c for i, c in enumerate(rest)}
    assert decoders.ByteLevel().decode(["Ġa"]) == " a"
    ids = a.encode(" " + text, add_special_tokens=False).ids
    ours = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    return ours, [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]


def plain_links(files, texts):
    """Ends, groups and links, one text and one byte after the other."""
    rows, corpus = [], Counter()
    for text in texts:
        a, b = token_bytes(files, text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            rows.append((0, 0, [], ""))
            continue
        ends = []
        for side in (a, b):
            at, own = 0, {}
            for i, t in side:
                at += len(t)
                own[at] = i
            ends.append(own)
        common = [e for e in ends[0] if e in ends[1]]
        links = [(ends[0][e], ends[1][e]) for e in common]
        groups = []
        for low, high in zip([0, *common], common):
            groups.append("|".join(",".join(str(i) for e, i in own.items() if low < e <= high) for own in ends))
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        corpus.update(links)
    most = Counter()
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, len(links), len(links), sum(corpus[x] == most[x[1]] for x in links),
             sum(corpus[x] for x in links), digest) for n_a, n_b, links, digest in rows]


@pytest.mark.parametrize("part", [1 << 19, 8])
def test_matches_a_plain_version(spark, files, part):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").selectExpr("*", "text as row")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *files, part=part).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_links(files, TEXTS)


def test_repeated_rows_missing_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id bigint, text string")
    rows = align_tokens(docs, *files).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None"]
    assert {r.count_sum for r in rows} == {6}  # two links, each found three times
    assert align_tokens(docs.limit(0), *files).collect() == []


def test_long_texts_are_cut_at_single_spaces():
    assert parts("aa bb  cc dd", 3) == ["aa bb  cc", "dd"]
    assert parts("abc" * 9, 4) == ["abc" * 9]
    assert parts("", 4) == [""]
