import re
from itertools import permutations

from tabscore.llm.filter_audit import audit_orders, count_failures

WORDS = " ".join(f"w{i}" for i in range(250))
# Texts made up to fail chosen filters: short, repetitive, capitals, symbols, copies.
DOCS = [
    (5, WORDS, "x"), (3, WORDS, "y"), (9, WORDS, "x"), (1, WORDS, None),
    (2, "short", "x"), (4, "short", "x"), (6, "a " * 300, "y"), (7, None, "y"), (8, "", "y"),
    (10, WORDS + " AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA", "x"), (11, WORDS + " 50%", "x"),
    (12, "Ä" * 10 + " # ÖÜ B", "y"), (13, WORDS + " 50%", "y"),
]
LABELS = [(5, 1, 0), (3, 1, 1), (2, 0, 1), (11, 1, None), (13, 1, 0), (99, 1, 1)]


def plain_audit(docs):
    def fails(doc):
        id_, text, _ = doc
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text),
            "E": any(other[0] < id_ and (other[1] or "") == text for other in docs)}.items() if bad}

    good, toxic = ({row[0] for row in LABELS if row[i] == 1} for i in (1, 2))
    rows = {}
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], fails(d)) for d in docs if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = list(own)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed_by[name] += len(gone)
                failing = [d for d in own if name in d[1]]
                rows[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in own),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def audit(spark, folder, waves):
    """Write each wave of documents as files, and run the stream after each of them."""
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    schema = "doc_id bigint, text string, source string"
    for wave in waves:
        spark.createDataFrame(wave, schema).repartition(2).write.mode("append").parquet(f"{folder}/docs")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/docs")
        counts = count_failures(stream, labels, f"{folder}/audit")
    rows = audit_orders(counts).collect()
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                               r.toxic_lost, r.shapley) for r in rows}


def test_batches_and_restarts_give_the_counts_of_a_plain_version(spark, tmp_path):
    assert audit(spark, tmp_path, [DOCS[:5], DOCS[5:]]) == plain_audit(DOCS)


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    docs = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b", "x")]
    got = audit(spark, tmp_path, [docs])
    assert got["x", "EABCD", 1][:2] == (2, 2)  # one "a" and the only "b" stay


def test_files_without_rows(spark, tmp_path):
    assert audit(spark, tmp_path, [[]]) == {}
