"""Allowing and blocking pages by their addresses.

A short list of rules decides first. What no rule covers is judged by the words of the address:

1. Words are counted in the text of all pages, in the paths of all addresses and in hyphenated
   host names.
2. Host names often run words together (``freebets``). The most likely split of every distinct
   name under the word counts is found by the Viterbi algorithm. A name's candidate words are
   joined with the counts, so the word table is never sent to all tasks.
3. Addresses that hold a word of a seed list are examples to block, all others are examples to
   allow. Multinomial naive Bayes learns from both which other words go with blocked addresses,
   and scores every address.

Defined results: an address that is null or has no ``://`` has an empty host and path, and no
words; the shares of the two classes then decide. Without any example to block, everything is
allowed. Runs of over 63 letters can't be a host name's label and are left whole. Repeated
rows are judged each by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch
from tabscore.llm.skew import join_lookup
from tabscore.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Covers a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)
# Words that mark an address as an example to block: advertising, gambling, adult and drug sites.
SEEDS = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "payday",
         "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "tracking", "viagra", "warez", "xxx")
_LETTERS = r"\p{L}+"
_LABEL = 63  # letters that a label of a host name can have
_FIXED = 1 << 20  # word weights are summed as whole numbers, so that their order never matters


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers an address, as ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS), F.lit(0))


def split_name(name: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The most likely words of ``name``, given how often ``name[start:end]`` occurs as a word.

    An unknown stretch is ten times less likely for every letter it has. Of equally likely
    splits, the one with the longer last word wins.
    """
    best, cut = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(end):
            times = known.get((start, end))
            word = math.log(times) if times else -math.log(10) * (end - start)
            if best[start] + word - math.log(total) > best[end]:
                best[end], cut[end] = best[start] + word - math.log(total), start
    words, end = [], len(name)
    while end:
        words.append(name[cut[end]:end])
        end = cut[end]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame, scratch: Scratch) -> DataFrame:
    """``name, words`` for every distinct ``names(name)``, by the word table ``counts(word, times)``."""
    total = counts.agg(F.sum("times")).first()[0] or 1
    size = F.length("name")
    spans = F.when(size <= _LABEL, F.flatten(F.transform(F.sequence(F.lit(1), size), lambda a: F.transform(
        F.sequence(a, size), lambda b: F.struct((a - 1).alias("start"), b.alias("end"),
                                                F.substring(F.col("name"), a, b - a + 1).alias("word"))))))
    # A longer run stays one word, and takes no part in the join.
    short = names.filter(size <= _LABEL).select("name", F.inline(spans))
    found = join_lookup(short, counts, "word", scratch).groupBy("name").agg(F.collect_list(
        F.when(F.col("times").isNotNull(), F.struct("start", "end", "times"))).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [split_name(row["name"], {(k["start"], k["end"]): k["times"] for k in row["known"]}, total)
                     for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(split, pa.list_(pa.string()))],
                                             ["name", "words"])

    return found.mapInArrow(run, "name string, words array<string>").unionByName(
        names.filter(size > _LABEL).select("name", F.array("name").alias("words")))


def word_weights(bags: DataFrame, seeds: Sequence[str]) -> tuple[DataFrame, int]:
    """``word, weight`` from ``bags(words)``, and the weight of an address without words.

    Weights are log odds of blocking, with add-one smoothing, as multiples of ``1 / _FIXED``.
    """
    bad = F.arrays_overlap("words", F.array(*map(F.lit, seeds)))
    marked = bags.select("words", F.coalesce(bad, F.lit(False)).cast("int").alias("bad"))
    examples = marked.agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    counts = marked.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    sums = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not examples["bad"]:
        return counts.select("word", F.lit(0).cast("bigint").alias("weight")), -_FIXED
    odds = F.log((F.col("bad") + 1) / F.lit(float(sums["bad"] + sums["words"]))) - F.log(
        (F.col("good") + 1) / F.lit(float(sums["good"] + sums["words"])))
    prior = math.log(examples["bad"] / (examples["all"] - examples["bad"] + 1))
    return counts.select("word", F.round(odds * _FIXED).cast("bigint").alias("weight")), round(prior * _FIXED)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
               rules: Sequence[Rule] = RULES, seeds: Sequence[str] = SEEDS) -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict``, ``words`` (of the address, host
    first) and ``score`` (log odds of blocking; above 0 blocks where no rule decides)."""
    scratch = Scratch(pages.sparkSession, "url_filter")
    host, path = url_parts(F.col(url_col))
    urls = scratch.save(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
        .withColumn("path_words", _words(F.col("path"))), "urls")
    hosts = scratch.save(urls.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).select(
        "host", "pages", F.array_distinct(_words(F.col("host"))).alias("names")), "hosts")

    text = F.regexp_replace(text_col, r"<[^<>]*>", " ")
    hyphenated = F.flatten(F.transform(F.regexp_extract_all("host", F.lit(r"[^.-]+(?:-[^.-]+)+"), F.lit(0)), _words))
    words = (pages.select(F.explode(_words(text)).alias("word"), F.lit(1).alias("times"))
             .unionAll(urls.select(F.explode("path_words"), F.lit(1)))
             .unionAll(hosts.select(F.explode(hyphenated), "pages")))
    counts = scratch.save(words.filter(F.length("word") <= _LABEL).groupBy("word")
                          .agg(F.sum("times").cast("bigint").alias("times")), "counts")

    names = scratch.save(hosts.select("host", F.posexplode("names").alias("place", "name")), "names")
    split = scratch.save(split_names(names.select("name").distinct(), counts, scratch), "split")
    of_host = scratch.save(
        join_lookup(names, split, "name", scratch).groupBy("host").agg(F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("place", "words"))), lambda x: x["words"])).alias("host_words")),
        "host_words")
    bags = scratch.save(join_lookup(urls, of_host, "host", scratch).select(
        "row", "id", "host", "path",
        F.concat(F.coalesce("host_words", F.array().cast("array<string>")), "path_words").alias("words")), "bags")

    weights, prior = word_weights(bags, seeds)
    weighed = join_lookup(bags.select("row", F.explode("words").alias("word")), scratch.save(weights, "weights"),
                          "word", scratch)
    sums = weighed.groupBy("row").agg(F.sum("weight").alias("sum"))
    score = (F.coalesce("sum", F.lit(0)) + prior) / F.lit(float(_FIXED))
    return (bags.join(sums, "row", "left").withColumn("score", score)
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select(F.col("id").alias(id_col), "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)).alias("verdict"),
                    "words", "score"))


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each row of ``pages`` is allowed or blocked by its address."""
    return judge_urls(read_table(spark, table_dir, "pages"))
