import math
import re
from collections import Counter

import pytest

from tabscore.llm import url_filter
from tabscore.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, split_name

# Made-up addresses and page texts.
PAGES = [
    (1, "https://www.Free-Casino.example.org/en/7?q=1", "<p>win at the house</p>"),
    (2, "http://freecasino.example.org/x", "free free house"),
    (3, "http://greenhouse.example.org/garden/roses#top", "green green roses in the garden"),
    (4, "https://a.b.example.com/en/1", None),
    (5, "https://www.example.com/en/1", ""),
    (6, "https://sub.example.net/es/", "house"),
    (7, "https://example.net/de/", "house"),
    (8, None, "house"),
    (9, "no address", "green"),
    (9, "no address", "green"),
    (None, "ftp://com?x", "green"),
    (11, "http://notcom/fr/a b\nc?d", "green"),
    (12, "http://" + "q" * 70 + ".org/", "casino"),
]


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    return judge_urls(pages.withColumn("host", pages.url).withColumn("row", pages.url)).collect()


def plain_parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (found[1].lower(), found[2]) if found else ("", "")


def plain_split(name, counts, total):
    """The best of all splits, tried one after the other."""
    def value(words):
        return sum(math.log(counts[w]) if w in counts else -len(w) * math.log(10) for w in words) \
            - len(words) * math.log(total)

    splits = [[]]
    for i, letter in enumerate(name):
        splits = [s + [letter] for s in splits] + ([s[:-1] + [s[-1] + letter] for s in splits] if i else [])
    return max(splits, key=lambda s: (round(value(s), 9), len(s[-1])))


def test_matches_a_plain_version(judged):
    letters = re.compile(r"[^\W\d_]+").findall
    parts = [plain_parts(url) for _, url, _ in PAGES]
    counts = Counter(w for _, _, html in PAGES for w in letters(re.sub(r"<[^<>]*>", " ", (html or "").lower())))
    counts.update(w for _, path in parts for w in letters(path.lower()))
    counts.update(w for host, _ in parts for label in host.split(".") if "-" in label for w in letters(label))
    total = sum(counts.values())
    bags = [[w for name in dict.fromkeys(letters(host))
             for w in (plain_split(name, counts, total) if len(name) < 20 else [name])] + letters(path.lower())
            for host, path in parts]
    bad = [bool(set(bag) & set(url_filter.SEEDS)) for bag in bags]
    seen = {flag: Counter(w for bag, b in zip(bags, bad) if b == flag for w in bag) for flag in (True, False)}
    size = len({*seen[True], *seen[False]})

    def score(bag):
        odds = math.log(sum(bad) / (len(bad) - sum(bad) + 1))
        for w in bag:
            odds += math.log((seen[True][w] + 1) / (seen[True].total() + size))
            odds -= math.log((seen[False][w] + 1) / (seen[False].total() + size))
        return round(odds, 3)

    want = sorted((str(id_), *part, bag, score(bag)) for (id_, _, _), part, bag in zip(PAGES, parts, bags))
    assert sorted((str(r.page_id), r.host, r.path, r.words, round(r.score, 3)) for r in judged) == want


def test_rules_decide_first_and_the_longest_wins(judged):
    found = {r.page_id: (r.rule, r.verdict) for r in judged}
    assert found[4] == ("example.com/en/", BLOCK)
    assert found[5] == ("www.example.com/en/", ALLOW)
    assert found[6] == ("net/es/", BLOCK)
    assert found[7] == (None, ALLOW)
    assert found[None][0] is None  # its path is empty, and "com/" asks for a path
    assert found[11][0] is None  # "notcom" is not a subdomain of "com"


def test_names_run_together_are_judged_by_their_words(judged):
    found = {r.page_id: r for r in judged}
    assert found[2].words[:2] == ["free", "casino"] and found[2].verdict == BLOCK
    assert found[3].words[:2] == ["green", "house"] and found[3].verdict == ALLOW
    assert found[8].words == [] and found[8].verdict == ALLOW


def test_splits_without_known_words():
    assert split_name("abc", {}, 10) == ["abc"]
    assert split_name("", {}, 10) == []


def test_no_examples_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "http://a.org/b", "c")], "page_id int, url string, html string")
    assert [r.verdict for r in judge_urls(one).collect()] == [ALLOW]
    assert judge_urls(one.limit(0)).collect() == []
    blocked = judge_urls(one, rules=[Rule("org", "", BLOCK)]).first()
    assert (blocked.rule, blocked.verdict) == ("org", BLOCK)
