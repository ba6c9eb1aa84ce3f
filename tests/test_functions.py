import json
import math

from pyspark.sql import functions as F

from tabscore.functions.json_codec import decode_features, encode_json
from tabscore.functions.numbers import read_number
from tabscore.spec import FeatureSpec

CASES = [
    ("1", 1.0), ("  2.5  ", 2.5), ("1e2", 100.0), ("2.7e+01", 27.0), ("-3", -3.0), (".5", 0.5),
    ("Infinity", math.inf), ("-Infinity", -math.inf), ("NaN", "nan"), ("\t3\n", 3.0),
    ("1d", None), ("abc", None), ("true", None), ("", None), ("   ", None), ("NA", None), ("n/a", None),
    ("?", None), ("inf", None), ("0x10", None), ("1,5", None), (None, None),
]


def test_read_number_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "s string")
    got = [r["v"] for r in df.select(read_number(F.col("s")).alias("v")).collect()]
    for (text, want), value in zip(CASES, got):
        if want == "nan":
            assert math.isnan(value), text
        else:
            assert value == want, text


AB = FeatureSpec(label="y", binary=("a", "b"), ordinal=(), continuous=())


def strict_decode(body):
    """Brute-force decoder: strict JSON, a feature is a number at its exact key."""
    if body is None:
        return [None, None]
    try:
        obj = json.loads(body)
    except ValueError:
        return [None, None]
    if not isinstance(obj, dict):
        return [None, None]
    out = []
    for k in ("a", "b"):
        v = obj.get(k)
        out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return out


# Made-up message bodies covering valid, dirty and malformed input.
BODIES = [
    '{"a":1,"b":2.5}', '{"a":1,"b":2,"z":3}', '{"a":Infinity,"b":2}', '{"a":-Infinity,"b":2}',
    '{"a":NaN,"b":2}', '{"a":"NaN","b":2}', '{"a":"Infinity","b":2}', '{"a":"1","b":2}',
    '{"a":true,"b":2}', '{"a":null,"b":2}', '{"A":1,"b":2}', '{"a":1}', '[{"a":1,"b":2}]',
    '{"a":1,"b":', 'nope', '', None, '{"a":{"x":1},"b":2}', '{"a":[1],"b":2}', '{"a":1.00e+00,"b":2}',
    '{"a":1,"b":2} trailing', '  {"a":1,"b":2}\n', '{"a": 1, "b": 2, "note": "caf\\u00e9 : \\"NaN\\""}',
    '<html>busy</html>', 'null', '{"a":1,"b":2,"Diabetes_012":1}',
]


def same(x, y):
    if x is None or y is None:
        return x is None and y is None
    if math.isnan(x) or math.isnan(y):
        return math.isnan(x) and math.isnan(y)
    return x == y


def test_decode_matches_strict_decoder(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "value string")
    rows = decode_features(df, AB, "value", keep=["value"]).collect()
    assert len(rows) == len(BODIES)
    for r in rows:
        want = strict_decode(r["value"])
        if r["value"] is not None and r["value"].strip() in ('{"a":NaN,"b":2}',):
            want = [math.nan, 2.0]
        assert all(same(g, w) for g, w in zip([r["a"], r["b"]], want)), (r["value"], r["a"], r["b"], want)


def test_decode_bare_special_tokens(spark):
    df = spark.createDataFrame([('{"a":NaN,"b":Infinity}',)], "value string")
    r = decode_features(df, AB, "value").collect()[0]
    assert math.isnan(r["a"]) and r["b"] == math.inf


def test_encode_writes_explicit_nulls_and_bare_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (math.inf, 1.0)], "a double, b double")
    texts = [r["v"] for r in df.select(encode_json(["a", "b"]).alias("v")).collect()]
    assert texts[0] == '{"a":NaN,"b":null}'
    assert texts[1] == '{"a":Infinity,"b":1.0}'
    back = decode_features(spark.createDataFrame([(t,) for t in texts], "value string"), AB).collect()
    assert math.isnan(back[0]["a"]) and back[0]["b"] is None
    assert back[1]["a"] == math.inf and back[1]["b"] == 1.0


def brute_force_number(text):
    """The number rule in plain Python: trimmed text is a signed decimal with optional
    fraction and exponent, or Infinity (signed), or NaN, these two in upper or lower case."""
    import re

    if text is None:
        return None
    pattern = r"\s*(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:infinity))|(?i:nan))\s*"
    if not re.fullmatch(pattern, text, flags=re.ASCII):
        return None
    return float(text.strip(" \t\n\r\x0b\x0c"))


def test_read_number_agrees_with_brute_force_on_random_text(spark):
    import random

    rng = random.Random(42)
    pieces = ["1", "0", "7", "42", ".", "e", "E", "+", "-", " ", "\t", "\n", "Infinity", "NaN", "inf", "nan",
              "d", "x", "1e3", "2.5", "e-2", "abc", "", "é", "٣"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["v"] for r in df.select(read_number(F.col("s")).alias("v")).collect()]
    for text, value in zip(texts, got):
        want = brute_force_number(text)
        if want is None or value is None:
            assert want is None and value is None, repr(text)
        elif math.isnan(want):
            assert math.isnan(value), repr(text)
        else:
            assert value == want, repr(text)


def test_only_one_complete_object_decodes(spark):
    """Bodies that hold more than an object, or quote it wrongly, give all nulls."""
    from tabscore import FeatureSpec

    spec = FeatureSpec(label="y", binary=("a",), ordinal=("b",), continuous=())
    good = ['{"a":1,"b":2}', ' {"a":1,"b":2} ', '{"x":[{"a":5}],"a":1,"b":2}']
    bad = ["{'a':1,'b':2}", '{"a":1,"b":2}{"a":1,"b":2}', '{"a":1,"b":2}}', '{"a":1,"b":2} junk}',
           '{"a":1,"b":2},{"a":1,"b":2}', '{"a":1,"b":2}]}', '{"a":1,"b":2},{"b":2}]}', '[{"a":1,"b":2}]']
    df = spark.createDataFrame([(i, body) for i, body in enumerate(good + bad)], "i int, value string")
    got = {r["i"]: (r["a"], r["b"]) for r in decode_features(df, spec, keep=["i"]).collect()}
    assert got == {i: (1.0, 2.0) if i < len(good) else (None, None) for i in range(len(good + bad))}
