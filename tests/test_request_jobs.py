import json

import pytest

from tabscore.plans import requests
from tabscore.spec import SURVEY_SPEC

ORACLE_JOBS = ["decode_requests", "decode_and_clean_requests", "quarantine_bad_requests",
               "request_validity_by_sender", "message_roundtrip"]


def test_clean_and_quarantine_cover_every_record(spark, sf001):
    total = requests.requests(spark, sf001).count()
    kept = requests.decode_and_clean_requests(spark, sf001).count()
    dropped = requests.quarantine_bad_requests(spark, sf001).count()
    assert kept + dropped == total


def test_encoded_requests_parse_back_to_the_clean_rows(spark, sf001):
    encoded = requests.encode_request_features(spark, sf001).collect()
    clean = requests.decode_and_clean_requests(spark, sf001).collect()
    assert len(encoded) == len(clean)
    keys = list(SURVEY_SPEC.features) + ["ingest_timestamp"]
    parsed = [json.loads(r["value"]) for r in encoded]
    assert all(list(p.keys()) == keys for p in parsed)
    got = sorted(tuple(p[c] for c in SURVEY_SPEC.features) for p in parsed)
    want = sorted(tuple(r[c] for c in SURVEY_SPEC.features) for r in clean)
    assert got == want


def test_decode_parses_each_body_once(spark, sf001):
    plan = requests.decode_and_clean_requests(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def strict_features(body):
    """Brute-force decoding of one body with Python's strict JSON parser."""
    import json

    if body is None:
        return [None] * len(SURVEY_SPEC.features)
    try:
        obj = json.loads(body.decode("utf-8"))
    except ValueError:
        return [None] * len(SURVEY_SPEC.features)
    if not isinstance(obj, dict):
        return [None] * len(SURVEY_SPEC.features)
    out = []
    for c in SURVEY_SPEC.features:
        v = obj.get(c)
        out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_agrees_with_strict_parser_on_every_record(spark, request, folder):
    import math

    table_dir = request.getfixturevalue(folder)
    raw = {(r["partition"], r["offset"]): r["value"] for r in requests.requests(spark, table_dir).collect()}
    for r in requests.decode_requests(spark, table_dir).collect():
        want = strict_features(raw[(r["partition"], r["offset"])])
        for c, w in zip(SURVEY_SPEC.features, want):
            g = r[c]
            assert (g is None and w is None) or (g is not None and w is not None and
                                                 (g == w or (math.isnan(g) and math.isnan(w)))), (c, g, w)
