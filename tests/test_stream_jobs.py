import json
import time

import pytest

from tabscore.operators import cleaning, messages, training
from tabscore.plans import requests, survey
from tabscore.sources.tables import read_table
from tabscore.spec import SURVEY_SPEC, MissingColumnsError

FEATURES = list(SURVEY_SPEC.features)


def multiset(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def body(i, broken=False):
    # Made-up request bodies: valid ones carry all 21 features, broken ones are not JSON.
    if broken:
        return "not json"
    return json.dumps({c: float((i + k) % 3) for k, c in enumerate(FEATURES)})


@pytest.fixture(scope="module")
def small_model(spark, sf0001):
    clean = survey.clean_training_rows(spark, sf0001)
    return training.fit_pipeline(clean, training.DECISION_TREE, {"maxDepth": 5, "minInstancesPerNode": 1})


def test_missing_feature_columns_fail_before_sending(spark, sf0001):
    df = read_table(spark, sf0001, "survey_rows").drop("BMI", "Sex")
    with pytest.raises(MissingColumnsError) as err:
        messages.feature_messages(df)
    assert "Sex" in str(err.value) and "BMI" in str(err.value)


def test_published_messages_round_trip(spark, sf001):
    got = requests.message_roundtrip(spark, sf001).collect()
    want = cleaning.prepare_scoring(read_table(spark, sf001, "survey_rows")).collect()
    assert multiset(got, FEATURES) == multiset(want, FEATURES)
