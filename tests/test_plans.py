"""Physical plan checks: scans read only the columns a job needs, and jobs shuffle
only where they aggregate."""

import re

from tabscore.plans import evaluation, requests, survey


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"struct<([^>]*)>", plan)


def scanned_columns(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    cols = set()
    for m in re.finditer(r"FileScan parquet[^\[]*\[([^\]]*)\]", plan):
        cols |= {re.sub(r"#\d+L?$", "", c.strip()) for c in m.group(1).split(",")}
    return cols


def test_decode_reads_only_position_body_and_time(spark, sf001):
    cols = scanned_columns(requests.decode_and_clean_requests(spark, sf001))
    assert cols == {"partition", "offset", "value", "timestamp"}


def test_validity_reads_only_key_and_body(spark, sf001):
    assert scanned_columns(requests.request_validity_by_sender(spark, sf001)) == {"key", "value"}


def test_scoring_rows_never_read_the_label(spark, sf001):
    cols = scanned_columns(survey.prepare_scoring_rows(spark, sf001))
    assert "Diabetes_012" not in cols and "resp_id" in cols


def test_class_distribution_reads_one_column(spark, sf001):
    assert scanned_columns(survey.class_distribution(spark, sf001)) == {"Diabetes_012"}


def test_cleaning_has_no_shuffle(spark, sf001):
    assert "Exchange" not in executed(survey.prepare_training_rows(spark, sf001))


def test_weighted_f1_combines_counts_before_the_first_shuffle(spark, sf001):
    # Raw rows are counted per task before any shuffle (a hot run costs one partial
    # row per task); the two later shuffles move only small per-class tables.
    plan = executed(evaluation.weighted_f1(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_count" in plan


def test_stratified_split_decides_each_row_on_its_own(spark, sf001):
    plan = executed(survey.offline_online_assignment(spark, sf001))
    assert plan.count("FileScan") == 1 and "Window" not in plan
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_cleaning_reads_each_cell_once(spark, sf001):
    plan = survey.prepare_training_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]
