"""Jobs over the labelled survey table: cleaning, numbers, splits and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.numbers import read_number
from tabscore.operators import cleaning, splits
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_run_path
from tabscore.spec import SURVEY_SPEC, MissingColumnsError

SURVEY = "survey_rows"
ROLES = "feature_roles"
KEY = "resp_id"
SPEC = SURVEY_SPEC


def survey(spark: SparkSession, table_dir: str, row_key: bool = False) -> DataFrame:
    return read_table(spark, table_dir, SURVEY, row_key=row_key)


def clean_training_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean labelled rows with their row identity, the input of every training job."""
    return cleaning.prepare_training(survey(spark, table_dir, row_key=True), SPEC)


def cast_known_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every survey row with the label and the 21 features read as numbers."""
    df = cleaning.cast_known_columns(survey(spark, table_dir), SPEC)
    return df.select(KEY, *SPEC.known)


def derive_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every survey row with its class read as a number and copied to ``label``."""
    df = cleaning.derive_label(cleaning.cast_known_columns(survey(spark, table_dir), SPEC), SPEC)
    return df.select(KEY, SPEC.label, SPEC.label_output)


def drop_incomplete_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Survey rows whose label and features all read as numbers other than NaN."""
    df = cleaning.drop_incomplete(cleaning.read_cells_once(survey(spark, table_dir), SPEC), SPEC)
    return df.select(KEY, *SPEC.known)


def prepare_training_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean training rows: id, the 21 features as doubles, and the label."""
    return cleaning.prepare_training(survey(spark, table_dir), SPEC).select(
        KEY, *SPEC.features, SPEC.label_output)


def prepare_scoring_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows ready to score: the label is ignored, any missing feature drops the row."""
    return cleaning.prepare_scoring(survey(spark, table_dir), SPEC).select(KEY, *SPEC.features)


def feature_payload(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 21 features of every row as numbers, as sent to the scoring topic.

    Fails before reading any row when a feature column is missing; the label
    and the id never appear.
    """
    from tabscore.operators.messages import feature_payload as payload

    return payload(survey(spark, table_dir), SPEC)


def check_feature_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per declared column with whether the survey table has it.

    Raises :class:`MissingColumnsError` naming every absent feature column. The
    role table is metadata (one row per column), so checking it on the driver
    is bounded.
    """
    columns = survey(spark, table_dir).columns
    roles = read_table(spark, table_dir, ROLES)
    # Missing names are reported in vector-slot order, or in role order when the
    # declaration has no slots.
    slot = (F.col("vector_slot") if "vector_slot" in roles.columns
            else F.struct(F.col("role"), F.col("role_position")))
    report = roles.select("column_name", "role", slot.alias("slot"),
                          F.col("column_name").isin(columns).alias("present"))
    absent = [r["column_name"] for r in
              report.filter(~F.col("present") & (F.col("role") != "label")).orderBy("slot").collect()]
    if absent:
        raise MissingColumnsError(absent)
    return report.drop("slot")


def null_counts_after_cast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per label and feature column: rows, cells reading as null, cells reading as NaN."""
    return cleaning.null_counts(survey(spark, table_dir), SPEC)


def quarantine_incomplete_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows training cleaning drops, with the offending columns.

    The quarantined rows are written with their original text to a side table
    (the main cleaning output is not held up by it), and the result is read back
    from that table, so it is computed once.
    """
    raw = survey(spark, table_dir)
    flagged = cleaning.with_missing_columns(raw, SPEC, "bad_columns")
    path = new_run_path(spark, "quarantine", SURVEY)
    flagged.filter(F.size("bad_columns") > 0).write.parquet(path)
    return spark.read.parquet(path).select(KEY, "bad_columns")


def class_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per class before any cleaning, in ascending class order."""
    return splits.class_counts(survey(spark, table_dir), read_number(F.col(SPEC.label)))


def holdout_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each clean row marked ``train`` or ``test`` by a seeded 80/20 per-row draw."""
    return splits.holdout_split(clean_training_rows(spark, table_dir)).select(KEY, "split")


def fold_assignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each clean row with a seeded cross-validation fold 0, 1 or 2."""
    return splits.assign_folds(clean_training_rows(spark, table_dir)).select(KEY, "fold")


def approx_stratified_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """About 20% of each class of the clean rows, kept by a seeded per-row draw."""
    sample = splits.bernoulli_sample(clean_training_rows(spark, table_dir), 0.2)
    return sample.select(KEY, SPEC.label_output)


def split_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows overall, after cleaning, and on each side of the train/test split.

    One pass: every raw row is flagged clean or not and drawn train or test, then
    a single aggregation counts all four.
    """
    raw = survey(spark, table_dir, row_key=True)
    cast = cleaning.derive_label(cleaning.cast_known_columns(raw, SPEC), SPEC)
    clean = cleaning.complete_condition(cleaning.present_known(raw, SPEC) + [SPEC.label_output])
    flagged = splits.holdout_split(cast.withColumn("_clean", clean))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(F.col("_clean"), 1)).alias("clean"),
        F.count(F.when(F.col("_clean") & (F.col("split") == splits.TRAIN), 1)).alias("train"),
        F.count(F.when(F.col("_clean") & (F.col("split") == splits.TEST), 1)).alias("test"),
    )
    sides = F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).alias("rows"))
                      for s in ("raw", "clean", "train", "test")])
    return totals.select(F.inline(sides)).select("split", F.col("rows").cast("bigint").alias("rows"))


def limit_rows(spark: SparkSession, table_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` smallest ids of the survey table, repeats counted, as a capped publish takes."""
    return splits.first_rows(survey(spark, table_dir).select(KEY), n, [KEY])


def _stratum(df: DataFrame) -> F.Column:
    return splits.read_stratum(F.col(SPEC.label))


def class_distribution_by_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per class in the whole table and in the stratified offline/online sets."""
    df = survey(spark, table_dir)
    return splits.stratified_class_distribution(df, _stratum(df), 0.2)


def offline_online_assignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw survey row (all columns) with its stratified ``split``."""
    df = survey(spark, table_dir, row_key=True)
    return splits.stratified_split(df, _stratum(df), 0.2, seed=42)


def split_sets_path(spark: SparkSession, table_dir: str) -> str:
    """Shared folder of the offline/online CSV sets of this table (keyed by a digest
    of its files, so different tables never replace each other's sets)."""
    from tabscore.sources.tables import table_path
    from tabscore.sources.workspace import input_fingerprint, shared_path

    return shared_path(spark, "datasets", input_fingerprint(spark, table_path(table_dir, SURVEY)),
                       "survey_offline_online")


def split_report_path(spark: SparkSession, table_dir: str) -> str:
    """Folder beside the CSV sets with their row counts and class distributions, as JSON."""
    return f"{split_sets_path(spark, table_dir)}_report"


def split_survey_offline_online(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stratified 80/20 offline/online split of all raw rows, written as CSV sets.

    The assignment is computed once and written to a table under the shared
    folder; the CSV sets (all input columns, replacing earlier output), the
    per-set class counts and the returned rows all come from that table.
    """
    from tabscore.sources.csv_sink import write_split_csv

    run = new_run_path(spark, "offline_online", SURVEY)
    raw_columns = survey(spark, table_dir).columns
    offline_online_assignment(spark, table_dir).select(*raw_columns, "split").write.parquet(f"{run}/assignment")
    assigned = spark.read.parquet(f"{run}/assignment")
    write_split_csv(assigned, split_sets_path(spark, table_dir))
    # Rows per set and class, per set (no label) and overall (set "all").
    counted = assigned.select("split", splits.read_stratum(F.col(SPEC.label)).alias("label")).cube("split", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping("split").alias("every_split"), F.grouping("label").alias("every_label"))
    report = counted.select(F.when(F.col("every_split") == 1, "all").otherwise(F.col("split")).alias("split"),
                            (F.col("every_label") == 1).alias("total"), "label", "rows")
    report.coalesce(1).write.mode("overwrite").json(split_report_path(spark, table_dir))
    return assigned.select(KEY, SPEC.label, "split")


def offline_csv_training_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean training rows read back from the offline CSV set, as a training job
    fed by files would read them.

    Runs the offline/online split (which writes the headed CSV sets), reads the
    offline set with inferred column types, then reads numbers, adds the label and
    drops incomplete rows.
    """
    from tabscore.sources.csv_sink import read_split_csv

    split_survey_offline_online(spark, table_dir)
    offline = read_split_csv(spark, split_sets_path(spark, table_dir), splits.OFFLINE,
                             infer_schema=True)
    return cleaning.prepare_training(offline, SPEC).select(KEY, *SPEC.features, SPEC.label_output)
