"""Feature preparation as MLlib stages.

The model vector has the binary flags, then the ordinal codes, both as they are
(neither indexed nor one-hot encoded), then the continuous measurements
standardized with the mean and *sample* standard deviation of the fitting rows
(a constant column scales to 0). Assemblers keep invalid values: a null cell
becomes NaN in the vector instead of failing the job.

The stages are fitted together with the classifier as one pipeline, so the
scaler is refitted on every cross-validation fold and travels with the saved
model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.spec import SURVEY_SPEC, FeatureSpec

CONTINUOUS_RAW = "continuous_raw"
CONTINUOUS_SCALED = "continuous_scaled"
FEATURES = "features"


def continuous_assembler(spec: FeatureSpec = SURVEY_SPEC) -> VectorAssembler:
    return VectorAssembler(inputCols=list(spec.continuous), outputCol=CONTINUOUS_RAW, handleInvalid="keep")


def continuous_scaler() -> StandardScaler:
    return StandardScaler(inputCol=CONTINUOUS_RAW, outputCol=CONTINUOUS_SCALED, withMean=True, withStd=True)


def feature_assembler(spec: FeatureSpec = SURVEY_SPEC) -> VectorAssembler:
    return VectorAssembler(inputCols=list(spec.unscaled) + [CONTINUOUS_SCALED], outputCol=FEATURES,
                           handleInvalid="keep")


def raw_feature_assembler(spec: FeatureSpec = SURVEY_SPEC) -> VectorAssembler:
    """All features unscaled, in slot order."""
    return VectorAssembler(inputCols=list(spec.features), outputCol=FEATURES, handleInvalid="keep")


def feature_stages(spec: FeatureSpec = SURVEY_SPEC) -> list:
    return [continuous_assembler(spec), continuous_scaler(), feature_assembler(spec)]


def feature_pipeline(spec: FeatureSpec = SURVEY_SPEC) -> Pipeline:
    """Assemble the continuous columns, standardize them, assemble the model vector."""
    return Pipeline(stages=feature_stages(spec))


def as_array(vector_col: str, alias: str | None = None):
    """A vector column as ``array<double>`` (evaluated in the JVM)."""
    return vector_to_array(F.col(vector_col)).alias(alias or vector_col)


def moments(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Per continuous column: rows, mean and sample standard deviation, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(spec.continuous):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
        for i, c in enumerate(spec.continuous)])
    return (df.agg(*aggs).select("rows", F.inline(per_column))
            .select("column_name", F.col("rows").cast("bigint").alias("rows"), "mean", "stddev"))
