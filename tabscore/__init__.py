"""tabscore: train tabular classifiers and score tables and message streams on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions and MLlib pipelines
driven by a :class:`~tabscore.spec.FeatureSpec` that names a table's label and its
binary, ordinal and continuous feature columns.

Subpackages:

* ``functions`` - column expressions (lenient number reading, JSON codec, seeded draws).
* ``operators`` - cleaning, splits, features, metrics, tuning-log analytics, training.
* ``sources``   - table readers, CSV split sink, message topics, model artifacts.
* ``streaming`` - Structured Streaming decode and scoring jobs.
* ``plans``     - end-to-end jobs over a folder of tables, one function per job.
"""

from tabscore.spec import SURVEY_SPEC, FeatureSpec, MissingColumnsError

# Bumped whenever a change alters what a training job learns; saved models are
# keyed by it, so models made by older code are never reused.
__version__ = "0.2.0"

__all__ = ["FeatureSpec", "MissingColumnsError", "SURVEY_SPEC", "__version__"]
