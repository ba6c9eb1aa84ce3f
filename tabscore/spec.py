"""Column roles of a labelled table.

A :class:`FeatureSpec` says which column is the class label and which columns are
binary flags, ordinal codes and continuous measurements. The order inside each role
is the order of the model's feature vector: binary slots first, then ordinal, then
the (standardized) continuous slots.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns that a job needs; names all of them."""

    def __init__(self, missing: Sequence[str], what: str = "feature columns"):
        self.missing = list(missing)
        super().__init__(f"missing {what}: {', '.join(self.missing)}")


@dataclass(frozen=True)
class FeatureSpec:
    label: str
    binary: tuple[str, ...]
    ordinal: tuple[str, ...]
    continuous: tuple[str, ...]
    label_output: str = "label"

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns in vector-slot order."""
        return self.binary + self.ordinal + self.continuous

    @property
    def known(self) -> tuple[str, ...]:
        """The label followed by every feature, in schema order."""
        return (self.label,) + self.features

    @property
    def unscaled(self) -> tuple[str, ...]:
        """Features that enter the vector as they are (binary then ordinal)."""
        return self.binary + self.ordinal

    def message_schema(self) -> T.StructType:
        """Schema of one decoded message: every feature as a nullable double."""
        return T.StructType([T.StructField(c, T.DoubleType(), True) for c in self.features])

    def missing_features(self, columns: Iterable[str]) -> list[str]:
        present = set(columns)
        return [c for c in self.features if c not in present]

    def require_features(self, columns: Iterable[str]) -> None:
        """Fail, naming every absent feature column, before any work starts."""
        missing = self.missing_features(columns)
        if missing:
            raise MissingColumnsError(missing)

    @classmethod
    def from_roles(cls, rows: Iterable[tuple[str, str, int]]) -> "FeatureSpec":
        """Build a spec from ``(column_name, role, role_position)`` triples."""
        by_role: dict[str, list[tuple[int, str]]] = {}
        for name, role, position in rows:
            by_role.setdefault(role, []).append((position, name))
        labels = sorted(by_role.get("label", []))
        if len(labels) != 1:
            raise ValueError(f"expected exactly one label column, found {len(labels)}")

        def ordered(role: str) -> tuple[str, ...]:
            return tuple(name for _, name in sorted(by_role.get(role, [])))

        return cls(
            label=labels[0][1],
            binary=ordered("binary"),
            ordinal=ordered("ordinal"),
            continuous=ordered("continuous"),
        )


# The health screening survey: label column, then the feature columns of each role in
# vector-slot order (binary slots 0-13, ordinal slots 14-17, continuous slots 18-20).
SURVEY_SPEC = FeatureSpec(
    label="Diabetes_012",
    binary=(
        "HighBP", "HighChol", "CholCheck", "Smoker", "Stroke", "HeartDiseaseorAttack",
        "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare",
        "NoDocbcCost", "DiffWalk", "Sex",
    ),
    ordinal=("GenHlth", "Age", "Education", "Income"),
    continuous=("BMI", "MentHlth", "PhysHlth"),
)
