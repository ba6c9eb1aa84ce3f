"""JSON message codec for feature rows.

Decoding rule: a feature is the JSON number at its exactly
spelled key. A quoted number, boolean, null, nested value, missing key or wrong-case
key gives null; a body that is null, malformed or not one JSON object gives all
features null; extra keys are ignored; the bare tokens ``NaN`` and ``Infinity`` are
numbers.

``from_json`` does almost all of that. Two gaps are closed before parsing, both
with cheap byte tests so that ordinary bodies pay nothing:

* Spark reads the *quoted* strings ``"NaN"``/``"Infinity"`` as numbers; such values
  are rewritten to ``null``, unless ``quoted_special`` lets them count.
* The parser stops after the first complete value, so ``{...} junk`` or ``{...}{...}``
  would decode. The body is therefore parsed as the first of two elements of an array, the
  second of which is a marker: only after one complete object does the parser reach it.

That array is expanded with ``inline``: a filter cannot move
below the generator, so the body is parsed once per record instead of once per
referenced field (with ``select('m.*')`` Catalyst copies ``from_json`` into every
column and every predicate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.spec import FeatureSpec

_QUOTED_SPECIAL = r':\s*"[+-]?(?:NaN|Infinity|INF)"'
# The spellings that the parser takes but that are no JSON number even without quotes.
_QUOTED_OTHER = r':\s*"(?:[+-]NaN|\+Infinity|[+-]?INF)"'
_MARKER = "_end_of_body"
_JSON_SPACE = " \t\n\r"
# ISO-8601 with microseconds and the zone offset ("Z" for UTC).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def body_text(value: Column | str) -> Column:
    """The message body as UTF-8 text; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast(T.StringType())


def _strict_body(text: Column, quoted_special: bool) -> Column:
    special = text.contains('"NaN"') | text.contains('Infinity"') | text.contains('INF"')
    unquoted = F.when(special, F.regexp_replace(text, _QUOTED_OTHER if quoted_special else _QUOTED_SPECIAL, ":null")).otherwise(text)
    # An object, and not the end of this array and the start of another.
    whole = F.btrim(text, F.lit(_JSON_SPACE))
    return F.when(whole.startswith("{") & whole.endswith("}"), F.concat(F.lit("["), unquoted, F.lit(f',{{"{_MARKER}":true}}]')))


def decode_features(df: DataFrame, spec: FeatureSpec, value: str = "value",
                    keep: Sequence[Column | str] = (), quoted_special: bool = False) -> DataFrame:
    """Columns ``keep`` followed by every feature of ``spec`` decoded from ``value``.

    One output row per input row, whatever the body holds. With ``quoted_special`` the texts
    ``"NaN"``, ``"Infinity"`` and ``"-Infinity"`` are numbers like the bare tokens.
    """
    schema = T.StructType([*spec.message_schema().fields, T.StructField(_MARKER, T.BooleanType())])
    parsed = F.from_json(_strict_body(body_text(value), quoted_special), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return df.select(*keep, F.inline(_before_marker(parsed, schema))).drop(_MARKER)


def _before_marker(parsed: Column, schema: T.StructType) -> Column:
    """An array of the object before the marker, or of a struct of nulls if anything else is there."""
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return F.transform(F.array(parsed), lambda x: F.when((F.size(x) == 2) & x[1][_MARKER], x[0]).otherwise(nothing))


def encode_json(columns: Sequence[Column | str]) -> Column:
    """One JSON object per row with the given columns as keys, in order.

    Nulls are written as explicit ``null``; NaN and infinities as the bare tokens
    ``NaN``, ``Infinity`` and ``-Infinity``; timestamps as ISO-8601 text with
    microseconds, so no precision is lost on the way through a topic.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT})
    special = text.contains('"NaN"') | text.contains('Infinity"')
    return F.when(special, F.regexp_replace(text, r'"(NaN|-?Infinity)"', "$1")).otherwise(text)
