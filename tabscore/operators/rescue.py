"""Reading request bodies that are written wrongly but can be understood.

The body may be an object or an array of one object. A feature's key may differ in the case of
A-Z if no key is spelled exactly and only one comes close. Its value may be a number, a boolean or
text that reads as a number by the rule for survey cells. Everything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.functions.json_codec import body_text, decode_features
from tabscore.functions.numbers import read_number
from tabscore.operators.cleaning import complete_condition, missing_columns
from tabscore.spec import SURVEY_SPEC, FeatureSpec

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BARE_SPECIAL = r":\s*(NaN|-?Infinity)\s*(?=[,}])"
_END = "end of body"


def _one_object(text: Column) -> Column:
    """The body's object as a map from key to value; null if it isn't exactly one."""
    def parsed(body: Column) -> Column:
        # An element after the body shows that the parser reached its end.
        return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))

    # Bare NaN and Infinity are no JSON, but count as numbers.
    whole = F.coalesce(parsed(text), parsed(F.regexp_replace(text, _BARE_SPECIAL, ':"$1"')))

    def at(path: str, kind: str) -> Column:
        return F.try_variant_get(whole, path, kind)

    inner = F.when(at("$[0][1]", "variant").isNull(), at("$[0][0]", "map<string,variant>"))
    found = F.coalesce(at("$[0]", "map<string,variant>"), inner)
    return F.when(at("$[1]", "string").eqNullSafe(F.lit(_END)) & at("$[2]", "variant").isNull(), found)


def _number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(kind == "STRING", read_number(text))
            .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("double"))
            .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double")))


def reread_messages(records: DataFrame, spec: FeatureSpec = SURVEY_SPEC, value: str = "value",
                    keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The records that cleaning drops, read again: ``keep``, the body as ``value``, ``repaired``
    (the features that were missing) and every feature, null where it still can't be read."""
    decoded = decode_features(records, spec, value, keep=[*keep, F.col(value).alias("value")])
    dropped = decoded.filter(~complete_condition(spec.features)).select(
        *keep, "value", missing_columns(spec.features).alias("repaired"))
    # Through inline, so that a body is parsed once and not for each feature.
    entries = F.map_entries(_one_object(body_text("value")))
    opened = dropped.select("*", F.inline(F.array(F.struct(entries.alias("_entries")))))

    def feature(name: str) -> Column:
        exact = F.filter("_entries", lambda e: e["key"] == name)
        close = F.filter("_entries", lambda e: F.translate(e["key"], _UPPER, _LOWER) == name.translate(
            str.maketrans(_UPPER, _LOWER)))
        chosen = F.when(F.size(exact) > 0, exact).otherwise(close)
        return F.get(F.transform(F.when(F.size(chosen) == 1, chosen), lambda e: _number(e["value"])), F.lit(0))

    numbers = F.struct(*[feature(c).alias(c) for c in spec.features])
    return opened.select(*keep, "value", "repaired", F.inline(F.array(numbers)))
