"""Strict JSON parsing for cases where Spark's defaults are too permissive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SURROGATE_PAIR = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that references it, but a generator
    acts as an optimization barrier. Use the result as a top-level column, one per `select`.
    """
    return F.explode(F.array(expr))


def parse_json_strict(text: Column, schema: str, sentinel_json: str) -> Column:
    """Parse JSON with `schema`, returning null unless the text is exactly one well-formed value.

    Spark ignores anything after the first value. To detect trailing content, the text is parsed as
    an array element followed by `sentinel_json`, a JSON value with the same schema.
    """
    sentinel = F.from_json(F.lit(f"[{sentinel_json}]"), f"array<{schema}>")
    wrapped = F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]"))

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            F.to_json(F.slice(items, 2, 2)) == F.to_json(sentinel), F.get(items, 0)
        )

    # Bind the result to a lambda argument so that repeated references don't re-parse the JSON.
    parsed = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def compact_json(text: Column) -> Column:
    """Minify a valid JSON object or array, preserving key order. Return null for other input."""
    return F.when(text.rlike(r"\A\s*[\[{]"), parse_json_strict(text, "string", '"end"'))


def json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def read_id(text: Column) -> Column:
    """Parse a string of digits as a bigint. Return null for other input or on overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def unescape_supplementary(json_text: Column) -> Column:
    """Unescape emoji and other characters above U+FFFF, which Spark's JSON writer escapes."""

    def decode(token: Column) -> Column:
        character = F.get_json_object(F.concat(F.lit('"'), token, F.lit('"')), "$")
        return F.when(token.startswith("\\uD"), character).otherwise(token)

    tokens = F.regexp_extract_all(
        json_text, F.lit(rf"{_SURROGATE_PAIR}|\\.?|[^\\]+"), 0
    )
    decoded = F.array_join(F.transform(tokens, decode), "")
    return F.when(json_text.contains("\\uD"), decoded).otherwise(json_text)


def protect_scalars(json_text: Column) -> Column:
    """Encode each JSON string `"x"` as `"|x"`, and each number `1.50` as the string `"1.50|"`.

    When a nested value is extracted as text, this stops Spark from reformatting its numbers and
    keeps strings distinguishable from objects.
    """
    return F.regexp_replace(
        json_text, rf'"({_STRING_BODY})"|({_NUMBER})(?!\s*:)', '"$2|$1"'
    )


def restore_scalars(json_text: Column) -> Column:
    """Reverse the encoding applied by `protect_scalars`."""
    return F.regexp_replace(
        json_text, rf'"(?:\|({_STRING_BODY})(")|([^"|]++)\|")', "$2$1$2$3"
    )
