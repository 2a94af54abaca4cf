"""String expressions for names, URLs and SQL text."""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError

# Marks the end of the SELECT list and table name in SQL generated by the rule service.
PROFILE_TABLE_MARKER = 'customers" a '


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def validate_regex(spark: SparkSession, pattern: str | None) -> None:
    """Fail fast if Spark cannot compile the pattern, before any data is processed."""
    try:
        spark.sql(
            "SELECT name RLIKE ? FROM VALUES ('') AS names(name)", [pattern or ""]
        ).first()
    except PySparkException as error:
        raise SettingsError(f"{pattern!r} is not a regular expression") from error


def name_matches(name_col: str, pattern: str | None) -> Column:
    """Search the lowercased name for `pattern`. A blank pattern matches any non-null name."""
    if pattern is None or not pattern.strip():
        return F.col(name_col).isNotNull()
    return F.lower(name_col).rlike(pattern)


def extract_rule_text(sql: Column) -> Column:
    """Extract the rule clause from a segment's SQL, normalized for comparison.

    Whitespace is collapsed and the SELECT list is dropped, so neither counts as a rule change.
    Return null if the SQL does not select from the profile table.
    """
    normalized = F.trim(F.regexp_replace(sql, r"\p{IsWhite_Space}+", " "))
    condition = F.get(F.split(normalized, PROFILE_TABLE_MARKER, 3), 1)
    return F.replace(condition, F.lit("where"), F.lit("WHERE"))


def url_query_param(url_col: str, param_name: str) -> Column:
    """Extract a query parameter's first value, lowercased and undecoded; null if absent or empty."""
    value = F.regexp_extract(
        F.lower(url_col), f"[?&]{re.escape(param_name)}=([^&#]*)", 1
    )
    return F.nullif(value, F.lit(""))


def experiment_arm(segment_name_col: str) -> Column:
    """Return `A` or `B` if the segment name ends in ` A` or ` B`, otherwise null."""
    name = F.col(segment_name_col)
    return F.when(name.endswith(" A"), "A").when(name.endswith(" B"), "B")


def experiment_name(segment_name_col: str) -> Column:
    """Return the A/B test name by stripping the arm suffix from the segment name."""
    return F.left(segment_name_col, F.length(segment_name_col) - 2)
