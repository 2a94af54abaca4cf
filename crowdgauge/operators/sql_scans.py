"""Run arbitrary rule service statements with Spark SQL, batching them into shared scans.

Only identifiers and literals are translated; Spark does all the parsing. A statement that only
filters a table becomes a `CASE` column in a scan shared by up to 200 statements.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row

from crowdgauge.errors import SettingsError
from crowdgauge.parallel import MAX_CONCURRENT_JOBS, run_concurrently
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources, empty_frame, resolve_table

# Maps service table names to inputs, for tables where each parent's database has only its own rows.
PARENT_TABLES = {"customers": "profiles", "prospects": "prospects"}

TABLE_PATTERN = r'"audience_([0-9]+)"\."(\w+)"'
STRING_LITERAL_PATTERN = r"(?:'[^']*+')++"

# Spark's generated code size and planning time limit the number of conditions per scan.
_CONDITIONS_PER_SCAN = 200
_CONDITIONS_PER_SUBQUERY = 10

# SQLSTATE classes for row-level data errors; anything else is treated as a cluster failure.
_DATA_ERROR_PATTERN = re.compile(r"SQLSTATE: (21|22|P0)")


class _DialectTranslator:
    """Translates the service's SQL dialect to Spark SQL and collects the referenced tables."""

    def __init__(self, sources: Sources) -> None:
        self._sources = sources
        self.tables: dict[str, DataFrame] = {}

    def respell(self, sql: str) -> str:
        token_pattern = rf'{STRING_LITERAL_PATTERN}|{TABLE_PATTERN}|(?i:\barray\s*\[)((?:{STRING_LITERAL_PATTERN}|[^\[\]\'])*+)\]|["{{}}]'
        return re.sub(token_pattern, self._token, sql)

    def _token(self, token: re.Match[str]) -> str:
        text, (parent_id, table, elements) = token[0], token.groups()
        if text.startswith("'"):
            escaped = (
                text[1:-1]
                .replace("\\", "\\\\")
                .replace("''", "\\'")
                .replace("$", "\\u0024")
            )
            return "'" + escaped.replace("{", "{{").replace("}", "}}") + "'"
        if elements is not None:
            return f"array({self.respell(elements)})"
        if table is None:
            return {'"': "`", "{": "{{", "}": "}}"}[text]
        self.tables[f"table_{table}"] = resolve_table(
            self._sources, PARENT_TABLES.get(table, table)
        )
        parent_filter = f" WHERE ps_id = {parent_id}" if table in PARENT_TABLES else ""
        return f"(SELECT * FROM {{table_{table}}}{parent_filter})"


def _plan(
    statements: Sequence[Row], sources: Sources, keys: Sequence[str]
) -> DataFrame:
    """Build a batch's membership query. Statements with a `condition` must be sorted by `table`."""
    translator = _DialectTranslator(sources)
    columns = ", ".join(f"a.{key}" for key in keys)
    selects = []
    filters = [stmt for stmt in statements if stmt.condition is not None]
    for table, group in groupby(filters, attrgetter("table")):
        group = list(group)
        # The newline terminates any trailing SQL comment in a condition.
        cases = ", ".join(
            f"CASE WHEN a.ps_id = {stmt.ps_id} THEN CASE WHEN ({translator.respell(stmt.condition)}\n) "
            f"THEN struct({stmt.segment_id}L AS segment_id, {stmt.ps_id}L AS ps_id) END END"
            for stmt in group
        )
        translator.tables[f"table_{table}"] = resolve_table(
            sources, PARENT_TABLES[table]
        )
        parent_ids = ", ".join(dict.fromkeys(str(stmt.ps_id) for stmt in group))
        scan = f"{{table_{table}}} a WHERE a.ps_id IN ({parent_ids})"
        matches_sql = f"SELECT array({cases}) AS verdicts, {columns} FROM {scan}"
        selects.append(f"SELECT inline(verdicts), {columns} FROM ({matches_sql}) a")
    for stmt in statements:
        if stmt.condition is None:
            select_pattern = rf"(?is)\A\s*select\s.*?\sfrom(?=\s+{TABLE_PATTERN}\s+a\b)"
            subquery = translator.respell(
                re.sub(select_pattern, f"SELECT {columns} FROM", stmt.sql)
            )
            # Wrapping the statement in a subquery prevents it from running DDL or DML.
            selects.append(
                f"SELECT {stmt.segment_id}L, {stmt.ps_id}L, {columns} FROM ({subquery}\n) a"
            )
    members = sources["profiles"].sparkSession.sql(
        " UNION ALL ".join(selects), **translator.tables
    )
    return (
        members.toDF("segment_id", "ps_id", *keys)
        .dropna(subset="segment_id")
        .distinct()
    )


def _run_scan(
    statements: Sequence[Row], sources: Sources, keys: Sequence[str]
) -> tuple[list[str], dict[int, str]]:
    """Return a batch's member files and rejection reasons by segment, bisecting it on failure."""
    try:
        return materialize(_plan(statements, sources, keys)).inputFiles(), {}
    except SettingsError:
        reason = "unknown_table"
    except AnalysisException:
        reason = "not_runnable"
    except (PySparkException, Py4JJavaError) as error:
        if not _DATA_ERROR_PATTERN.search(str(error)):
            raise
        reason = "failed_on_data"
    mid, first = len(statements) // 2, statements[0]
    if mid:
        left = _run_scan(statements[:mid], sources, keys)
        right = _run_scan(statements[mid:], sources, keys)
        return left[0] + right[0], left[1] | right[1]
    if reason == "not_runnable" and first.condition is not None:
        # Retry as a full query, since the text after `where` may include `order by` or `union`.
        return _run_scan([Row(**first.asDict() | {"condition": None})], sources, keys)
    return [], {first.segment_id: reason}


def _batch_statements(statements: Iterable[Row]) -> Iterator[list[Row]]:
    batch, batch_cost = [], 0
    for stmt in statements:
        text = stmt.sql if stmt.condition is None else stmt.condition
        cost = 1 + _CONDITIONS_PER_SUBQUERY * len(re.findall(TABLE_PATTERN, text))
        if batch and batch_cost + cost > _CONDITIONS_PER_SCAN:
            yield batch
            batch, batch_cost = [], 0
        batch.append(stmt)
        batch_cost += cost
    if batch:
        yield batch


def run_statements(
    statements: DataFrame, sources: Sources, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the members (`segment_id`, `ps_id`, `keys`) and rejections (`segment_id`, `reason`).

    `statements` has `segment_id`, `ps_id` and `sql`. A statement that only filters one of its
    parent's tables also has `table` and `condition` set. Statements are fetched to the driver a few
    batches at a time.
    """
    spark = statements.sparkSession
    rejection_schema = "segment_id bigint, reason string"

    def run_batch(batch: list[Row]) -> tuple[list[str], list[str]]:
        members, rejections = _run_scan(batch, sources, keys)
        rows = ", ".join(
            f"({segment_id}L, '{reason}')" for segment_id, reason in rejections.items()
        )
        values_sql = f"VALUES {rows} AS refused (segment_id, reason)"
        return members, (
            materialize(spark.sql(values_sql)).inputFiles() if rejections else []
        )

    member_files, rejection_files = [], []
    sorted_statements = statements.orderBy(
        "table", "ps_id", "segment_id"
    ).toLocalIterator()
    for batches in batched(_batch_statements(sorted_statements), MAX_CONCURRENT_JOBS):
        for members, rejections in run_concurrently(
            spark, *(partial(run_batch, batch) for batch in batches)
        ):
            member_files += members
            rejection_files += rejections
    members = f"segment_id bigint, ps_id bigint, {sources['profiles'].select(*keys).schema.toDDL()}"
    return tuple(
        spark.read.parquet(*files) if files else empty_frame(spark, schema)
        for files, schema in (
            (member_files, members),
            (rejection_files, rejection_schema),
        )
    )
