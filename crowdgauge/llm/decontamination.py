"""Find and drop documents that contain exact or approximate matches of benchmark items.

The search never shuffles the corpus. Each task scans its texts against a broadcast q-gram index
(see `qgrams`). An index holds a fixed number of passages, regardless of item length. Larger
benchmarks are sharded across several indexes, with one scan per shard. Passages shorter than a
q-gram are looked up whole, in a separate index for each length.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.arrays import run_start_mask, split_text_batches
from crowdgauge.llm.copies import row_key, text_or_empty
from crowdgauge.llm.qgrams import (
    PassageIndex,
    split_passages,
    find_passages,
    index_passages,
)
from crowdgauge.llm.workspace import working_space
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.running import with_running_totals
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import empty_frame

log = logging.getLogger(__name__)

# A term is a word, a number or a symbol.
_TERM_PATTERN = r"\w+(?:[.,]\d+)*|\S"
_MIN_TERMS = 4
_ITEM_COLUMNS = ("item_id", "item", "n_passages")


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for benchmark leaks.

    Texts are lowercased for comparison, and runs of whitespace and punctuation become one space.

    Attributes:
        passage_chars: Length of the overlapping passages that items are split into. One matching
            passage counts as a leak, and any quotation 25% longer is guaranteed to contain one.
            A shorter item is a single passage.
        error_rate: Edits allowed per passage character, capped so that one q-gram stays intact.
        q: Length of the q-grams.
        min_chars: Minimum item length for approximate matching, measured in UTF-8 bytes because
            dense scripts carry more information per character. A shorter item with a digit or
            question mark and at least four words, numbers or symbols, such as "17 * 23 = ?", is
            matched verbatim, symbols included. Other short items, such as "yes", are too generic
            to indicate a leak; they are skipped, and a warning reports their count.
        index_chars: Benchmark characters per index. Each character takes about 100 bytes.
    """

    passage_chars: int = 64
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 20
    index_chars: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 3 <= self.q <= self.min_chars <= self.passage_chars
            or self.error_rate < 0
        ):
            raise SettingsError(
                "a leak rule needs 3 <= q <= min_chars <= passage_chars"
            )

    @property
    def stride(self) -> int:
        """The offset between the starts of consecutive passages."""
        return max(self.passage_chars // 4, 1)


def _verbatim_pattern(item: str) -> str | None:
    """Return a regex for a short item, ignoring case and spacing, or None if it is too generic."""
    terms = re.findall(_TERM_PATTERN, item)
    if len(terms) < _MIN_TERMS or not re.search(r"[\d?？؟]", item):
        return None
    lookbehind = r"(?<![a-z\d])(?<!\d[.,])" if terms[0][0].isalnum() else ""
    lookahead = r"(?![a-z\d]|[.,]\d)" if terms[-1][-1].isalnum() else ""
    return "(?i)" + lookbehind + r"\s*".join(map(re.escape, terms)) + lookahead


def _split_benchmark_items(
    shape: tuple[int, int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 1 << 20):
        items = _decode_texts(batch)
        passages = list(split_passages(items, *shape))
        patterns = [
            None if chunks else _verbatim_pattern(item)
            for item, chunks in zip(items, passages)
        ]
        short_rows = [i for i, pattern in enumerate(patterns) if pattern]
        for i, chunks in zip(
            short_rows, split_passages((items[i] for i in short_rows), *shape[:2], 1)
        ):
            passages[i] = chunks
        output = batch.drop_columns("text").append_column(
            "pattern", pa.array(patterns, pa.string())
        )
        yield output.append_column(
            "passages", pa.array(passages, pa.list_(pa.string()))
        )


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in batch["text"].to_pylist()]


def _shard_passages(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Split benchmark items into one row per `passage`, assigned to an index by `q` and `shard`.

    Each row also has its item's `item_id`, hash (`item`), `n_passages` and any verbatim `pattern`.
    """
    items = benchmark.select(
        "item_id", text_or_empty("text").cast("binary").alias("text")
    )
    items = items.distinct().withColumn("item", F.xxhash64("item_id", "text"))
    id_type = dict(items.dtypes)["item_id"]
    schema = f"item_id {id_type}, item long, pattern string, passages array<string>"
    shape = rule.passage_chars, rule.stride, rule.min_chars
    items = materialize(
        items.mapInArrow(partial(_split_benchmark_items, shape), schema)
    )
    if n_skipped := items.filter("size(passages) = 0").count():
        log.warning("benchmark items too short to be searched for: %d", n_skipped)
    passages = items.selectExpr(
        "*", "size(passages) n_passages", "posexplode(passages) AS (place, passage)"
    ).drop("passages")
    passages = passages.withColumn("q", F.least(F.length("passage"), F.lit(rule.q)))
    numbered = with_running_totals(
        passages, {"number": F.lit(1)}, ["q", "item", "place"]
    )
    shard_size = max(rule.index_chars // rule.stride, 1)
    return materialize(
        numbered.withColumn("shard", F.expr(f"(number - 1) DIV {shard_size}"))
    )


def _scan_for_leaks(
    shard: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items, index_fields = shard.value
    index = PassageIndex(*index_fields)
    item_hashes = items["item"].to_numpy()
    is_verbatim = items["pattern"].is_valid().to_numpy(zero_copy_only=False)
    for batch in split_text_batches(batches, 1 << 20):
        texts = _decode_texts(batch)
        row, passage, edits, start, stop = matches = find_passages(index, texts)
        is_confirmed = ~is_verbatim[passage]
        for i in np.flatnonzero(~is_confirmed):
            if match := re.search(items["pattern"][passage[i]].as_py(), texts[row[i]]):
                is_confirmed[i], edits[i], (start[i], stop[i]) = True, 0, match.span()
        row, passage, edits, start, stop = (field[is_confirmed] for field in matches)
        group_starts = np.flatnonzero(
            run_start_mask(row) | run_start_mask(item_hashes[passage])
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row[group_starts]),
                **{
                    name: items[name].take(passage[group_starts])
                    for name in _ITEM_COLUMNS
                },
                "n_found": np.diff(group_starts, append=len(row)),
                "edits": np.minimum.reduceat(edits, group_starts),
                "start": np.minimum.reduceat(start, group_starts),
                "stop": np.maximum.reduceat(stop, group_starts),
            }
        )


def _broadcast_index(passages: DataFrame, error_rate: float, q: int) -> Broadcast:
    """Build and broadcast one shard's index, along with the item metadata for each passage."""
    table = passages.toArrow().sort_by("number")
    index = index_passages(table["passage"].to_pylist(), error_rate, q)
    items = {name: table[name].combine_chunks() for name in (*_ITEM_COLUMNS, "pattern")}
    return passages.sparkSession.sparkContext.broadcast((items, tuple(index)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    The columns are the document's `row_key`, the `item_id`, `coverage` (the fraction of the item's
    passages that matched), `edits` (their minimum edit distance), and `start` and `stop` (the code
    point offsets spanning the matches).

    Texts and items are never truncated. A null or empty text on either side matches nothing. Ids
    may be null or duplicated; duplicate rows produce one leak. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    spark = docs.sparkSession
    text_bytes = text_or_empty(text_col).cast("binary").alias("text")
    texts = docs.select(row_key(id_col, text_col), text_bytes)
    schema = (
        f"row_key {dict(texts.dtypes)['row_key']}, item_id {dict(benchmark.dtypes)['item_id']}, "
        "item long, n_passages int, n_found long, edits long, start long, stop long"
    )
    shard_results = [empty_frame(spark, schema)]
    with working_space(spark) as workspace:
        passages = _shard_passages(benchmark, rule)
        for q, shard_id in sorted(passages.select("q", "shard").distinct().collect()):
            shard_passages = passages.filter(
                (F.col("q") == q) & (F.col("shard") == shard_id)
            )
            shard = _broadcast_index(shard_passages, rule.error_rate, q)
            matches = workspace.hand_out(
                texts.mapInArrow(partial(_scan_for_leaks, shard), schema)
            )
            shard_results.append(matches.withColumn("shard", F.lit(shard_id)))
            shard.destroy()
    # Merge the per-shard results, since an item's passages may span several shards.
    agg_exprs = (
        "sum(n_found) / max(n_passages) AS coverage",
        "min(edits) AS edits",
        "min(start) AS start",
        "max(stop) AS stop",
    )
    grouped = union_all(shard_results).distinct().groupBy("row_key", "item_id", "item")
    return grouped.agg(*map(F.expr, agg_exprs)).drop("item")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, a `contaminated` flag and its matched item count (`n_items`).

    `item_id`, `coverage`, `edits`, `start` and `stop` describe the highest-coverage leak and are
    null for a clean document. See `find_leaks` for column definitions and edge cases.
    """
    best_match = "max(struct(coverage, -edits, item_id, edits, start, stop)) AS fullest"
    leaks = find_leaks(docs, benchmark, rule, id_col, text_col)
    summary = leaks.groupBy("row_key").agg(
        F.expr("count(*) AS n_items"), F.expr(best_match)
    )
    return (
        docs.select(row_key(id_col, text_col))
        .join(summary, "row_key", "left")
        .select(
            F.col("row_key.id").alias(id_col),
            F.expr("n_items IS NOT NULL AS contaminated"),
            F.expr("coalesce(n_items, 0) AS n_items"),
            *(
                f"fullest.{name}"
                for name in ("item_id", "coverage", "edits", "start", "stop")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows matched by `find_leaks`, preserving all input columns."""
    leak_keys = find_leaks(docs, benchmark, rule, id_col, text_col).select("row_key")
    keyed_docs = docs.select(row_key(id_col, text_col), F.struct("*").alias("row"))
    return keyed_docs.join(leak_keys, "row_key", "left_anti").select("row.*")
