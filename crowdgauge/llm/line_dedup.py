"""Deduplicate lines across documents using only DataFrame functions.

Only line hashes are sorted, producing a small bitmap per document. The texts themselves are scanned
twice: once to hash their lines and once to apply the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.llm.copies import row_key, text_or_empty
from crowdgauge.llm.text import WHITE_SPACE, lower_ascii
from crowdgauge.llm.workspace import working_space
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.skew import find_hot_keys, with_salt_counts
from crowdgauge.sources.files import materialize

# Unlike a salted join, salting lines replicates no rows, so it pays off at much lower skew.
_SKEW_SENSITIVITY = 1_000


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash_lines(
    docs: DataFrame, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the `position` and 128-bit hash (`high`, `low`) of each line eligible for removal."""
    exploded_lines = F.posexplode(_split_lines(text_or_empty(text_col))).alias(
        "position", "line"
    )
    lines = docs.select(row_key(id_col, text_col), text_col).select(
        "row_key", exploded_lines
    )
    keys = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    keys = keys.filter(F.length("line") >= min_chars).withColumn(
        "line", lower_ascii(F.col("line"))
    )
    return keys.selectExpr(
        "xxhash64(line) high", "xxhash64(1, line) low", "row_key", "position"
    )


def _flag_later_occurrences(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Add `is_later`, true if a line with the same `group_cols` has a smaller document id.

    The window reuses the explicit repartition and sort, so it adds no shuffle or sort of its own.
    """
    id_order = F.asc_nulls_last("id")
    partitioned = lines.withColumn("id", F.col("row_key.id")).repartitionByRange(
        *group_cols
    )
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(id_order))
    sorted_lines = partitioned.sortWithinPartitions(*group_cols, id_order, "position")
    return sorted_lines.withColumn("is_later", rank > 1).drop("id")


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find lines that also occur in an earlier document.

    Hot keys are salted by document, and a second sort ranks the first occurrences from each salt.
    """
    salted = with_salt_counts(
        lines,
        F.xxhash64("high", "low"),
        find_hot_keys(lines, ["high", "low"], _SKEW_SENSITIVITY),
    ).withColumn("stripe", F.expr("pmod(xxhash64(row_key), _parts)"))
    first_pass = _flag_later_occurrences(salted, "high", "low", "stripe")
    first_pass = materialize(first_pass.filter("is_later OR _parts > 1"))
    second_pass = _flag_later_occurrences(
        first_pass.filter("NOT is_later"), "high", "low"
    )
    return (
        union_all([first_pass, second_pass])
        .filter("is_later")
        .select("row_key", "position")
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the `row_key` and `keep` bitmap of each document that has lines to drop.

    Bit `n % 64` of the word at key `n // 64` is set if line `n` is kept. The bitmap is sparse:
    words whose lines are all kept are omitted. See `dedup_lines` for the deduplication rules.
    """
    with working_space(docs.sparkSession) as scratch:
        dropped = _find_duplicate_lines(
            materialize(_hash_lines(docs, min_chars, id_col, text_col))
        )
        bitmap_words = dropped.groupBy(
            "row_key", F.expr("shiftright(position, 6) AS word")
        ).agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        bitmap = F.expr(
            "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
        )
        return scratch.hand_out(bitmap_words.groupBy("row_key").agg(bitmap))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, original `n_lines`, `n_dropped` and `text` filtered by its bitmap."""
    rows = docs.select(row_key(id_col, text_col), text_or_empty(text_col).alias("text"))
    # Never broadcast the bitmaps: they grow with the corpus and are far larger in memory than on disk.
    rows = rows.join(bitmaps.hint("shuffle_hash"), "row_key", "left")
    rows = rows.withColumn("lines", _split_lines(F.col("text")))
    words = "transform(sequence(0, shiftright(size(lines), 6)), word -> coalesce(keep[word], -1L))"
    filter_sql = (
        "filter(slice(lines, 64 * word + 1, 64), (line, bit) -> getbit(bits, bit) = 1)"
    )
    retained_lines = F.expr(
        f"flatten(transform({words}, (bits, word) -> {filter_sql}))"
    )
    return rows.withColumn("kept", retained_lines).select(
        F.col("row_key.id").alias(id_col),
        F.expr("bigint(size(lines)) AS n_lines"),
        F.expr("bigint(size(lines) - size(kept)) AS n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop lines whose deduplication key occurs in a document with a smaller id.

    The key is the line with whitespace trimmed and ASCII letters lowercased. Lines with keys
    shorter than `min_chars` are always kept, as are repeats within the first document. See
    `apply_bitmaps` for the output schema.

    A null or empty text counts as one empty line, and texts are not truncated. Rows that share an
    id count as one document and are not deduplicated against each other; null ids sort last.
    Other columns are ignored, and empty input produces an empty result.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, id_col, text_col), id_col, text_col
    )
