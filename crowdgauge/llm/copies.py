"""Deduplicate texts so each is processed once, then join the results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.skew import skew_aware_join, find_hot_keys, salted_join
from crowdgauge.sources.files import materialize


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_digest(text_col: str) -> Column:
    """Return a 16-byte digest of the text. Null and empty texts have the same digest."""
    return F.unhex(F.sha2(text_or_empty(text_col), 256).substr(1, 32)).alias("digest")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash, for rows whose ids may be null or duplicated."""
    fields = F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias(
        "text_hash"
    )
    return F.struct(*fields).alias("row_key")


def distinct_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return a materialized DataFrame with one row per distinct text.

    The columns are `digest`, `text`, `n_bytes`, `copies` (the number of rows with that text),
    `first_id` (their minimum id) and `node` (a unique numeric id).
    """
    df = docs.select(text_digest(text_col), text_or_empty(text_col), id_col)
    agg_exprs = "first(text) AS text", "count(*) AS copies", "min(id) AS first_id"
    texts = (
        df.toDF("digest", "text", "id").groupBy("digest").agg(*map(F.expr, agg_exprs))
    )
    return materialize(
        texts.withColumns(
            {"n_bytes": F.octet_length("text"), "node": F.monotonically_increasing_id()}
        )
    )


def join_on_digest(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join on `digest`, salting the hot keys identified by the `copies` column of `results`.

    The results grow with the corpus, so they are never broadcast.
    """
    hot_keys = find_hot_keys(results, ["digest"], weight="copies")
    return salted_join(df, results, ["digest"], hot_keys, "left", strategy="merge")


def with_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's `label` and `component_id`, the minimum `first_id` for that label.

    A node missing from `labels` forms a singleton component.
    """
    labeled = materialize(labels.join(nodes.select("node", "first_id"), "node"))
    min_ids = materialize(
        labeled.groupBy("label").agg(F.min("first_id").alias("smallest"))
    )
    components = skew_aware_join(labeled.drop("first_id"), min_ids, ["label"])
    return nodes.join(components, "node", "left").selectExpr(
        *nodes.columns,
        "coalesce(label, node) label",
        "coalesce(smallest, first_id) component_id",
    )
