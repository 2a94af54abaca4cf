"""Mix sources to target weights without sorting the documents.

Each document has a deterministic hash. A source is repeated for as many full epochs as fit its
target, and the remainder is sampled by a hash threshold. The threshold is found with histograms:
token counts are summed by source and hash prefix, and only the bucket that exhausts the budget is
refined. Because hashes are stable, the mix for a smaller budget is a subset of that for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.text import word_count
from crowdgauge.llm.workspace import working_space
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.running import with_running_totals
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize

_HASH_BITS = 60
_BUCKET_BITS = 6


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct(F.col(source_col).alias("name")).alias("source_key")


def cycle_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    numbered = with_running_totals(
        sources, {"place": F.lit(1)}, [F.asc_nulls_last("source")]
    )
    index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, cycle))), index).alias("weight")
    )


def _compute_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`: its weight times a common scale, capped at `max_epochs` epochs.

    Sources reach their caps in order of size-to-weight ratio. For each source, assuming that all
    earlier ones are capped gives a lower bound on the scale, exact for the first uncapped source.
    """
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    reverse_cap_order = (
        F.expr("try_divide(source_size, weight)").desc_nulls_first(),
        "source_key",
    )
    uncapped_totals = {"free_size": "source_size", "free_weight": "weight"}
    ranked = with_running_totals(sources, uncapped_totals, reverse_cap_order)
    remaining_budget = float(share) * total_size - max_epochs * (
        total_size - F.col("free_size")
    )
    scale = (
        ranked.agg(F.max(F.try_divide(remaining_budget, "free_weight"))).first()[0]
        or 0.0
    )
    target = F.least(F.col("weight") * scale, F.col("source_size") * float(max_epochs))
    return sources.select("source_key", "source_size", target.alias("target"))


def _compute_hash_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash `threshold` for each source whose sampled size is closest to `wanted`."""
    pending = budgets.filter("wanted > 0").selectExpr(
        "source_key", "0L AS prefix", "wanted"
    )
    thresholds = [
        budgets.filter("wanted <= 0").selectExpr("source_key", "0L AS threshold")
    ]
    rows = doc_sizes.filter("size > 0").select("source_key", "hash", "size")
    bucket_window = Window.partitionBy("source_key").orderBy("bucket")
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        rows = rows.withColumn("prefix", F.shiftright("hash", shift))
        rows = skew_aware_join(rows, pending, ["source_key", "prefix"])
        if shift < _HASH_BITS:
            rows = materialize(rows)
        bucket = F.shiftright("hash", shift - _BUCKET_BITS).alias("bucket")
        histogram = rows.groupBy("source_key", "wanted", bucket).agg(
            F.expr("sum(size) AS size"),
            F.expr("min(hash) AS least"),
            F.expr("max(hash) AS most"),
        )
        remaining = F.col("wanted") - (
            F.sum("size").over(bucket_window) - F.col("size")
        )
        boundary = histogram.withColumn("wanted", remaining).filter(
            "0 < wanted AND wanted <= size"
        )
        boundary = materialize(boundary)
        threshold_sql = "IF(2 * wanted >= size, most + 1, most) AS threshold"
        thresholds.append(
            boundary.filter("least = most").selectExpr("source_key", threshold_sql)
        )
        unresolved = boundary.filter("least < most")
        pending = unresolved.selectExpr("source_key", "bucket AS prefix", "wanted")
        if pending.isEmpty():
            break
        rows = rows.drop("wanted")
    return union_all(thresholds)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, built by `plan_mix`, that sets how many times each document is included.

    Attributes:
        sources: Each source's `source_size`, `target`, full `epochs` and hash `threshold`.
    """

    sources: DataFrame
    _sized: DataFrame
    _rows: DataFrame

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        copies = F.expr("epochs + IF(hash < threshold, 1, 0)")
        return skew_aware_join(rows, self.sources, ["source_key"]).withColumn(
            "copies", copies
        )

    def report(self, id_col: str = "doc_id") -> DataFrame:
        """Return each row's id, `size`, `source_size`, `target`, size `taken`, `copies`, `source`."""
        return self._with_copies(self._sized).select(
            F.col("id").alias(id_col),
            *("size", "source_size", "target"),
            F.expr("size * copies AS taken"),
            "copies",
            F.col("source_key.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, each repeated as many times as it is sampled."""
        rows = self._with_copies(self._rows)
        return rows.selectExpr("row", "explode(array_repeat(0, int(copies)))").select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Allocate `share` times the size of `docs` across sources by `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` times its own size, and any shortfall is redistributed to
    the others by weight. Each source ends up within half a document of its target. `size` is a
    row's token count and defaults to its word count. The result depends only on the rows and
    `seed`. Sources may have high cardinality, such as one per website: no task processes them all.

    Null is a valid source, and a source without a weight contributes nothing. A null or empty text
    has size 0 and is sampled by hash as usual. Rows with the same id and text are sampled together
    as one larger document; null ids are allowed. Other columns are preserved by
    `MixPlan.documents`, and empty input produces an empty mix.
    """
    if share < 0 or max_epochs <= 0:
        raise SettingsError(
            "share must not be negative, and max_epochs must be positive"
        )
    size = (
        word_count(F.col(text_col))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col, text_col), 64 - _HASH_BITS
    )
    keys = _source_key(source_col), doc_hash.alias("hash")
    weights = weights.groupBy(_source_key("source")).agg(
        F.sum("weight").alias("weight")
    )

    with working_space(docs.sparkSession) as scratch:
        doc_sizes = scratch.hand_out(
            docs.select(*keys, F.col(id_col).alias("id"), size.alias("size"))
        )
        sources = doc_sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources = sources.join(weights, "source_key", "left")
        sources = materialize(
            sources.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
        )
        epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        sources = materialize(
            _compute_targets(sources, share, max_epochs).withColumn("epochs", epochs)
        )
        budgets = sources.selectExpr(
            "source_key", "target - epochs * source_size AS wanted"
        )
        sources = scratch.hand_out(
            sources.join(_compute_hash_thresholds(doc_sizes, budgets), "source_key")
        )
    return MixPlan(sources, doc_sizes, docs.select(*keys, F.struct("*").alias("row")))
