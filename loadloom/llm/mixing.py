"""Mix sources to target weights using systematic sampling (Madow 1949)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loadloom.columns import ColumnNames
from loadloom.llm.rows import (
    broadcast_if_small,
    document_key,
    join_groups,
    temp_column_name,
    text_or_empty,
)
from loadloom.llm.tables import materialize
from loadloom.session import task_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copy counts are fixed-point integers (ticks), because Spark drops fractional digits in wide decimal sums.
# Integer sums are exact, so the sample does not depend on how the rows are partitioned.
_TICKS_PER_COPY = 10**12
_TICKS_TYPE = "DECIMAL(18, 0)"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a weighted mixture of sources from a corpus.

    ``weights`` is either a mapping from source to weight (0 if missing) or a list assigned round-robin to the sources
    in code point order, nulls last. The mix targets ``share`` times the corpus word count, with at most
    ``max_copies`` of each document. A capped source's shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_copies: int = 3
    seed: int = 42

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "a mixture needs weights and a share of at least 0, and max_copies of at least 1"
            )


def _with_prefix_sum(
    df: DataFrame, value: Column, order_by: ColumnNames, within: ColumnNames = ()
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value`` within each group. Scales to groups of any size.

    Groups are range-partitioned and each partition is summed independently, so only partition totals share a window.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    keys = [*within, "slice"]

    def exclusive_sum(amount: Column, window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    totals = partitioned.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *keys,
        exclusive_sum(col("total"), Window.partitionBy(*within).orderBy("slice")).alias(
            "start"
        ),
    )
    local_sum = exclusive_sum(value, Window.partitionBy(*keys).orderBy(*order_by))
    summed = partitioned.repartitionById(
        task_count(df.sparkSession), "slice"
    ).withColumn("sum_before", local_sum)
    return (
        summed.join(offsets, keys)
        .withColumn("sum_before", expr("start + sum_before"))
        .drop("slice", "start")
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    round_robin_weight = lit([float(weight) for weight in weights])[
        (col("sum_before") % len(weights)).cast("int")
    ]
    return (
        _with_prefix_sum(sources, lit(1), ["source_key"])
        .withColumn("weight", round_robin_weight)
        .drop("sum_before")
    )


def _with_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    weight = col("weight")
    max_words = col("source_size") * float(mixture.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (mixture.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _count_boundary_crossings(position: Column, step: Column) -> Column:
    """Count the multiples of ``_TICKS_PER_COPY`` in ``(position, position + step]``. Both arguments are in ticks."""
    return call_function(
        "div", position % _TICKS_PER_COPY + step, lit(_TICKS_PER_COPY)
    ).cast("int")


def plan_mix(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Compute how many copies of each row in ``docs`` (``doc_id``, ``text``, ``source``) to include in the mix.

    A document's expected copy count is ``target / source_size``. These counts are accumulated per source from a
    seeded offset, and a document is sampled once for each integer boundary its interval crosses. Documents are
    sorted by size, so a source misses its target by less than its largest document. Results are reproducible on
    any cluster.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` (word count of the full text),
    ``source_size``, ``target`` (words to sample from the source), ``copies`` and ``row_key``. Null sources and ids
    are treated as regular values. Null and blank texts have size 0 and are never sampled. Ties on size are broken
    by hash. Duplicate rows are sampled together as one larger document. Empty input returns no rows. Other columns
    are ignored, regardless of name.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            document_key("source"),
            # Non-null key that preserves the source sort order, with nulls last.
            coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
                "source_key"
            ),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        count("*").alias("group_size"), F.sum("size").alias("source_size")
    )
    targets = _with_targets(
        materialize(_with_weights(sources, mixture.weights)), mixture
    ).drop("source")

    sampling_units = doc_sizes.groupBy("source_key", "row_key").agg(
        F.sum("size").alias("words")
    )
    sampling_units = join_groups(sampling_units, targets, ["source_key"]).withColumns(
        {
            "expected": (
                expr("if(words > 0, target / source_size, 0)") * _TICKS_PER_COPY
            ).cast(_TICKS_TYPE),
            "lot": xxhash64("row_key", lit(mixture.seed)),
        }
    )
    sampling_units = _with_prefix_sum(
        sampling_units,
        col("expected"),
        ["words", "lot", "row_key"],
        within=["source_key"],
    )
    offset = pmod(xxhash64("source_key", lit(mixture.seed)), lit(_TICKS_PER_COPY))
    copy_counts = sampling_units.withColumn(
        "copies", _count_boundary_crossings(col("sum_before") + offset, col("expected"))
    )
    return doc_sizes.join(copy_counts, ["source_key", "row_key"]).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "row_key"
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Repeat each row of ``docs`` according to its copy count from ``plan_mix``, preserving all columns."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    plan = plan_mix(docs, mixture).filter("copies > 0")
    copy_counts = materialize(
        plan.select(
            col("row_key").alias(key_col), col("copies").alias(copies_col)
        ).distinct()
    )
    sampled_docs = docs.withColumn(key_col, document_key("source")).join(
        broadcast_if_small(copy_counts, copy_counts.count()), key_col
    )
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(key_col, copies_col)
