"""Source mixing to target weights by systematic sampling, using only DataFrame functions.

Within each source, documents are ordered by size and assigned consecutive intervals from the cumulative sum of
their expected copy counts. The intervals are shifted by one random offset, and a document is sampled once per
integer in its interval. Each copy count is therefore the expected count rounded down or up, and a source deviates
from its target by less than its largest document. Prefix sums are partitioned, so no source is sorted in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.corpus import (
    read_table,
    row_key,
    deterministic_uniform,
    unique_column_name,
    join_decisions,
)
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import numbered, with_running_totals
from tallylake.runtime.settings import eager_shuffle_cleanup
from tallylake.runtime.workspace import materialize, materialize_result, passing_tables

# Sum expected copies as exact decimals so that rounding error can never give a document an extra copy.
_COPIES_TYPE = "decimal(24,14)"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``key``, ``source`` and ``size`` (whitespace-delimited word count, 0 for null text)."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )
    return materialize(
        docs.select(_document_key().alias("key"), "source", word_count.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = sizes.select("source").distinct().withColumn("mix", F.lit(0))
    ranked = numbered(sources, ["mix"], [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        F.get(weights, ((F.col("place") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Allocate ``fraction`` of all words across sources, returning ``source``, ``source_size`` and ``target``.

    Targets are proportional to ``weights`` (``source``, ``weight``) and capped at ``max_repeats`` times the source
    size, with the excess redistributed to other sources by weight. Sources without a positive weight get a target
    of 0. Weights for duplicate sources are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    ceiling = F.col("source_size") * float(max_repeats)
    sources = lookup_join(source_sizes, weights, ["source"], "left").withColumns(
        {"weight": weight, "ceiling": ceiling}
    )
    sources = materialize(sources.withColumn("mix", F.lit(0)))
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources hit their cap in order of ceiling / weight. Treating each prefix as capped gives a
    # candidate rate of words per unit weight for the remaining sources, and the true rate is the maximum.
    order_by = [F.col("ceiling") / F.col("weight"), "source"]
    running_totals = with_running_totals(
        sources.where(F.col("weight") > 0), ["mix"], order_by, ["ceiling", "weight"]
    )
    candidate_rate = F.try_divide(
        budget - F.col("ceiling_before"), F.col("weight_total") - F.col("weight_before")
    )
    words_per_weight = running_totals.agg(F.max(candidate_rate)).first()[0] or 0.0
    target = F.least("ceiling", F.col("weight") * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and the sampled number of ``copies`` to each row of ``sizes``.

    The result is deterministic for given rows and seed. Null is treated as a regular source, and duplicate rows are
    sampled as separate documents. Sources with no words get zero copies.
    """
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _COPIES_TYPE
    )
    joined = lookup_join(sizes, targets, ["source"]).withColumn(
        "expected", expected_copies
    )
    running_totals = with_running_totals(
        joined,
        ["source"],
        ["size", deterministic_uniform(seed, "key"), "key"],
        ["expected"],
    )
    start = F.col("expected_before") + deterministic_uniform(seed, "source").cast(
        _COPIES_TYPE
    )
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("bigint")
    return running_totals.select(
        *sizes.columns, "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = (1, 2, 3),
    fraction: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus to the source weights, returning one row per sampled copy with a 1-based ``copy`` index.

    ``weights`` is a DataFrame for :func:`compute_source_targets` or a sequence for :func:`assign_cyclic_weights`.
    Null and empty texts count as zero words and are sampled at the same rate as the rest of their source. Rows with
    the same ID, source and text share one copy sequence. Empty input produces an empty result.
    """
    copies_col = unique_column_name(docs, "copies")
    with passing_tables(), eager_shuffle_cleanup(docs.sparkSession):
        sizes = compute_document_sizes(docs)
        weights_df = (
            weights
            if isinstance(weights, DataFrame)
            else assign_cyclic_weights(sizes, weights)
        )
        sampled = sample_copy_counts(
            sizes,
            compute_source_targets(sizes, weights_df, fraction, max_repeats),
            seed,
        )
        copy_counts = materialize_result(
            sampled.where(F.col("copies") > 0)
            .groupBy("key")
            .agg(F.sum("copies").alias(copies_col))
        )
    mixed = join_decisions(docs, _document_key(), copy_counts)
    return mixed.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    ).drop(copies_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``size``, its source's ``source_size`` and ``target``, and words sampled (``taken``).

    Uses cyclic source weights of 1, 2 and 3, a word budget equal to the corpus size, and at most three copies each.
    """
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    sampled = sample_copy_counts(
        sizes, compute_source_targets(sizes, assign_cyclic_weights(sizes, (1, 2, 3)))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def _document_key() -> Column:
    return row_key("text", "source")
