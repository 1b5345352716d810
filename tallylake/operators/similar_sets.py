"""Exact set similarity join that avoids pairing up all sets containing a frequent item.

Items are ordered by ascending frequency. If two sets overlap enough, their rarest shared item is followed by
enough others in both, so only such items serve as signatures (prefix filtering: Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). A signature that is still frequent is
extended with the next shared item. Sets are stored as one row per item throughout, so they can be of any size.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_exploded, lookup_join, union_all
from tallylake.operators.ranking import ceil_div, numbered
from tallylake.runtime.workspace import materialize


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum overlap and Jaccard similarity for two sets to match. Both bounds are inclusive."""

    min_shared: int
    min_jaccard: Fraction

    def reached(self, overlap: Column, union_size: Column) -> Column:
        """Check ``overlap`` and ``union_size`` against both thresholds, using integer arithmetic."""
        meets_jaccard = (
            overlap * self.min_jaccard.denominator
            >= union_size * self.min_jaccard.numerator
        )
        return (overlap >= self.min_shared) & meets_jaccard


def find_similar_pairs(
    members: DataFrame, threshold: SimilarityThreshold, max_frequency: int = 256
) -> DataFrame:
    """Find all similar pairs of sets, given as rows of non-null ``scope``, ``owner`` and ``item``.

    Only sets in the same scope are compared. Returns ``scope``, ``owner_a`` < ``owner_b``, ``size_a``, ``size_b``
    and ``shared``. Signatures that occur in more than ``max_frequency`` sets are extended; this affects
    only performance, never the result.
    """
    items = _rank_shared_items(materialize(members.distinct()), threshold)
    pairs = _generate_candidate_pairs(
        _build_signatures(items, threshold, max_frequency), threshold, max_frequency
    )

    # Probe the larger set with the items of the smaller set.
    probes = lookup_join(
        pairs, items.select("scope", "owner", "item"), ["scope", "owner"]
    )
    other_items = items.select("scope", F.col("owner").alias("other"), "item")
    matches = probes.join(other_items, ["scope", "other", "item"], "left_semi")
    overlap_counts = matches.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))
    overlap = F.col("shared")
    similar = overlap_counts.where(
        threshold.reached(overlap, F.col("size") + F.col("other_size") - overlap)
    )

    in_order = F.col("owner") < F.col("other")
    return similar.select(
        "scope",
        F.least("owner", "other").alias("owner_a"),
        F.greatest("owner", "other").alias("owner_b"),
        F.when(in_order, F.col("size")).otherwise(F.col("other_size")).alias("size_a"),
        F.when(in_order, F.col("other_size")).otherwise(F.col("size")).alias("size_b"),
        "shared",
    )


def _rank_shared_items(members: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Rank the items shared by large enough sets, adding the set ``size`` and each item's suffix length, ``left``."""
    sizes = members.groupBy("scope", "owner").agg(F.count("*").alias("size"))
    eligible = lookup_join(
        members, sizes.where(F.col("size") >= threshold.min_shared), ["scope", "owner"]
    )
    item_counts = eligible.groupBy("scope", "item").agg(F.count("*").alias("holders"))
    shared_items = lookup_join(
        eligible, item_counts.where(F.col("holders") > 1), ["scope", "item"]
    )
    return materialize(
        numbered(
            shared_items, ["scope", "owner"], [F.desc("holders"), "item"], "left"
        ).drop("holders")
    )


def _build_signatures(
    items: DataFrame, threshold: SimilarityThreshold, max_frequency: int
) -> DataFrame:
    """Generate ``signature`` rows for each set, such that any two similar sets share a signature.

    A signature of length n represents the n rarest items that its set shares with another. ``reach`` is the
    resulting upper bound on their overlap.
    """

    def prune_signatures(df: DataFrame, length: int) -> DataFrame:
        bounded = df.withColumn("reach", F.col("left") + (length - 1))
        bounded = bounded.where(threshold.reached(F.col("reach"), F.col("size")))
        signature_counts = bounded.groupBy("signature").agg(
            F.count("*").alias("bearers")
        )
        return lookup_join(
            bounded, signature_counts.where(F.col("bearers") > 1), ["signature"]
        )

    is_frequent = F.col("bearers") > max_frequency
    pending = prune_signatures(
        items.withColumn("signature", F.xxhash64("scope", "item")).drop("item"), 1
    )
    finalized = []
    for length in range(2, threshold.min_shared + 1):
        pending = materialize(pending)
        if pending.where(is_frequent).isEmpty():
            break
        prefixes = pending.where(is_frequent).select(
            "scope", "owner", "signature", "bearers", "left"
        )
        prefixes = prefixes.toDF("scope", "owner", "stem", "stem_bearers", "stem_left")
        suffix_items = lookup_join(items, prefixes, ["scope", "owner"]).where(
            F.col("left") < F.col("stem_left")
        )
        extended = materialize(
            prune_signatures(
                suffix_items.withColumn("signature", F.xxhash64("stem", "item")).drop(
                    "item"
                ),
                length,
            )
        )
        # Near-identical sets collide at any signature length, so extending would only generate more pairs.
        pair_counts = extended.groupBy("stem", "stem_bearers").agg(
            F.sum(F.col("bearers").cast("double")).alias("pairs")
        )
        costly_prefixes = pair_counts.where(
            F.col("pairs") > F.pow("stem_bearers", 2)
        ).select("stem")
        finalized += [
            pending.where(~is_frequent),
            lookup_join(
                pending, costly_prefixes.toDF("signature"), ["signature"], "left_semi"
            ),
        ]
        pending = lookup_join(extended, costly_prefixes, ["stem"], "left_anti").select(
            *pending.columns
        )
    return union_all([*finalized, pending])


def _generate_candidate_pairs(
    signatures: DataFrame, threshold: SimilarityThreshold, max_frequency: int
) -> DataFrame:
    """Return distinct pairs that share a signature and can still meet the threshold, smaller set first.

    Signatures that remain frequent are salted into one block per ``max_frequency`` sets.
    """
    num_blocks = ceil_div(F.col("bearers"), max_frequency)
    salted = signatures.withColumn("block", F.pmod(F.xxhash64("owner"), num_blocks))
    replicated = signatures.select(
        "scope",
        "signature",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("owner").alias("other"),
        F.col("size").alias("other_size"),
        F.col("reach").alias("other_reach"),
    )
    size = F.col("size")
    other_size = F.col("other_size")
    max_overlap = F.least("reach", "other_reach")
    is_smaller = (size < other_size) | (
        (size == other_size) & (F.col("owner") < F.col("other"))
    )
    joined = join_exploded(salted, replicated, ["signature", "block", "scope"])
    candidate_pairs = joined.where(
        is_smaller & threshold.reached(max_overlap, size + other_size - max_overlap)
    )
    return candidate_pairs.select(
        "scope", "owner", "other", "size", "other_size"
    ).distinct()
