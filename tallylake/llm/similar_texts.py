"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Two sets can match only if they share a bucket (``slot``), keyed by one of their rarest shingles and a size band. Each
bucket is split into tiles of bounded size. Within a tile, the Hamming distance between two bitmaps gives an upper
bound on the sets' overlap (Sandes, Teodoro and Melo, "Bitmap filter", 2020), and only pairs that pass this filter are
verified by intersecting their sorted shingles.

Grouping needs only enough edges to connect each component. Identical sets are therefore deduplicated before the join,
sets in a large bucket are first compared with a single pivot, and pairs that already share a component label are
skipped. None of these optimizations splits a group.
"""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import ragged
from tallylake.llm.corpus import (
    broadcast_if_small,
    read_table,
    row_key,
    deterministic_uniform,
    join_decisions,
)
from tallylake.llm.shingle_sets import SimilaritySettings, build_shingle_sets
from tallylake.operators.graphs import connected_components
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import ceil_div
from tallylake.runtime.actions import create_local_df
from tallylake.runtime.settings import eager_shuffle_cleanup
from tallylake.runtime.workspace import materialize, materialize_result, passing_tables

Numbers = TypeVar("Numbers", Column, np.ndarray)

_PAIR_BATCH_SIZE = 1 << 15
_QUOTA_GROWTH = 16
_REACH_STEPS = 1000


def group_similar_texts(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text shorter than the shingle width yields one shingle. A text that is null or has no words yields none and
    matches nothing. The threshold is inclusive. Each row is a separate document, so duplicate rows match each other.
    A component id is null only if all ids in the component are null.
    """
    grouped = _assign_groups(docs, settings)
    return grouped.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_similar_texts(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with columns unchanged. Duplicate rows are kept once."""
    canonical_keys = (
        _assign_groups(docs, settings)
        .where(F.col("key") == F.col("first"))
        .select("key")
        .distinct()
    )
    return join_decisions(docs, row_key("text"), canonical_keys)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and its component at a Jaccard threshold of 85%."""
    return group_similar_texts(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle=4, percent=85),
    )


def _assign_groups(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's ``key``, its set ``size`` and the key of its group's canonical row (``first``)."""
    with passing_tables(), eager_shuffle_cleanup(docs.sparkSession):
        sets = materialize(build_shingle_sets(docs, settings))
        is_candidate = F.col("fingerprint").isNotNull()
        # The leading flag sorts null ids last.
        min_key = F.min(
            F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
        ).alias("first")
        representatives = materialize(
            sets.where(is_candidate)
            .groupBy("fingerprint")
            .agg(F.min("node").alias("node"), min_key)
        )
        distinct_sets = sets.join(
            broadcast_if_small(representatives.select("node")), "node", "left_semi"
        )

        components = _find_components(
            distinct_sets.select("node", "size", "prefix"), sets, settings
        )
        members = _with_labels(representatives, components)
        canonical_keys = lookup_join(
            members.drop("first"),
            members.groupBy("label").agg(F.min("first").alias("first")),
            ["label"],
        )
        grouped = lookup_join(
            sets.where(is_candidate).select("key", "size", "fingerprint"),
            canonical_keys,
            ["fingerprint"],
        )
        singletons = sets.where(~is_candidate).select(
            "key", "size", F.col("key").alias("first")
        )
        return materialize_result(
            singletons.union(grouped.select("key", "size", "first.key"))
        )


def _find_components(
    prefixes: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the ``node`` and component ``label`` of every set that has an edge.

    Each set emits only its top candidate pairs per tile, up to a quota. Buckets with truncated candidates are searched
    again with a larger quota, unless they have merged into one component. This repeats until nothing is truncated.
    """
    edges = _link_to_pivots(prefixes, sets, settings)
    entries = _explode_prefixes(_with_weights(prefixes, edges.toDF("node", "label")))
    quota = settings.crowd
    while True:
        entries = materialize(_filter_unresolved_buckets(entries))
        candidates = materialize(_search_tiles(entries, sets, settings, quota))
        edges = edges.union(
            _verify_pairs(candidates.select("src", "dst").distinct(), sets, settings)
        )
        labels = materialize(connected_components(edges).toDF("node", "label"))
        truncated_buckets = candidates.where("held_back").select("slot")
        if truncated_buckets.isEmpty():
            return labels
        entries = lookup_join(
            entries.drop("label", "weight", "is_major"),
            truncated_buckets.distinct(),
            ["slot"],
            "left_semi",
        )
        entries = materialize(_with_weights(entries, labels))
        quota = quota * _QUOTA_GROWTH


def _explode_prefixes(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes to one row per entry. The hint prevents a broadcast based on the pre-explode size estimate."""
    return prefixes.select("*", F.inline("prefix")).drop("prefix").hint("merge")


def _link_to_pivots(
    prefixes: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return edges from sets in large buckets to a bucket's pivot (its most typical set), at most one per set.

    Each set tries its largest bucket first, as that covers a whole cluster of duplicates. Unmatched sets then try the
    smallest of their large buckets, which separates clusters that resemble each other.
    """
    edges = create_local_df(sets.sparkSession, [], "src bigint, dst bigint")
    for select_pivot in (F.max_by, F.min_by):
        entries = prefixes.select("node", "size", F.inline("prefix"))
        # A set with fewer shingles rarer than the bucket's is more similar to the others and has a larger reach.
        pivot_score = _add_tiebreaker(
            F.floor(F.col("reach") * _REACH_STEPS / F.col("size")), "node"
        )
        buckets = (
            entries.where(_can_be_smaller_set())
            .groupBy("slot")
            .agg(F.count("*"), F.max_by("node", pivot_score))
        )
        large_buckets = materialize(
            buckets.toDF("slot", "sets", "pivot").where(F.col("sets") > settings.crowd)
        )
        if large_buckets.isEmpty():
            break
        pivots_by_node = lookup_join(
            entries, broadcast_if_small(large_buckets), ["slot"]
        ).groupBy(F.col("node").alias("src"))
        candidates = pivots_by_node.agg(
            select_pivot("pivot", _add_tiebreaker(F.col("sets"), "slot")).alias("dst")
        )
        matches = _verify_pairs(materialize(candidates), sets, settings)
        edges = edges.union(matches)
        prefixes = prefixes.join(
            broadcast_if_small(matches.select(F.col("src").alias("node"))),
            "node",
            "left_anti",
        )
    return edges


def _add_tiebreaker(integer_score: Column, column: str) -> Column:
    """Add a deterministic fraction derived from ``column``, so ties break the same way in every group."""
    return integer_score + deterministic_uniform(0, column)


def _can_be_smaller_set() -> Column:
    """Check whether an entry's set can be the smaller set of a matching pair in its bucket."""
    return F.col("reach") >= F.col("size")


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _with_weights(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's ``label`` and a ``weight``, the number of sets with that label (0 for unlabelled nodes)."""
    weights = labels.groupBy("label").agg(F.count("*").alias("weight"))
    return _with_labels(df, lookup_join(labels, weights, ["label"])).fillna(
        0, ["weight"]
    )


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep size-compatible entries in buckets with multiple labels, flagging each bucket's highest-weight label."""
    buckets = entries.groupBy("slot").agg(
        (F.min("label") != F.max("label")).alias("mixed"),
        F.max_by("label", "weight").alias("major"),
        F.min(F.when(_can_be_smaller_set(), F.col("size"))).alias("least_size"),
        F.max(F.when(_can_be_smaller_set(), F.col("reach"))).alias("most_reach"),
    )
    joined = lookup_join(
        entries,
        buckets.where(F.col("mixed") & F.col("least_size").isNotNull()),
        ["slot"],
    )
    in_range = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    return joined.where(in_range).select(
        *entries.columns, (F.col("label") == F.col("major")).alias("is_major")
    )


def _search_tiles(
    entries: DataFrame, sets: DataFrame, settings: SimilaritySettings, quota: int
) -> DataFrame:
    """Return ``src``/``dst`` pairs that pass the bitmap filter, with ``held_back`` marking a truncated ``slot``.

    A bucket's sets are hash-partitioned into sides, with those of the highest-weight label last. A tile compares two
    sides, or one side with itself. Sides of that label are already connected, so they are not compared with each other.
    """
    buckets = entries.groupBy("slot").agg(
        (F.min("label") != F.max("label")).alias("mixed"),
        F.struct(F.min("node"), F.count("*"), F.bit_xor(F.xxhash64("node"))).alias(
            "members"
        ),
        F.sum("reach").alias("reach"),
        ceil_div(F.count_if(~F.col("is_major")), settings.tile_rows).alias(
            "minor_sides"
        ),
        ceil_div(F.count_if("is_major"), settings.tile_rows).alias("major_sides"),
    )
    # Deduplicate buckets with the same sets. The rarest shingle's bucket has the largest reach for every set, so it
    # covers the others.
    best_bucket = F.max(F.struct("reach", "slot", "minor_sides", "major_sides")).alias(
        "best"
    )
    buckets = (
        buckets.where("mixed")
        .groupBy("members")
        .agg(best_bucket)
        .select("best.*")
        .drop("reach")
    )

    node_hash = F.xxhash64("node")
    n_minor = F.col("minor_sides")
    n_major = F.col("major_sides")
    side = F.col("side")
    partitioned = lookup_join(entries, buckets, ["slot"]).withColumn(
        "side",
        F.when(F.col("is_major"), n_minor + F.pmod(node_hash, n_major)).otherwise(
            F.pmod(node_hash, n_minor)
        ),
    )
    max_opposite_side = (
        F.when(F.col("is_major"), n_minor).otherwise(n_minor + n_major) - 1
    )
    tile_entries = partitioned.join(
        sets.where(F.col("fingerprint").isNotNull()).select(
            "node", "n_shared", "bitmap"
        ),
        "node",
    )
    tile_entries = tile_entries.withColumn(
        "opposite", F.explode(F.sequence(F.lit(0), max_opposite_side))
    )
    side_sign = F.signum(side - F.col("opposite")).alias("hand")
    member = F.struct(side_sign, "node", "label", "size", "reach", "n_shared", "bitmap")
    tiles = tile_entries.groupBy(
        "slot", F.least("side", "opposite"), F.greatest("side", "opposite")
    )
    tiles = tiles.agg(F.sort_array(F.collect_list(member)).alias("members")).select(
        "slot", "members"
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_candidate_pairs(batch, settings.percent, quota)

    return tiles.mapInArrow(
        search_batches, "slot bigint, src bigint, dst bigint, held_back boolean"
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, percent: int, quota: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs per tile, comparing ``hand`` -1 sets with hand 1 sets, and hand 0 sets with each other."""
    members = tiles["members"].flatten()
    counts = tiles["members"].value_lengths().to_numpy().astype(np.int64)
    bucket = np.repeat(tiles["slot"].to_numpy(), counts)
    side_sign, node, label, size, max_match_size, n_shared = (
        field.to_numpy() for field in members.flatten()[:-1]
    )
    bitmaps = np.frombuffer(
        b"".join(members.field("bitmap").to_pylist()), np.uint64
    ).reshape(len(members), -1)

    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.where(
        side_sign < 0,
        ends - np.repeat(ragged.group_sums(side_sign > 0, counts), counts),
        np.arange(len(ends)) + 1,
    )
    pair_counts = np.where(side_sign > 0, 0, ends - starts)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for rows in np.split(np.arange(len(ends)), split_points):
        i = np.repeat(rows, pair_counts[rows])
        j = ragged.spread(starts[rows], pair_counts[rows])
        is_eligible = (
            (label[i] != label[j])
            & (size[i] <= max_match_size[j])
            & (size[j] <= max_match_size[i])
        )
        i, j = i[is_eligible], j[is_eligible]
        hamming_distance = np.bitwise_count(bitmaps[i] ^ bitmaps[j]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (n_shared[i] + n_shared[j] - hamming_distance) // 2
        candidates = np.flatnonzero(
            _meets_jaccard_threshold(max_overlap, size[i] + size[j], percent)
        )
        candidates = candidates[
            np.lexsort(
                (
                    -max_overlap[candidates] / (size[i] + size[j])[candidates],
                    i[candidates],
                )
            )
        ]
        candidate_counts = np.unique(i[candidates], return_counts=True)[1]
        top_candidates = candidates[ragged.ranks(candidate_counts) < quota]
        is_truncated = np.repeat(
            candidate_counts > quota, candidate_counts.clip(max=quota)
        )
        i, j = i[top_candidates], j[top_candidates]
        yield pa.record_batch(
            {
                "slot": bucket[i],
                "src": node[i],
                "dst": node[j],
                "held_back": is_truncated,
            }
        )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Materialize and return the pairs whose exact shingle overlap meets the Jaccard threshold."""

    @F.arrow_udf("bigint")
    def count_overlap(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        sides = (
            (np.frombuffer(value.as_buffer(), np.uint64) for value in side)
            for side in (left_sets, right_sets)
        )
        return pa.array(map(np.count_nonzero, map(ragged.is_among, *sides)), pa.int64())

    joined = pairs
    for join_key in ("src", "dst"):
        endpoint_sets = sets.select("node", "size", "shared").toDF(
            join_key, f"{join_key}_size", f"{join_key}_shared"
        )
        joined = lookup_join(
            joined,
            endpoint_sets.join(
                broadcast_if_small(pairs.select(join_key).distinct()),
                join_key,
                "left_semi",
            ),
            [join_key],
        )
    with_overlap = joined.withColumn(
        "overlap", count_overlap.asNondeterministic()("src_shared", "dst_shared")
    )
    is_match = _meets_jaccard_threshold(
        F.col("overlap"), F.col("src_size") + F.col("dst_size"), settings.percent
    )
    return materialize(with_overlap.where(is_match).select("src", "dst"))


def _meets_jaccard_threshold(
    overlap: Numbers, size_sum: Numbers, percent: int
) -> Numbers:
    return 100 * overlap >= percent * (size_sum - overlap)
