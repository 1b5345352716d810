"""Exact similarity join of names within edit distance two, without an all-pairs comparison.

Each reference name is split into six segments. Two edits affect at most two segments, so a misspelling still
contains the other four, at offsets determined by the lengths. Names are compared only if they share such a
four-segment signature. It covers two thirds of a name, so a common surname alone is not enough to match.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_exploded

MAX_EDITS = 2
_NUM_SEGMENTS = 6

# The combinations of segments that may be unedited, and the possible length changes of the other two.
_INTACT_SEGMENT_COMBINATIONS = list(
    combinations(range(_NUM_SEGMENTS), _NUM_SEGMENTS - MAX_EDITS)
)
_LENGTH_DELTAS = [
    pair
    for pair in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDITS
]

# A segment's offset when it is preceded by zero, one or two edited segments.
_OFFSET_EXPRS = ("0", "first_growth", "first_growth + second_growth")


def fuzzy_match_names(
    query_df: DataFrame, reference_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Match query names to reference names in the same scope, returning ``name``, ``known_name`` and ``distance``."""
    probes = _with_signatures(query_df.select(*scope_cols, "name"), _LENGTH_DELTAS)
    index = _with_signatures(reference_df.select(*scope_cols, "name"), [(0, 0)])
    pairs = join_exploded(
        probes,
        index.withColumnRenamed("name", "known_name"),
        ["signature", *scope_cols],
    )
    scored = (
        pairs.drop("signature")
        .distinct()
        .withColumn("distance", F.levenshtein("name", "known_name", MAX_EDITS))
    )
    return scored.where(F.col("distance") >= 0)


def _with_signatures(
    names: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate one ``signature`` row per combination of intact segments and length deltas of the other two."""
    deltas_expr = F.expr(
        f"inline(array({', '.join(map(str, length_deltas))})) AS (first_growth, second_growth)"
    )
    known_length = F.expr("length(name) - first_growth - second_growth")
    # A segment's index minus its position among the intact segments is the number of edited segments before it.
    combos = [
        [(index, index - position) for position, index in enumerate(intact)]
        for intact in _INTACT_SEGMENT_COMBINATIONS
    ]
    segment_cols = {
        segment: f"piece_{segment[0]}_after_{segment[1]}"
        for combo in combos
        for segment in combo
    }
    # Repartition across all cores, since the following steps are expensive even for a small input.
    repartitioned = names.distinct().repartition(
        names.sparkSession.sparkContext.defaultParallelism
    )
    segmented = repartitioned.select("*", deltas_expr).withColumn(
        "known_length", known_length
    )
    segmented = segmented.withColumns(
        {column: _segment_hash(*segment) for segment, column in segment_cols.items()}
    )
    signatures = F.array(
        *(F.xxhash64(*(segment_cols[segment] for segment in combo)) for combo in combos)
    )
    return segmented.select(*names.columns, F.explode(signatures).alias("signature"))


def _segment_hash(index: int, edits_before: int) -> Column:
    start, end = (
        f"int(known_length * {boundary}L div {_NUM_SEGMENTS})"
        for boundary in (index, index + 1)
    )
    segment = (
        f"substr(name, 1 + {start} + {_OFFSET_EXPRS[edits_before]}, {end} - {start})"
    )
    return F.expr(f"xxhash64(known_length, {index}, {segment})")
