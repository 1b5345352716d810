"""Tests that similarity joins return exactly the same pairs as a brute-force comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest

from tallylake.networks.identities import recover_missing_keys
from tallylake.operators.similar_names import MAX_EDITS, fuzzy_match_names
from tallylake.operators.similar_sets import SimilarityThreshold, find_similar_pairs
from tallylake.runtime.actions import create_local_df
from tests.support import assert_rows, select


def _edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def _misspell(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "a", "é", "\U0001f5f3"])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


def test_fuzzy_match_agrees_with_brute_force_across_name_lengths(spark):
    rng = random.Random(7)
    reference_names = {
        (rng.randint(1, 2), "".join(rng.choices("ab é", k=rng.randint(0, 20))))
        for _ in range(120)
    }
    query_names = {
        (scope, _misspell(rng, name)) for scope, name in sorted(reference_names) * 3
    }
    expected = [
        (scope, name, ref_name, distance)
        for (scope, name), (ref_scope, ref_name) in product(
            query_names, reference_names
        )
        if scope == ref_scope
        and (distance := _edit_distance(name, ref_name)) <= MAX_EDITS
    ]
    dfs = (
        create_local_df(spark, rows, "scope int, name string")
        for rows in (query_names, reference_names)
    )
    assert_rows(fuzzy_match_names(*dfs, ["scope"]), expected)


def test_recovers_missing_keys_from_closest_name_match(spark, data_dir):
    normalized_name_sql = "regexp_replace(lower(nm_candidato), ' +', ' ', 'g')"
    candidates = defaultdict(list)
    for year, state, name, key in select(
        data_dir,
        f"SELECT ano, sg_uf, {normalized_name_sql}, sq_candidato FROM register",
    ):
        if name is not None and key is not None:
            candidates[year, state].append((name, key))
    missing_keys_sql = f"""
        SELECT {normalized_name_sql}, ano, sg_uf, nm_candidato, count(*), coalesce(sum(vr_despesa_contratada), 0)::DECIMAL(25, 2)
        FROM expenses
        WHERE sq_candidato IS NULL AND sg_uf IS NOT NULL AND nm_candidato <> ''
        GROUP BY ALL
    """
    expected = []
    for name, year, state, *rest in select(data_dir, missing_keys_sql):
        distances = {
            key: _edit_distance(name, ref_name)
            for ref_name, key in candidates[year, state]
        }
        min_distance = min(
            (distance for distance in distances.values() if distance <= MAX_EDITS),
            default=None,
        )
        closest_keys = [
            key for key, distance in distances.items() if distance == min_distance
        ]
        expected.append(
            (
                year,
                state,
                *rest,
                min_distance,
                len(closest_keys),
                closest_keys[0] if len(closest_keys) == 1 else None,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(recover_missing_keys(spark, data_dir), expected)


@pytest.mark.parametrize("crowd", [4, 1000])
def test_set_similarity_handles_frequent_items_duplicate_sets_and_size_skew(
    spark, crowd
):
    rng = random.Random(11)
    sets = {
        owner: {0, *(int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 14)))}
        for owner in range(150)
    }
    sets |= {owner: set(range(-8, 0)) for owner in range(150, 165)} | {
        999: set(range(-8, 2000))
    }
    threshold = SimilarityThreshold(min_shared=4, min_jaccard=Fraction(1, 2))
    expected = [
        (1, left, right, len(sets[left]), len(sets[right]), overlap)
        for left, right in combinations(sorted(sets), 2)
        if (overlap := len(sets[left] & sets[right])) >= 4
        and 2 * overlap >= len(sets[left] | sets[right])
    ]
    assert min(Counter(row[1] < 150 for row in expected).values()) > 20

    members = [(1, owner, item) for owner, items in sets.items() for item in items] * 2
    members += [(2, 150, item) for item in sets[150]]
    members_df = create_local_df(spark, members, "scope int, owner int, item bigint")
    assert_rows(find_similar_pairs(members_df, threshold, crowd), expected)
