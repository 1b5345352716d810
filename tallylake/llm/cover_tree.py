"""Cover trees of one cell of unit vectors, and the dual traversal of two. This runs inside tasks.

Each level of a tree covers the vectors with balls of half the radius of the level above. A node's centre is one of
the vectors, and stays a centre on all lower levels (Beygelzimer, Kakade and Langford, 2006).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallylake.llm import ragged

# Bounds on distances allow for this much rounding, and the test of a single pair's cosine for that much.
_SLACK, _TIE = 1e-6, 1e-14
_NODE_BATCH_SIZE = 128


class Level(NamedTuple):
    """Nodes as runs of the tree's vectors. A run starts with its centre, and ``radii`` are measured."""

    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray


class CoverTree:
    """Unit ``vectors`` in depth-first order, and for each the first level on which it is a centre."""

    def __init__(self, vectors: np.ndarray, first_levels: np.ndarray) -> None:
        self.vectors = vectors
        self.first_levels = first_levels
        self.levels = [self._level(number) for number in range(first_levels.max() + 1)]

    def level(self, number: int) -> Level:
        """The nodes on a level. Below the last one, every vector remains a node of its own."""
        return self.levels[min(number, len(self.levels) - 1)]

    def children(self, number: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children of some nodes of a level, and for each the place of its parent among those."""
        above = self.level(number)
        below = self.level(number + 1)
        first, end = below.starts.searchsorted([above.starts[nodes], above.ends[nodes]])
        return ragged.spread(first, end - first), ragged.group_ids(end - first)

    def _level(self, number: int) -> Level:
        starts = np.flatnonzero(self.first_levels <= number)
        counts = np.diff(starts, append=len(self.vectors))
        covered = np.flatnonzero(self.first_levels > number)
        gaps = np.zeros(len(self.vectors))
        gaps[covered] = np.linalg.norm(
            self.vectors[covered] - self.vectors[np.repeat(starts, counts - 1)], axis=1
        )
        return Level(starts, starts + counts, np.maximum.reduceat(gaps, starts))


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """The distance between unit vectors. Unlike the cosine, it obeys the triangle inequality."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def covering_radius(level: int) -> float:
    """How far a vector may be from its centre on a level.

    The root's ball holds the whole sphere. Two balls of radius 1 on it are never apart, so halving starts at 1/2.
    """
    return 0.5**level if level else 2.0


def check_similarity_bounds(
    cosines: np.ndarray, radii: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of balls, by their centres' cosine and summed radii: whether some and whether all vectors may link."""
    gaps = distance(cosines)
    reach = distance(threshold)
    return gaps - radii <= reach + _SLACK, gaps + radii <= reach - _SLACK


def build_tree_order(vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The depth-first order of a tree with so many halvings, and in that order the level that each vector enters."""
    order = np.arange(len(vectors))
    first_levels = np.full(len(vectors), depth + 1, np.int8)
    first_levels[0] = 0
    for level in range(1, depth + 1):
        starts = np.flatnonzero(first_levels < level)
        ends = np.append(starts[1:], len(vectors))
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            centres = _assign_centres(vectors[order[start:end]], covering_radius(level))
            order[start:end] = order[start:end][np.argsort(centres, kind="stable")]
            first_levels[start + 1 + np.flatnonzero(np.diff(np.sort(centres)))] = level
    return order, first_levels


def find_similar_ranges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[np.ndarray]:
    """Every pair of vectors with a cosine of at least the threshold, once, as pairs of runs that link completely.

    Each array has four rows: start and end on the left, start and end on the right. Both trees are descended
    together. A pair of nodes is dropped if its balls are too far apart, reported if they are wholly in reach of each
    other, and otherwise replaced by the pairs of their children.
    """
    root = np.zeros(1, np.int64)
    pending = [(0, root, root, np.ones((1, 1), bool))]
    while pending:
        number, left_parents, right_parents, undecided = pending.pop()
        lefts, left_parent = left.children(number, left_parents)
        rights, right_parent = right.children(number, right_parents)
        here, there = left.level(number + 1), Level(
            *(part[rights] for part in right.level(number + 1))
        )
        centres = right.vectors[there.starts].T
        by_width = np.argsort(here.radii[lefts] > 0, kind="stable")
        for chunk in np.array_split(by_width, -(-len(lefts) // _NODE_BATCH_SIZE)):
            nodes = Level(*(part[lefts[chunk]] for part in here))
            cosines = left.vectors[nodes.starts] @ centres
            widest = distance(threshold) + 2 * _SLACK + nodes.radii.max() + there.radii
            i, j = np.divmod(np.flatnonzero(cosines >= 1 - widest**2 / 2), len(rights))
            possible, certain = check_similarity_bounds(
                cosines[i, j], nodes.radii[i] + there.radii[j], threshold
            )
            possible &= undecided[left_parent[chunk][i], right_parent[j]]
            points = nodes.radii[i] + there.radii[j] == 0
            linked = possible & np.where(
                points, cosines[i, j] >= threshold - _TIE, certain
            )
            if linked.any():
                yield np.array(
                    [nodes.starts[i], nodes.ends[i], there.starts[j], there.ends[j]]
                )[:, linked]
            if (split := possible & ~certain & ~points).any():
                still = np.zeros(cosines.shape, bool)
                still[i[split], j[split]] = True
                rows = still.any(axis=1)
                columns = still.any(axis=0)
                pending.append(
                    (
                        number + 1,
                        lefts[chunk][rows],
                        rights[columns],
                        still[:, columns][rows],
                    )
                )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of some pairs, where ``roots`` holds the first member of everyone's group."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _assign_centres(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Each vector's centre, where a vector becomes a centre if no earlier centre is within the radius."""
    centres = np.full(len(vectors), -1)
    uncovered = np.arange(len(vectors))
    while len(uncovered):
        near = (
            vectors[uncovered[:_NODE_BATCH_SIZE]] @ vectors[uncovered].T
            >= 1 - radius**2 / 2
        )
        for candidate, within in zip(uncovered, near):
            if centres[candidate] < 0:
                reached = np.append(uncovered[within], candidate)
                centres[reached[centres[reached] < 0]] = candidate
        uncovered = np.flatnonzero(centres < 0)
    return centres
