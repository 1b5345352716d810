"""Ragged array helpers. Variable-length groups are stored contiguously in a flat array, with lengths in ``counts``."""

from collections.abc import Sequence, Sized

import numpy as np
import pyarrow as pa


def sizes(groups: Sequence[Sized]) -> np.ndarray:
    """Return the length of each Python sequence."""
    return np.fromiter(map(len, groups), np.int64, len(groups))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group."""
    return np.cumsum(counts) - counts


def group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranks(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group."""
    return spread(0, counts)


def spread(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each group."""
    return np.repeat(starts - offsets(counts), counts) + np.arange(counts.sum())


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each group, returning 0 for empty groups. Booleans are summed as integers."""
    totals = np.zeros(
        (len(counts), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    totals[counts > 0] = np.add.reduceat(
        values, offsets(counts)[counts > 0], dtype=totals.dtype
    )
    return totals


def groups(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split the values into one array view per group."""
    ends = np.cumsum(counts).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def sorted_unique(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group, returning the values and the new group lengths."""
    return value_counts(values, counts)[::2]


def value_counts(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's sorted distinct values, their frequencies within the group, and the new group lengths."""
    values = values.copy()
    for group in groups(values, counts):
        group.sort()
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    is_run_start[offsets(counts)[counts > 0]] = True
    starts = np.flatnonzero(is_run_start)
    return (
        values[starts],
        np.diff(starts, append=len(values)),
        np.diff(starts.searchsorted(counts.cumsum()), prepend=0),
    )


def is_among(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value is in ``sorted_values``, which must be sorted and non-empty."""
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Convert groups to an Arrow list array. uint64 hashes are viewed as int64, as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into values and group lengths. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), counts
