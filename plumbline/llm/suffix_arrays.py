"""Suffix arrays and longest previous factor (LPF) arrays for aligned byte strings."""

from collections.abc import Iterator

import numpy as np


def suffix_arrays(
    strings: np.ndarray, last_column: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the row suffixes starting at each column, from `last_column` down to 0.

    Yields the row indices in suffix order and the longest common prefix (LCP) length of each suffix
    with its predecessor. Only the first ordering needs a string sort. Each later one is derived
    from the previous ordering by a stable sort on one byte (Durbin, 2014).
    """
    suffixes = np.ascontiguousarray(strings[:, last_column:])
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
    lcp = np.append(
        0,
        np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]),
    )
    yield order, lcp
    for column in np.ascontiguousarray(strings[:, :last_column].T[::-1]):
        permutation = np.argsort(column[order], kind="stable")
        order = order[permutation]
        first_bytes = column[order]
        range_min_lcp = np.minimum.reduceat(
            np.append(lcp, 0).astype(np.int32), permutation + 1
        )
        lcp = np.append(
            0, (range_min_lcp[:-1] + 1) * (first_bytes[1:] == first_bytes[:-1])
        )
        yield order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, in suffix order, each suffix's longest match length with one at a smaller position.

    The longest match is with the nearest preceding or following suffix that has a smaller position
    (Crochemore and Ilie, 2008). Matches shorter than `min_length`, which must be positive, are
    reported as 0.
    """
    lcp_before = _lcp_with_previous_smaller(positions, lcp, min_length)
    lcp_after = _lcp_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    lpf = np.maximum(lcp_before, lcp_after[::-1])
    return lpf * (lpf >= min_length)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's LCP with its previous smaller position, by vectorised pointer jumping."""
    pointers = np.arange(-1, len(positions) - 1)
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] >= min_length]
    return lcp
