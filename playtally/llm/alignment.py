"""Longest common subsequence (LCS) of two lists of lines, in linear memory (Hirschberg, 1975)."""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def find_lcs_indices(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in ``source`` of a longest common subsequence with ``target``."""
    codes = {line: code for code, line in enumerate(set(source).intersection(target))}
    if not codes:
        return []
    indices = np.array([i for i, line in enumerate(source) if line in codes])
    left, right = (
        np.array([codes[line] for line in lines if line in codes])
        for lines in (source, target)
    )
    return sorted(
        np.concatenate(list(_iter_lcs_matches(indices, left, right))).tolist()
    )


def _iter_lcs_matches(
    indices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    # The common prefix and suffix always belong to an LCS. Strip the prefix, then reverse to strip the suffix.
    for _ in range(2):
        min_len = min(len(left), len(right))
        prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
        yield indices[:prefix_len]
        indices = indices[prefix_len:][::-1]
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]

    if len(left) <= 1 or not len(right):
        yield indices[np.isin(left, right)]
        return
    mid = len(left) // 2
    forward = _compute_lcs_lengths(left[:mid], right)
    backward = _compute_lcs_lengths(left[mid:][::-1], right[::-1])
    split = int((forward + backward[::-1]).argmax())
    yield from _iter_lcs_matches(indices[:mid], left[:mid], right[:split])
    yield from _iter_lcs_matches(indices[mid:], left[mid:], right[split:])


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the LCS length of ``left`` and each prefix of ``right``.

    Only pairs of matching lines are visited (Hunt and Szymanski, 1977), and these are sparse even in long pages.
    """
    sort_order = np.argsort(right, kind="stable")
    starts, stops = (
        np.searchsorted(right, left, side, sorter=sort_order)
        for side in ("left", "right")
    )
    # The smallest index in ``right`` at which a common subsequence of each length can end.
    thresholds = np.full(len(right), len(right))
    for i in np.flatnonzero(starts < stops):
        matches = sort_order[starts[i] : stops[i]]
        np.minimum.at(thresholds, thresholds.searchsorted(matches), matches)
    return thresholds.searchsorted(np.arange(len(right) + 1))
