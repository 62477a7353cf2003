"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def area_under_roc(scores_and_labels: Sequence[tuple[float, bool]]) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs, counting ties as one half."""
    positives = [score for score, is_positive in scores_and_labels if is_positive]
    negatives = [score for score, is_positive in scores_and_labels if not is_positive]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)
