"""Brute-force reference implementations of the library's optimized algorithms."""

from functools import cache
from statistics import fmean


@cache
def alignment_distance(a: str, b: str) -> int:
    """Compute the optimal string alignment distance from its recursive definition."""
    if not a or not b:
        return len(a + b)
    costs = [
        alignment_distance(a[1:], b) + 1,
        alignment_distance(a, b[1:]) + 1,
        alignment_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(alignment_distance(a[2:], b[2:]) + 1)
    return min(costs)


def pairwise_roc_auc(
    positive_scores: list[float], negative_scores: list[float]
) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    return fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def weighted_f1(pairs: list[tuple[str, str]]) -> float:
    """Compute the support-weighted F1 score of (true, predicted) label pairs."""
    y_true, y_pred = zip(*pairs)
    return fmean(
        2 * pairs.count((label, label)) / (y_true.count(label) + y_pred.count(label))
        for label in y_true
    )
