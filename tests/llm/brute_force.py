"""Brute-force reference implementations shared by the operator tests."""

from collections.abc import Callable, Sequence


def find_min_reachable_ids(ids: Sequence, has_edge: Callable[[int, int], bool]) -> list:
    """Return the minimum non-null ID in each row's connected component, checking row indices pairwise for edges."""
    labels, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                candidate for candidate in unvisited if has_edge(node, candidate)
            }
            unvisited -= neighbors
            component += neighbors
        for node in component:
            labels[node] = min(
                (ids[member] for member in component if ids[member] is not None),
                default=None,
            )
    return labels
