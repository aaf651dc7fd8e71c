"""Task-local similarity join of ordered, weighted sets using a prefix tree.

Sets with a common prefix share a path, so the overlap between that path and a probe set is computed
once for all of them. All probes traverse the tree together. A subtree is pruned for a probe as soon
as the remaining weight of the probe, or of the subtree's longest set, is too small to reach the
required overlap.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

_MAX_CELLS_PER_TRAVERSAL = 2**22


class OrderedSets(NamedTuple):
    """Weighted sets, stored as set sizes, paths (ascending element ranks) and per-rank weights.

    A set's size may exceed its path's total weight, as paths can omit elements unique to that set.
    """

    sizes: np.ndarray
    paths: list[list[int]]
    weights: np.ndarray


class _Node(NamedTuple):
    edge: np.ndarray
    ending: list[int]
    smallest_size: int
    longest_rest: int
    children: list[_Node]


def find_similar_pairs(
    sets: OrderedSets,
    probe_ids: np.ndarray,
    indexed_ids: np.ndarray,
    percent: int,
    rank_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, indexed set) pairs with a Jaccard similarity of at least ``percent``.

    A pair is reported only if ``rank_mask`` is true for the rank of its first common element.
    """
    tree = _build_tree(sets, indexed_ids)
    batch_size = max(1, _MAX_CELLS_PER_TRAVERSAL // len(sets.weights))
    left, right = [probe_ids[:0]], [probe_ids[:0]]
    for start in range(0, len(probe_ids), batch_size):
        for matches, set_id in _traverse_tree(
            tree, sets, probe_ids[start : start + batch_size], percent, rank_mask
        ):
            left.append(matches)
            right.append(np.full(len(matches), set_id))
    return np.concatenate(left), np.concatenate(right)


def _build_tree(sets: OrderedSets, indexed_ids: np.ndarray) -> list[_Node]:
    """Build a compressed prefix tree and return the root's children.

    Each edge holds all elements up to the next branch or the end of a set.
    """
    set_ids = sorted(indexed_ids.tolist(), key=sets.paths.__getitem__)
    paths = [sets.paths[set_id] for set_id in set_ids]
    sizes = sets.sizes[set_ids].tolist()
    path_weights = [sets.weights[path].sum() for path in paths]
    root_children: list[_Node] = []
    stack = [(root_children, 0, len(paths), 0, 0)]
    while stack:
        siblings, start, stop, depth, parent_weight = stack.pop()
        while start < stop:
            end = bisect_right(
                paths, paths[start][depth], start, stop, key=itemgetter(depth)
            )
            prefix = commonprefix([paths[start], paths[end - 1]])
            edge = np.array(prefix[depth:])
            children_start = bisect_right(paths, prefix, start, end)
            prefix_weight = parent_weight + sets.weights[edge].sum()
            bounds = min(sizes[start:end]), max(path_weights[start:end]) - prefix_weight
            siblings.append(_Node(edge, set_ids[start:children_start], *bounds, []))
            stack.append(
                (siblings[-1].children, children_start, end, len(prefix), prefix_weight)
            )
            start = end
    return root_children


def _traverse_tree(
    tree: list[_Node],
    sets: OrderedSets,
    probe_ids: np.ndarray,
    percent: int,
    rank_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the matching probe IDs and the set ID for each indexed set that is not pruned."""
    probe_weights = np.zeros((len(sets.weights), len(probe_ids)), np.int32)
    for column, probe_id in enumerate(probe_ids):
        path = np.array(sets.paths[probe_id])
        probe_weights[path, column] = sets.weights[path]
    cum_weights = probe_weights.cumsum(axis=0, dtype=np.int32)
    probe_sizes = sets.sizes[probe_ids]

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return 100 * overlap >= percent * (probe_sizes[active] + size - overlap)

    stack = [
        (node, np.arange(len(probe_ids)), np.zeros(len(probe_ids), np.int64))
        for node in tree
    ]
    while stack:
        node, active, parent_overlap = stack.pop()
        edge_weights = probe_weights[node.edge]
        overlap = parent_overlap + edge_weights.sum(axis=0, dtype=np.int32)[active]
        max_remaining = np.minimum(
            cum_weights[-1, active] - cum_weights[node.edge[-1], active],
            node.longest_rest,
        )
        is_candidate = meets_threshold(
            overlap + max_remaining, active, node.smallest_size
        )
        is_first_match = is_candidate & (parent_overlap == 0) & (overlap > 0)
        is_candidate[is_first_match] = rank_mask[
            node.edge[(edge_weights[:, active[is_first_match]] > 0).argmax(axis=0)]
        ]
        active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active):
            for set_id in node.ending:
                yield probe_ids[
                    active[meets_threshold(overlap, active, sets.sizes[set_id])]
                ], set_id
            stack += [(child, active, overlap) for child in node.children]
