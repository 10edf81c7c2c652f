"""Tree index for Hamming distance search over 64-bit fingerprints in Gray code order.

Adjacent fingerprints in Gray code order share many bits. Each node covers a contiguous range and
stores the bits common to that range that no ancestor already stores. A search accumulates the
distance as it descends and prunes a subtree once the limit is exceeded. See Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4

# Maximum number of (query, node) pairs expanded at once.
_FRONTIER_SIZE = 1 << 15


class Level(NamedTuple):
    """The bit mask and bit values of each node in one tree level."""

    mask: np.ndarray
    pattern: np.ndarray


class GrayIndex:
    """Tree index over a non-empty array of unsigned fingerprints sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        all_set = any_set = fingerprints
        self.levels: list[Level] = []
        while len(all_set) > 1:
            common_mask = ~(all_set ^ any_set)
            pattern = all_set
            group_starts = np.arange(0, len(all_set), FAN_OUT)
            all_set = np.bitwise_and.reduceat(all_set, group_starts)
            any_set = np.bitwise_or.reduceat(any_set, group_starts)
            node_mask = (
                common_mask & np.repeat(all_set ^ any_set, FAN_OUT)[: len(common_mask)]
            )
            self.levels.append(Level(node_mask, pattern & node_mask))
        self.levels.append(Level(~(all_set ^ any_set), all_set))

    def search(
        self,
        queries: np.ndarray,
        max_distance: int,
        match_mask: int,
        upper_bounds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as size-bounded batches of (query positions, index positions).

        A match differs from its query in at most `max_distance` bits, none of them in `match_mask`,
        and has an index position strictly less than the query's entry in `upper_bounds`.
        """
        root_nodes = np.zeros(len(queries), np.int64)
        stack = [
            (
                len(self.levels) - 1,
                np.arange(len(queries)),
                root_nodes,
                root_nodes.astype("u1"),
            )
        ]
        while stack:
            height, query_idx, node_idx, distance = stack.pop()
            mask, pattern = (
                values.take(node_idx, mode="clip") for values in self.levels[height]
            )
            diff_bits = (queries[query_idx] ^ pattern) & mask
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (
                diff_bits & np.uint64(match_mask) == 0
            )
            active = np.flatnonzero(
                is_candidate & (node_idx * FAN_OUT**height < upper_bounds[query_idx])
            )
            if height == 0:
                yield query_idx[active], node_idx[active]
                continue
            for start in range(0, len(active), _FRONTIER_SIZE):
                batch = active[start : start + _FRONTIER_SIZE]
                children = (
                    node_idx[batch, None] * FAN_OUT + np.arange(FAN_OUT)
                ).ravel()
                parents = batch.repeat(FAN_OUT)
                stack.append(
                    (height - 1, query_idx[parents], children, distance[parents])
                )
