"""A z-fast trie over a batch of paths, each represented by its prefix hashes.

The trie is compacted: only path ends and branching points are nodes. A node covers the depths between its parent's and
its own, and is indexed by its *handle*: its prefix at the depth in that range with the most trailing zero bits. A
binary search that always probes such depths therefore finds a path's exit node in a logarithmic number of lookups.
See Belazzougui, Boldi and Vigna, "Dynamic Z-Fast Tries" (2010).
"""

from itertools import repeat
from typing import NamedTuple

import numpy as np

from skerry.llm.batches import run_bounds, sizes_to_offsets

NONE = -1


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the 2-fattest number in ``(low, high]``, i.e. the one with the most trailing zero bits."""
    trailing_zeros = np.frexp(low ^ high)[1] - 1
    return high >> trailing_zeros << trailing_zeros


class Expansion(NamedTuple):
    """Uncompacted trie: each distinct prefix's ``parent``, ``depth`` and sample ``path``, plus each path's end node."""

    parent: np.ndarray
    depth: np.ndarray
    path: np.ndarray
    ends: np.ndarray


class ZFastTrie:
    """A compacted trie built from prefix hashes.

    ``prefix_hashes[starts[p] + d]`` is the hash of the first ``d`` symbols of path ``p``, for ``d`` from 0 to the path
    length. Paths whose hashes differ at depth 0 get separate roots. A new trie contains only the roots.
    """

    def __init__(self, prefix_hashes: np.ndarray, starts: np.ndarray):
        self._prefixes = prefix_hashes
        self._starts = starts
        self._lengths = np.diff(starts) - 1
        _, self.path, self._roots = np.unique(
            prefix_hashes[starts[:-1]], return_index=True, return_inverse=True
        )
        self.depth, self.parent = np.zeros_like(self.path), np.full_like(
            self.path, NONE
        )
        self.ends = np.full_like(self._lengths, NONE)
        self._by_handle: dict[bytes, int] = {}
        self._by_first_step: dict[bytes, int] = {}

    def _prefix(self, paths: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return self._prefixes[self._starts[paths] + depths]

    def _look_up(
        self, table: dict[bytes, int], paths: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        return np.fromiter(
            map(table.get, self._prefix(paths, depths).tolist(), repeat(NONE)), np.int64
        )

    def _register(self, nodes: np.ndarray) -> None:
        """Index nodes in both hash tables. The segments of a split edge inherit its keys, so no entry goes stale."""
        parent_depths = self.depth[self.parent[nodes]]
        for table, depths in (
            (self._by_handle, two_fattest(parent_depths, self.depth[nodes])),
            (self._by_first_step, parent_depths + 1),
        ):
            table.update(
                zip(
                    self._prefix(self.path[nodes], depths).tolist(),
                    nodes.tolist(),
                    strict=True,
                )
            )

    def _add(
        self, paths: np.ndarray, depths: np.ndarray, parents: np.ndarray
    ) -> np.ndarray:
        nodes = len(self.path) + np.arange(len(paths))
        self.path, self.depth = np.append(self.path, paths), np.append(
            self.depth, depths
        )
        self.parent = np.append(self.parent, parents)
        self._register(nodes)
        return nodes

    def _shared_depth(self, paths: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        low = np.zeros_like(paths)
        high = np.minimum(self._lengths[paths], self.depth[nodes])
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_match = self._prefix(paths, mid) == self._prefix(self.path[nodes], mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def exits(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's exit node, on whose incoming edge it diverges or ends, and their common prefix length.

        Fat binary search finds the deepest node whose handle is a prefix of the path. The exit node is that node or
        one of its children.
        """
        nodes = self._roots[paths]
        low = np.zeros_like(paths)
        high = self._lengths[paths]
        while len(active := np.flatnonzero(low < high)):
            probe_depths = two_fattest(low[active], high[active])
            found = self._look_up(self._by_handle, paths[active], probe_depths)
            hit = found != NONE
            nodes[active[hit]], low[active[hit]] = found[hit], self.depth[found[hit]]
            high[active[~hit]] = probe_depths[~hit] - 1
        longer = np.flatnonzero(self._lengths[paths] > self.depth[nodes])
        children = self._look_up(
            self._by_first_step, paths[longer], self.depth[nodes[longer]] + 1
        )
        nodes[longer] = np.where(children == NONE, nodes[longer], children)
        return nodes, self._shared_depth(paths, nodes)

    def _cut_edges(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Split each node's incoming edge by inserting a node at the given depth. An edge may be split many times."""
        splits, inverse = np.unique(
            np.column_stack([nodes, depths]), axis=0, return_inverse=True
        )
        children = splits[:, 0]
        bounds = run_bounds(splits[:, 0])
        unique_children = children[bounds[:-1]]
        parents = len(self.path) + np.arange(len(splits)) - 1
        parents[bounds[:-1]] = self.parent[unique_children]
        new_nodes = self._add(self.path[children], splits[:, 1], parents)
        self.parent[unique_children] = new_nodes[bounds[1:] - 1]
        self._register(unique_children)
        return new_nodes[inverse.ravel()]

    def _insert_batch(self, paths: np.ndarray) -> np.ndarray:
        """Insert paths at their exit nodes in one pass and return the deferred paths.

        If several paths would create the same new edge, only the first is inserted.
        """
        nodes, lcp = self.exits(paths)
        if (needs_split := lcp < self.depth[nodes]).any():
            nodes[needs_split] = self._cut_edges(nodes[needs_split], lcp[needs_split])
        is_complete = lcp == self._lengths[paths]
        self.ends[paths[is_complete]] = nodes[is_complete]
        paths = paths[~is_complete]
        nodes = nodes[~is_complete]
        lcp = lcp[~is_complete]
        _, first = np.unique(self._prefix(paths, lcp + 1), return_index=True)
        self.ends[paths[first]] = self._add(
            paths[first], self._lengths[paths[first]], nodes[first]
        )
        return np.delete(paths, first)

    def insert(self, paths: np.ndarray) -> None:
        """Insert paths in batches. Ordering them by hash keeps the number of batches logarithmic."""
        pending = paths[np.argsort(self._prefix(paths, self._lengths[paths]))]
        while len(pending):
            pending = self._insert_batch(pending)

    def expand(self) -> Expansion:
        """Return the uncompacted trie, with every edge expanded into a chain of nodes."""
        is_root = self.parent == NONE
        parent_depths = np.where(is_root, -1, self.depth[self.parent])
        offsets = sizes_to_offsets(self.depth - parent_depths)
        edges = np.repeat(np.arange(len(parent_depths)), self.depth - parent_depths)
        node_ids = np.arange(offsets[-1])
        parents = node_ids - 1
        parents[offsets[:-1]] = np.where(is_root, NONE, offsets[self.parent + 1] - 1)
        depths = node_ids - offsets[edges] + parent_depths[edges] + 1
        return Expansion(parents, depths, self.path[edges], offsets[self.ends + 1] - 1)
