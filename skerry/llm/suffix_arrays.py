"""Suffix array construction for a text shard, and merging of sorted windows across shards."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
INDEX_BITS = 21
MAX_BYTES = 2**INDEX_BITS - 1
INITIAL_DEPTH = 5
LANE_LENGTH = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that share their first
    ``depth`` bytes form a group. Each pass sorts a group by the rank of the suffix ``depth`` bytes ahead, doubling the
    depth. Singleton groups are already sorted and are skipped in later passes.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard may have {MAX_BYTES} bytes, but this one has {size}")
    digits = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for i in range(INITIAL_DEPTH):
        keys = keys * 257 + digits[i : i + size]
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    slots = np.arange(size)
    suffixes = np.arange(size)
    depth = INITIAL_DEPTH
    while len(slots):
        keys = keys << INDEX_BITS | suffixes
        keys.sort()
        suffixes = keys & MAX_BYTES
        keys = keys >> INDEX_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        suffix_array[slots], ranks[suffixes] = suffixes, group_ranks
        unsorted = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << INDEX_BITS | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``limit`` bytes.

    As in Kasai et al. (2001), suffixes are visited in text order, and each comparison resumes from the previous LCP
    minus one. The text is split into lanes that are processed in lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    words = np.ndarray(
        size + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    matched = np.zeros(-(-size // LANE_LENGTH), np.int64)
    for step in range(min(LANE_LENGTH, size)):
        starts = np.arange(step, size, LANE_LENGTH)
        prev_starts = predecessors[starts]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        matched = np.clip(matched[: len(starts)] - 1, 0, max_lcp)
        lanes = np.flatnonzero(matched < max_lcp)
        while len(lanes):
            diff_bits = (
                words[starts[lanes] + matched[lanes]]
                ^ words[prev_starts[lanes] + matched[lanes]]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            matched[lanes] = np.minimum(matched[lanes] + equal_bytes, max_lcp[lanes])
            lanes = lanes[(diff_bits == 0) & (matched[lanes] < max_lcp[lanes])]
        lcp[starts] = matched
    return lcp[suffix_array]


class SortedWindows(NamedTuple):
    """Distinct fixed-length byte strings in ascending order, each tagged with its source."""

    windows: np.ndarray
    tags: np.ndarray

    @classmethod
    def of_groups(
        cls,
        data: np.ndarray,
        starts: np.ndarray,
        window: int,
        group_ids: np.ndarray,
        tags: np.ndarray,
    ) -> "SortedWindows":
        """Extract the windows at ``starts``, each prefixed with its group ID so that one list can hold many groups."""
        keys = np.empty(len(starts), [("group", ">u4"), ("bytes", f"V{window}")])
        keys["group"], keys["bytes"] = (
            group_ids,
            np.ndarray(len(data) - window + 1, f"V{window}", data, strides=1)[starts],
        )
        return cls(keys.view(f"V{keys.itemsize}"), tags)

    def merge(self, other: "SortedWindows") -> tuple["SortedWindows", np.ndarray]:
        """Merge with ``other`` by binary search, returning the union and the tags of windows present in both."""
        indices = np.searchsorted(self.windows, other.windows)
        is_dup = (
            self.windows[np.minimum(indices, len(self.windows) - 1)] == other.windows
        )
        union = (
            np.insert(left, indices[~is_dup], right[~is_dup], axis=0)
            for left, right in zip(self, other, strict=True)
        )
        return SortedWindows(*union), np.concatenate(
            [self.tags[indices[is_dup]], other.tags[is_dup]]
        )


def merge_windows(
    window_lists: Iterable[SortedWindows],
) -> tuple[SortedWindows, np.ndarray]:
    """Return the union of one or more window lists and the tags of windows that occur in multiple lists.

    Lists of similar size are merged first, so at most twice the number of distinct windows is held in memory.
    """
    stack: list[SortedWindows] = []
    duplicate_tags: list[np.ndarray] = []

    def merge_top() -> None:
        top = stack.pop()
        stack[-1], tags = stack[-1].merge(top)
        duplicate_tags.append(tags)

    for windows in window_lists:
        stack.append(windows)
        while len(stack) > 1 and len(stack[-2].tags) <= 2 * len(stack[-1].tags):
            merge_top()
    while len(stack) > 1:
        merge_top()
    return stack[0], np.concatenate([stack[0].tags[:0], *duplicate_tags])
