"""Executor-side steps of the repeat search: compute anchors, search each shard, and merge results across shards."""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skerry.llm.batches import (
    Batches,
    rolling_hashes,
    run_bounds,
    sizes_to_offsets,
    rebatch_by_key,
)
from skerry.llm.suffix_arrays import (
    SortedWindows,
    build_lcp_array,
    merge_windows,
    build_suffix_array,
)

# Long texts are processed in slices of this many windows.
SLICE_WINDOWS = 2**18
MERGE_BATCH_SIZE = 2**13
# Sentinel excerpt ID for a window already known to repeat. It is shuffled only so that other shards can match it.
RESOLVED = -1

SPAN_TYPE = pa.struct(
    [("excerpt", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
)
# A row holds either final spans or sorted windows to merge with other rows that share its merge key (`meeting`), a hash
# of anchor, part and salt. If that key is salted, the union is merged again under the unsalted key (`last_meeting`).
FINDING_SCHEMA = pa.schema(
    [
        ("meeting", pa.int64()),
        ("last_meeting", pa.int64()),
        ("window", pa.int32()),
        ("data", pa.binary()),
        ("suffixes", pa.list_(pa.int32())),
        ("excerpts", pa.list_(pa.int64())),
        ("shifts", pa.list_(pa.int32())),
        ("spans", pa.list_(SPAN_TYPE)),
    ]
)


def _find_anchor_runs(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slice's anchors, the bounds of their window runs, and whether each anchor recurs within its run."""
    anchor_bytes = (window + 1) // 2
    n_candidates = window - anchor_bytes + 1
    hashes = rolling_hashes(data, anchor_bytes).view(np.int64)
    min_hashes, covered = hashes, 1
    while step := min(covered, n_candidates - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    bounds = run_bounds(min_hashes)
    recurs = hashes[n_candidates - 1 :] == min_hashes
    recurs[bounds[:-1]] = False
    return min_hashes[bounds[:-1]], bounds, np.logical_or.reduceat(recurs, bounds[:-1])


def anchor_runs(batch: pa.RecordBatch, window: int) -> Batches:
    """Yield each text's ``runs``: consecutive windows from ``first`` to ``end`` (exclusive) that share an ``anchor``.

    A window's anchor is its minimizer, the minimum hash over its half-length substrings, so equal windows have equal
    anchors.
    """
    row_indices, slices = [], []
    for row_index, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
        data = np.frombuffer(text, np.uint8)
        for start in range(0, len(data) - window + 1, SLICE_WINDOWS):
            anchors, bounds, recurs = _find_anchor_runs(
                data[start : start + SLICE_WINDOWS + window - 1], window
            )
            bounds = (bounds + start).astype(np.int32)
            row_indices.append(row_index)
            slices.append((anchors, bounds[:-1], bounds[1:], recurs))
    if row_indices:
        columns = map(np.concatenate, zip(*slices, strict=True))
        runs = pa.StructArray.from_arrays(
            list(columns), ["anchor", "first", "end", "recurs"]
        )
        offsets = sizes_to_offsets([len(anchors) for anchors, *_ in slices])
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "runs": pa.ListArray.from_arrays(offsets, runs),
            }
        )


def _build_findings_batch(**columns: pa.Array | np.ndarray | list) -> pa.RecordBatch:
    n_rows = len(columns["meeting"])
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(n_rows)) for name in FINDING_SCHEMA.names}
    ).cast(FINDING_SCHEMA)


def _merge_adjacent_windows(
    group_ids: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds, starts and ends of runs of overlapping or adjacent windows, sorted by group and start."""
    bounds = run_bounds(group_ids, np.cumsum(np.diff(starts, prepend=0) > window))
    return bounds, starts[bounds[:-1]], starts[bounds[1:] - 1] + window


class _Windows(NamedTuple):
    """Fixed-length windows at offsets ``places`` in a buffer, each with its excerpt ID and start in the source text."""

    data: np.ndarray
    window: int
    places: np.ndarray
    excerpts: np.ndarray
    starts: np.ndarray

    def take(self, indices: np.ndarray) -> "_Windows":
        return self._replace(
            places=self.places[indices],
            excerpts=self.excerpts[indices],
            starts=self.starts[indices],
        )

    def spans(self) -> pa.RecordBatch:
        """Return one row per contiguous span covered by the windows, which must be sorted by excerpt and start."""
        bounds, starts, ends = _merge_adjacent_windows(
            self.excerpts, self.starts, self.window
        )
        excerpts = self.excerpts[bounds[:-1]]
        spans = pa.StructArray.from_arrays([excerpts, starts, ends], SPAN_TYPE.names)
        span_lists = pa.ListArray.from_arrays(np.arange(len(bounds)), spans)
        return _build_findings_batch(
            meeting=excerpts,
            window=np.full(len(excerpts), self.window),
            spans=span_lists,
        )

    def packed(
        self, row_bounds: np.ndarray, merge_keys: np.ndarray, final_keys: np.ndarray
    ) -> pa.RecordBatch:
        """Pack the windows between each pair of consecutive bounds into one row.

        A row holds the covered bytes, each window's offset in them, and the excerpt IDs and shifts that map those
        offsets back to the source texts.
        """
        row_ids = np.repeat(np.arange(len(row_bounds) - 1), np.diff(row_bounds))
        sort_order = np.argsort(row_ids << 32 | self.places)
        bounds, starts, ends = _merge_adjacent_windows(
            row_ids, self.places[sort_order], self.window
        )
        offsets = sizes_to_offsets(ends - starts)
        row_offsets = offsets[np.searchsorted(bounds, row_bounds)]
        suffixes = np.empty(len(sort_order), np.int64)
        suffixes[sort_order] = self.places[sort_order] + np.repeat(
            offsets[:-1] - starts, np.diff(bounds)
        )
        suffixes -= row_offsets[row_ids]
        data = b"".join(
            map(self.data.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        )
        list_columns = {
            "suffixes": suffixes,
            "excerpts": self.excerpts,
            "shifts": self.starts - suffixes,
        }
        return _build_findings_batch(
            meeting=merge_keys[row_bounds[:-1]],
            last_meeting=final_keys[row_bounds[:-1]],
            window=np.full(len(row_bounds) - 1, self.window),
            data=[data[start:end] for start, end in pairwise(row_offsets.tolist())],
            **{
                name: pa.ListArray.from_arrays(row_bounds, values)
                for name, values in list_columns.items()
            },
        )


class Shard:
    """Deduplicated, concatenated excerpts with a single suffix array shared by all window lengths.

    Windows start only in the first ``n_starts`` bytes of an excerpt. The remaining bytes may overlap the next excerpt
    of the same text.
    """

    def __init__(
        self, excerpts: list[dict], cross_shard_runs: pa.StructArray, max_window: int
    ):
        content_key = itemgetter("data", "n_starts")
        copy_counts = Counter(
            content_key(excerpt)
            for excerpt in excerpts
            for _ in range(1 + excerpt["repeated_row"])
        )
        distinct = list(
            {content_key(excerpt): excerpt for excerpt in excerpts}.values()
        )
        offsets = sizes_to_offsets([len(excerpt["data"]) for excerpt in distinct])
        self.copied = [
            excerpt for excerpt in excerpts if copy_counts[content_key(excerpt)] > 1
        ]
        self.is_copied = np.array(
            [copy_counts[content_key(excerpt)] > 1 for excerpt in distinct]
        )
        self.ids = np.array([excerpt["excerpt"] for excerpt in distinct])
        self.shifts = (
            np.array([excerpt["start"] for excerpt in distinct]) - offsets[:-1]
        )
        self.owners = np.repeat(
            np.arange(len(distinct), dtype=np.int32), np.diff(offsets)
        )

        self.data = np.frombuffer(
            b"".join(excerpt["data"] for excerpt in distinct), np.uint8
        )
        self.order = build_suffix_array(self.data)
        self.common = build_lcp_array(self.data, self.order, max_window)
        remaining_bytes = np.zeros(len(self.data), np.int32)
        for offset, (data, n_starts) in zip(offsets, map(content_key, distinct)):
            remaining_bytes[offset : offset + n_starts] = len(data) - np.arange(
                n_starts
            )
        self.room = remaining_bytes[self.order]

        self.crossing = {
            field.name: cross_shard_runs.field(field.name).to_numpy()
            for field in cross_shard_runs.type
        }
        self.run_at, shift_by_id = np.full(len(self.data), -1, np.int32), dict(
            zip(self.ids, self.shifts, strict=True)
        )
        for run_index, (excerpt, first, end) in enumerate(
            zip(*itemgetter("excerpt", "first", "end")(self.crossing))
        ):
            if excerpt in shift_by_id:
                self.run_at[
                    first - shift_by_id[excerpt] : end - shift_by_id[excerpt]
                ] = run_index

    def _windows(self, window: int, positions: np.ndarray) -> _Windows:
        excerpt_indices = self.owners[positions]
        return _Windows(
            self.data,
            window,
            positions,
            self.ids[excerpt_indices],
            positions + self.shifts[excerpt_indices],
        )

    def findings(self, window: int) -> Batches:
        """Yield the spans repeated within the shard, then its suffix array filtered to cross-shard candidates."""
        fits = self.room >= window
        suffixes = self.order[fits]
        bounds = run_bounds(np.cumsum(self.common < window, dtype=np.int32)[fits])
        is_repeated = np.zeros(len(self.data), bool)
        is_repeated[suffixes] = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
        yield self._windows(window, np.flatnonzero(is_repeated)).spans()
        duplicate_spans = [
            {
                **excerpt,
                "end": excerpt["start"]
                + min(len(excerpt["data"]), excerpt["n_starts"] + window - 1),
            }
            for excerpt in self.copied
            if len(excerpt["data"]) >= window
        ]
        yield _build_findings_batch(
            meeting=self.ids[:1],
            window=[window],
            spans=pa.array([duplicate_spans], pa.list_(SPAN_TYPE)),
        )

        positions = suffixes[bounds[:-1]]
        windows = self._windows(window, positions[self.run_at[positions] >= 0])
        windows.excerpts[
            is_repeated[windows.places] | self.is_copied[self.owners[windows.places]]
        ] = RESOLVED
        merge_keys, final_keys = self._meetings(windows)
        key_order = np.argsort(merge_keys, kind="stable")
        yield windows.take(key_order).packed(
            run_bounds(merge_keys[key_order]),
            merge_keys[key_order],
            final_keys[key_order],
        )

    def _meetings(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the salted and the final, unsalted merge key of each window.

        Equal windows get the same final key. Collisions are harmless because windows are compared byte by byte.
        """
        run_indices = self.run_at[windows.places]
        anchors, part_counts, salts = (
            self.crossing[name][run_indices] for name in ("anchor", "parts", "salt")
        )
        final_keys = anchors + (windows.window << 32)
        if (part_counts > 1).any():
            hashes = rolling_hashes(self.data, windows.window)[windows.places]
            final_keys += (hashes >> 32).view(np.int64) % part_counts
        return final_keys + (salts << 44), final_keys


def search_shards(batches: Batches, windows: Sequence[int]) -> Batches:
    """Yield the findings of each shard for each window length."""
    for batch in batches:
        for row_index, excerpts in enumerate(batch["excerpts"]):
            excerpts_by_id = {
                excerpt["excerpt"]: excerpt for excerpt in excerpts.as_py()
            }
            shard = Shard(
                list(excerpts_by_id.values()),
                batch["crossing"].slice(row_index, 1).flatten(),
                max(windows),
            )
            for window in windows:
                yield from shard.findings(window)


def _merge(rows: pa.RecordBatch, window: int) -> Batches:
    """Yield the spans shared by rows with the same merge key, then the unions that need a second merge level.

    The first rows of all keys form one sorted list, the second rows another, and so on, so all keys merge at once.
    """
    suffixes, excerpts, shifts = (
        rows[name].flatten().to_numpy() for name in ("suffixes", "excerpts", "shifts")
    )
    merge_keys = rows["meeting"].to_numpy()
    final_keys = rows["last_meeting"].to_numpy()
    row_ids = np.repeat(np.arange(len(rows)), rows["suffixes"].value_lengths())
    texts = rows["data"].to_pylist()
    positions = suffixes + sizes_to_offsets(list(map(len, texts)))[row_ids]
    windows = _Windows(
        np.frombuffer(b"".join(texts), np.uint8),
        window,
        positions,
        excerpts.copy(),
        suffixes + shifts,
    )
    bounds = run_bounds(merge_keys, final_keys)
    first_row = np.repeat(bounds[:-1], np.diff(bounds))[row_ids]
    layer_order = np.argsort(row_ids - first_row, kind="stable")
    union, shared = merge_windows(
        SortedWindows.of_groups(
            windows.data, positions[layer], window, first_row[layer], layer
        )
        for layer in np.split(
            layer_order, run_bounds((row_ids - first_row)[layer_order])[1:-1]
        )
    )
    new_repeats = shared[excerpts[shared] != RESOLVED]
    yield windows.take(
        new_repeats[np.lexsort((windows.starts[new_repeats], excerpts[new_repeats]))]
    ).spans()
    windows.excerpts[shared] = RESOLVED
    pending = union.tags[(merge_keys != final_keys)[row_ids[union.tags]]]
    if len(pending):
        next_keys = final_keys[row_ids[pending]]
        yield windows.take(pending).packed(
            run_bounds(first_row[pending]), next_keys, next_keys
        )


def merge_shards(batches: Batches) -> Batches:
    """Run one level of the cross-shard merge on findings sorted by merge key. Only spans remain after two levels."""
    for batch in rebatch_by_key(batches, "meeting"):
        yield batch.filter(batch["spans"].is_valid())
        for window in np.unique(batch["window"]).tolist():
            rows = batch.filter(
                pc.and_(pc.equal(batch["window"], window), batch["spans"].is_null())
            )
            bounds = run_bounds(rows["meeting"].to_numpy())
            group_offsets = sizes_to_offsets(
                rows["suffixes"].value_lengths().to_numpy()
            )[bounds[:-1]]
            for start, end in pairwise(
                bounds[run_bounds(group_offsets // MERGE_BATCH_SIZE)]
            ):
                yield from _merge(rows.slice(start, end - start), window)
