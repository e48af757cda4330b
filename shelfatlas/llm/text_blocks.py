"""A block of documents stored as one byte array, with anchors (minimizers) for its sliding windows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfatlas.llm.batches import (
    flatten,
    reduce_windows,
    run_start_mask,
    mix_hashes,
    window_hashes,
)

# Hashing a chunk of this size stays within the CPU cache.
_CHUNK_BYTES = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a document that share an anchor."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


class TextBlock:
    """A block's rows (``doc_id``, ``data``), concatenated in deterministic order so offsets match across tasks."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        self.doc_ids = rows["doc_id"]
        self.text, self.bounds = flatten(rows["data"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each byte position. Null ids map to the maximum int64."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.row_at(positions)
        ]

    def runs(self, length: int, anchor_length: int) -> AnchorRuns:
        """Group all windows of ``length`` bytes into runs by anchor, the minimum hash of their shorter substrings."""
        is_boundary = np.zeros(len(self.text) + 1, bool)
        is_boundary[self.bounds] = is_boundary[
            np.maximum(self.bounds - length + 1, 0)
        ] = True
        n_windows = max(0, len(self.text) - length + 1)
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, n_windows, _CHUNK_BYTES):
            hashes = window_hashes(
                self.text[offset : offset + _CHUNK_BYTES + length - 1], anchor_length
            )
            min_hashes = reduce_windows(hashes, length - anchor_length + 1, np.minimum)
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes)
                | is_boundary[offset : offset + len(min_hashes)]
            )
            starts.append(offset + run_starts)
            anchors.append(mix_hashes(min_hashes[run_starts]))
        start = np.concatenate(starts)
        within_doc = start + length <= self.bounds[self.row_at(start) + 1]
        return AnchorRuns(
            start[within_doc],
            np.diff(start, append=n_windows)[within_doc],
            np.concatenate(anchors)[within_doc],
        )

    def cut(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Extract the bytes of each span."""
        # Copy to bytes: PyArrow never releases a memoryview it converts, which would leak every block.
        content = self.text.tobytes()
        return pa.array(
            (content[a:b] for a, b in zip(start.tolist(), end.tolist())), pa.binary()
        )

    def without(self, start: np.ndarray, end: np.ndarray) -> pa.Table:
        """Remove the spans and return each document's original ``n_bytes``, merged ``spans`` and ``kept`` bytes."""
        start, end = np.sort(start), np.sort(end)
        is_span_start = run_start_mask(self.row_at(start)) | (start > np.roll(end, 1))
        start = start[is_span_start]
        end = end[np.roll(is_span_start, -1)]
        row_idx = self.row_at(start)
        span_offsets = np.searchsorted(row_idx, np.arange(len(self.bounds)))
        spans = pa.StructArray.from_arrays(
            [start - self.bounds[row_idx], end - self.bounds[row_idx]], ["start", "end"]
        )

        segment_lengths = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(self.text)
        )
        kept_bytes = self.text[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        kept_offsets = self.bounds - np.append(0, np.cumsum(end - start))[span_offsets]
        buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.bounds),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(
                    pa.large_binary(), len(self.doc_ids), buffers
                ).cast(pa.binary()),
            }
        )
