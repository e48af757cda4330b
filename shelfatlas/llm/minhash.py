"""Word shingling and MinHash signatures, using one-permutation hashing with optimal densification."""

from hashlib import sha256

import numpy as np
from xxhash import xxh3_64_intdigest

from shelfatlas.llm.batches import run_start_mask, mix_hashes, window_hashes


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return distinct ASCII-lowercased ``width``-word shingles. Shorter text yields one; blank text yields none."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the 64-bit hashes of the text's :func:`shingles`, in ascending order."""
    return _hash_word_shingles(text.lower().split(), width)


def _hash_word_shingles(words: list[bytes], width: int) -> np.ndarray:
    hashes = np.sort(
        window_hashes(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64),
            min(width, len(words)),
        )
    )
    return hashes[run_start_mask(hashes)]


class MinHasher:
    """Computes signatures of ``n_bands * band_rows`` values, whose match rate estimates Jaccard similarity.

    Each shingle is hashed once. The hash space is split into bins, and each bin takes its minimum hash. An empty
    bin probes the others in its own random order and copies the first non-empty bin's value (Shrivastava, 2017).
    """

    def __init__(self, width: int, n_bands: int, band_rows: int):
        self._width, self._band_rows = width, band_rows
        n_bins = n_bands * band_rows
        self._bin_starts = np.array(
            [(bin_index << 64) // n_bins for bin_index in range(n_bins)], np.uint64
        )
        # _attempt[i, j] is the position of bin j in the probe sequence of bin i.
        probe_hashes = mix_hashes(
            mix_hashes(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        ).reshape(n_bins, n_bins)
        self._attempt = probe_hashes.argsort(axis=1).astype(np.uint16)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of ``hashes``, which must be non-empty and sorted in ascending order."""
        min_indices = np.searchsorted(hashes, self._bin_starts)
        is_empty = min_indices == np.append(min_indices[1:], len(hashes))
        nonempty_bins = np.flatnonzero(~is_empty)
        min_indices[is_empty] = min_indices[
            nonempty_bins[self._attempt[is_empty][:, nonempty_bins].argmin(axis=1)]
        ]
        return hashes[min_indices]

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle count, SHA-256 of the words and LSH bucket per band, or ``(0, None, None)`` if blank."""
        words = text.lower().split()
        if not words:
            return 0, None, None
        hashes = _hash_word_shingles(words, self._width)
        band_hashes = window_hashes(
            self.signature(hashes) + self._bin_starts, self._band_rows
        )[:: self._band_rows]
        return (
            len(hashes),
            sha256(b" ".join(words)).digest(),
            band_hashes.astype(np.int64),
        )
