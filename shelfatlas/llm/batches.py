"""Utilities for processing text in Python as Arrow batches, and array helpers shared by the operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfatlas.functions.columns import ColumnOrName, as_column

_SLICE_ROWS = 256

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd and diffuses every input bit into the high bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode the text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def iter_batch_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield small slices of each batch to avoid materializing a whole batch as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def map_values(
    values: Column, mapper_factory: Callable[[], Callable], return_type: str
) -> Column:
    """Map each value with an Arrow UDF. ``mapper_factory`` runs once per task and its mapper runs once per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch_slice in iter_batch_slices(batches):
            yield pa.array(
                [mapper(value) for value in batch_slice.to_pylist()], arrow_type
            )

    # Mark the UDF nondeterministic so Catalyst does not inline it into every downstream expression that uses it.
    return apply.asNondeterministic()(values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    hashes = hashes * _GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    return hashes


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in log2(width) passes. The combined subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    return mix_hashes(
        reduce_windows(
            values.astype(np.uint64),
            width,
            lambda left, right: mix_hashes(left) + right,
        )
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and its offsets (each value's start, plus the final end)."""
    values = values.cast(pa.large_binary()).combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
