"""Apply vectorized functions to a text column in size-bounded slices."""

from __future__ import annotations

import typing
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2**19
SLICE_ROWS = 512
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless a limit is already configured."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(8 * SLICE_BYTES))
    return df


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `limit`; oversized elements get their own slice."""
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        max_offset = end_offsets[start] - sizes[start] + limit
        stop = max(
            int(np.searchsorted(end_offsets, max_offset, side="right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of at most `max_bytes`. A minimum size per text also caps the row count."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), SLICE_BYTES // SLICE_ROWS)
    return bounded_slices(sizes, max_bytes)


def map_text_batches(
    texts: Column,
    make_transform: Callable[[], TextFunction],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Transform `texts` slice by slice in an Arrow UDF, calling `make_transform` once per task."""

    # Spark infers the UDF type from these hints and only recognizes `typing.Iterator`.
    def apply(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for batch_slice in text_slices(batch, max_bytes):
                yield transform(batch[batch_slice])

    return arrow_udf(apply, return_type)(texts)


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the given fields of a struct from `map_text_batches` as top-level columns."""
    return limit_arrow_batch_size(df).withColumns(
        {field: struct_col[field] for field in fields}
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + count)` into parallel range index and value arrays."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) + (starts - np.cumsum(counts) + counts)[index]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given element offsets into a binary array without copying it."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
