"""Vectorized text processing in Python workers, using contiguous Arrow byte buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of times as much memory as the input slice.
SLICE_BYTES = 2**20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ASCII_LOWER = bytes(range(256)).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``slice_bytes`` bytes of ``column`` each, in row order. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns in ``result_schema``, computed by applying ``func`` to each slice of it."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(result_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *func(batch[column])],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, schema)


def map_to_struct(
    column: Column, func: Callable[[pa.Array], Sequence], result_schema: str
) -> Column:
    """Apply ``func`` to each slice of ``column`` and return a struct column with ``result_schema``.

    Unlike ``map_column``, this never sends the other columns to Python, so they can have any size and type.
    """
    schema = StructType.fromDDL(result_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(values: pa.Array) -> pa.Array:
        batches = slice_batches(pa.table({"value": values}).to_batches(), "value")
        results = [
            pa.record_batch(list(func(batch["value"])), schema=arrow_schema)
            for batch in batches
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark as nondeterministic so Spark doesn't inline the UDF at every field reference in a downstream filter.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(column)


def map_rows(
    df: DataFrame,
    large_column: str,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, holding only one slice of ``large_column`` at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, large_column)
            for row in zip(*batch.to_pydict().values())
        )
        for chunk in chunk_rows_by_size(func(rows), SLICE_BYTES):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def chunk_rows_by_size(
    rows: Iterable[tuple], target_size: int
) -> Iterator[list[tuple]]:
    """Yield chunks of rows in order, flushing each once its string and bytes values reach ``target_size``."""
    chunk, chunk_size = [], 0
    for row in rows:
        chunk.append(row)
        chunk_size += len(row) + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def packed(
    items: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack the items between consecutive offsets into one Arrow value each. Inverse of ``to_bytes_and_offsets``."""
    byte_offsets = pa.array(offsets * items.itemsize, pa.int32())
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(items)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """A batch of texts split into words, with ASCII letters lowercased.

    Word i is ``letters[offsets[i]:offsets[i + 1]]`` and starts at byte ``starts[i]`` of the concatenated input.
    Text t contains the words from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    letters: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        return packed(self.letters, self.offsets, pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of its 8-byte blocks, each mixed with its position."""
        n_blocks = (np.diff(self.offsets) + 7) >> 3
        first_block = np.cumsum(n_blocks) - n_blocks
        block_starts = np.repeat(
            self.offsets[:-1] - 8 * first_block, n_blocks
        ) + np.arange(0, 8 * n_blocks.sum(), 8)
        remaining_bytes = (np.repeat(self.offsets[1:], n_blocks) - block_starts).view(
            np.uint64
        )
        uint64_view = np.ndarray(
            len(self.letters),
            "<u8",
            np.append(self.letters, np.zeros(8, np.uint8)),
            strides=1,
        )
        blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(blocks + remaining_bytes * GOLDEN_GAMMA), first_block
        )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split each text into words on the given ASCII separators."""
    data, text_offsets = to_bytes_and_offsets(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return TokenizedTexts(
        letters=np.frombuffer(raw.translate(_ASCII_LOWER, delete=separators), np.uint8),
        offsets=np.append(0, np.cumsum(ends - starts + 1)),
        starts=starts,
        bounds=np.searchsorted(starts, text_offsets),
    )
