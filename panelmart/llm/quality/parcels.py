"""Serialize integer columns into one compressed shuffle payload (a "parcel") per target task.

Shuffling one row per n-gram would take several times the size of the text. A serialized n-gram takes a few
bytes. In memory, every column except the first also uses the smallest unsigned dtype that fits its values.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from panelmart.llm.arrays import offsets_to_row_indices, run_offsets

PARCEL_SCHEMA = "target int, parcel binary"

# A signed 64-bit key column followed by non-negative columns of the same length.
Columns = list[np.ndarray]

_ROWS_PER_BATCH = 1 << 18


def narrowed(column: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits the maximum value."""
    return column.astype(
        np.min_scalar_type(column.max(initial=0)), order="C", copy=False
    )


def serialize_columns(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns. Only the first, which is delta-encoded, may have negative values.

    Each byte plane of a column is compressed separately, because each has its own distribution.
    """
    columns = (
        np.diff(columns[0].astype(np.int64), prepend=0).view(np.uint64),
        *columns[1:],
    )
    columns = list(map(narrowed, columns))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(column.nbytes for column in columns)
    )
    chunks = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def deserialize_columns(payload: bytes) -> Columns:
    """Decode a payload produced by `serialize_columns`."""
    widths = payload[1 : 1 + payload[0]]
    planes = iter(
        np.frombuffer(
            zstandard.decompress(payload[1 + len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
    )
    deltas, *columns = (
        np.stack([next(planes) for _ in range(n)], axis=1).view(f"<u{n}")[:, 0]
        for n in widths
    )
    return [np.cumsum(deltas, dtype=np.uint64).view(np.int64), *columns]


def serialize_by_target(targets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Group rows by target and serialize each group into one payload, preserving row order."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(targets[order])
    payloads = [
        serialize_columns(*(column[order[start:stop]] for column in columns))
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "target": targets[order[offsets[:-1]]].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the deserialized columns of all payloads, coalescing small payloads into larger batches."""
    buffer, n_rows = [], 0
    for payload in (payload for batch in batches for payload in batch["parcel"]):
        buffer.append(deserialize_columns(payload.as_py()))
        if (n_rows := n_rows + len(buffer[-1][0])) >= _ROWS_PER_BATCH:
            table = _concat_tables(buffer)
            buffer = []
            n_rows = 0
            yield table
    if buffer:
        yield _concat_tables(buffer)


def aggregate_by_key(
    tables: Iterable[Columns], n_columns: int, n_keys: int = 1
) -> Columns:
    """Group by the first one or two columns and sum the rest. Memory scales with distinct keys, not row count."""
    buffer = [[np.empty(0, np.int64), *np.empty((n_columns - 1, 0), np.uint8)]]
    for table in tables:
        buffer.append(table)
        if (
            sum(len(chunk[0]) for chunk in buffer[1:])
            > len(buffer[0][0]) + _ROWS_PER_BATCH
        ):
            buffer = [_merge_and_sum(buffer, n_keys)]
    return _merge_and_sum(buffer, n_keys)


def argsort_by_keys(
    primary: np.ndarray, secondary: np.ndarray | None = None
) -> np.ndarray:
    """Argsort by a primary key and an optional secondary key of at most 32 bits. Faster than `np.lexsort`."""
    order = np.argsort(primary)
    return (
        order
        if secondary is None
        else order[
            np.argsort(
                offsets_to_row_indices(run_offsets(primary[order])) << 32
                | secondary[order]
            )
        ]
    )


def _concat_tables(tables: list[Columns]) -> Columns:
    return [np.concatenate(chunks) for chunks in zip(*tables)]


def _merge_and_sum(tables: list[Columns], n_keys: int) -> Columns:
    """Return the distinct keys in ascending order and their sums. Columns are upcast to 64 bits one at a time."""
    columns = map(np.concatenate, zip(*tables))
    keys = [next(columns) for _ in range(n_keys)]
    order = argsort_by_keys(*keys)
    starts = run_offsets(*(keys := [key[order] for key in keys]))[:-1]
    keys = [key[starts] for key in keys]
    return [
        *keys,
        *(
            narrowed(np.add.reduceat(column[order], starts, dtype=np.uint64))
            for column in columns
        ),
    ]
