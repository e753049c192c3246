"""Shuffle billions of small rows as compressed binary batches (parcels).

One Spark row per token costs microseconds and dozens of bytes in every shuffle. Instead, each task
serializes all its rows for a destination into one parcel, and Spark shuffles and groups those.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    strings_to_buffers,
    run_start_mask,
    sizes_to_offsets,
    slice_by_size,
    strings_from_buffers,
)

PARCEL_SCHEMA = "slot LONG, parcel BINARY"

# Row count, column count, and the uncompressed and compressed sizes of the keys.
_HEADER_FORMAT = "<4q"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Rows:
    """A columnar batch of string keys and int64 values. ``numbers`` has one array per column."""

    keys: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array | None, *columns) -> "Rows":
        keys = pa.repeat("", len(columns[0])) if keys is None else keys
        return cls(keys, np.array(columns, np.int64).reshape(len(columns), len(keys)))

    def pack(self) -> bytes:
        """Serialize the keys, then byte-shuffled key lengths and values, compressing each part."""
        data, offsets = strings_to_buffers(self.keys)
        columns = [np.diff(offsets), *self.numbers]
        planes = np.zeros((len(columns), 8, len(self.keys)), np.uint8)
        for column_planes, column in zip(planes, columns, strict=True):
            unsigned = column.astype("<u8")
            # Most values are small, so skip the high-order bytes that are all zero.
            for byte_index in range(
                (int(unsigned.max(initial=0)).bit_length() + 7) // 8
            ):
                column_planes[byte_index] = unsigned.view(np.uint8)[byte_index::8]
        keys, values = (
            pa.compress(part, "zstd", asbytes=True) for part in (data, planes)
        )
        header = struct.pack(
            _HEADER_FORMAT, len(self.keys), len(columns), len(data), len(keys)
        )
        return header + keys + values

    @classmethod
    def unpack(cls, parcels: Iterable[pa.BinaryScalar]) -> "Rows":
        """Deserialize one or more parcels and concatenate their rows."""
        key_buffers, tables = [], []
        for parcel in parcels:
            n_rows, n_cols, raw_size, packed_size = struct.unpack_from(
                _HEADER_FORMAT, parcel.as_buffer()
            )
            body = parcel.as_buffer()[struct.calcsize(_HEADER_FORMAT) :]
            key_buffers.append(pa.decompress(body[:packed_size], raw_size, "zstd"))
            value_buffer = pa.decompress(
                body[packed_size:], 8 * n_cols * n_rows, "zstd"
            )
            planes = (
                np.frombuffer(value_buffer, np.uint8)
                .reshape(n_cols, 8, n_rows)
                .swapaxes(0, 1)
            )
            tables.append(np.stack(planes, axis=2).view("<i8")[:, :, 0])
        table = np.hstack(tables)
        return cls(
            strings_from_buffers(b"".join(key_buffers), sizes_to_offsets(table[0])),
            table[1:],
        )


def iter_row_batches(parcels: pa.ChunkedArray) -> Iterator[Rows]:
    """Deserialize any number of parcels in batches of bounded size."""
    sizes = pc.binary_length(parcels).to_numpy()
    return (
        Rows.unpack(parcels[batch_slice])
        for batch_slice in slice_by_size(sizes, _BATCH_BYTES)
    )


@dataclass(frozen=True)
class Exchange:
    """Shuffles rows to ``slots`` destination partitions, numbered from 0.

    A task writes to at most ``fan_out`` destinations at a time, so parcels stay large enough to be
    worth serializing. With more slots than that, the shuffle is multi-stage: rows are partitioned
    by slot range first, then repartitioned into narrower ranges.
    """

    slots: int
    fan_out: int = 1024

    def send(self, rows: Rows, destinations: np.ndarray) -> pa.RecordBatch:
        """Pack rows for the first shuffle stage. Only ``deliver`` may consume the result."""
        return _pack_by_destination(rows, destinations, self._strides()[0])

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels and group them by their final ``slot``."""
        parcels = parcels.select("slot", "parcel")
        for stride, next_stride in pairwise(self._strides()):
            salted = parcels.withColumn("lane", F.spark_partition_id() % stride)
            parcels = salted.groupBy("slot", "lane").applyInArrow(
                _make_router(next_stride), PARCEL_SCHEMA
            )
        return parcels.groupBy("slot")

    def _strides(self) -> list[int]:
        """Return the number of slots per bucket at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.slots:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _make_router(stride: int):
    def repartition_parcels(parcels: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _pack_by_destination(
                Rows(rows.keys, rows.numbers[:-1]), rows.numbers[-1], stride
            )
            for rows in iter_row_batches(parcels["parcel"])
        )

    return repartition_parcels


def _pack_by_destination(
    rows: Rows, destinations: np.ndarray, stride: int
) -> pa.RecordBatch:
    """Pack one parcel per bucket, appending a destination column in all but the final stage."""
    buckets = destinations // stride
    downcast = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    values = rows.numbers if stride == 1 else np.vstack([rows.numbers, destinations])
    keys, values, buckets = (
        rows.keys.take(order),
        values.take(order, axis=1),
        downcast[order],
    )
    starts = np.flatnonzero(run_start_mask(buckets))
    parcels = (
        Rows(keys[a:b], values[:, a:b]).pack()
        for a, b in pairwise([*starts, len(order)])
    )
    slots = buckets[starts].astype(np.int64)
    return pa.record_batch({"slot": slots, "parcel": pa.array(parcels, pa.binary())})
