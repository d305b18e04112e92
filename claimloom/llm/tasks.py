"""Helpers for running NumPy and Arrow code inside Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

import claimloom
from claimloom.sources.scratch import app_scoped_folder

Batches = Iterator[pa.RecordBatch]

# Target number of text bytes or list elements per kernel call.
SLICE_SIZE = 1 << 20

_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(claimloom.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    staging_dir = app_scoped_folder(spark, "code")
    zip_path = staging_dir / f"{staging_dir.name}.zip"
    zip_path.publish(zip_buffer.getvalue())
    sc.addPyFile(zip_path.uri())
    _contexts_with_package.add(sc)


def apply_arrow_udf(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: DataType | str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of a text or list column."""
    ship_package(SparkSession.active())

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (kernel(values[rows]) for rows in slice_by_size(values))

    return F.arrow_udf(apply_to_slices, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: DataType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(values: pa.Array, target_size: int = SLICE_SIZE) -> list[slice]:
    """Split texts or lists into row slices; only a slice's last row can overrun ``target_size``."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    # Add 1 per row so that a run of empty rows cannot produce an unbounded slice.
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    return slice_by_keys((np.cumsum(sizes) - sizes) // target_size)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def slice_by_keys(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal keys."""
    boundaries = [*np.flatnonzero(mark_run_starts(*keys)).tolist(), len(keys[0])]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def rebatch_by_group(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Rebatch input that is sorted by ``keys`` so that no group spans two batches."""
    pending_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending_group, batch])
        last_start = np.flatnonzero(
            mark_run_starts(*(combined[key].to_numpy() for key in keys))
        )[-1]
        if last_start:
            yield combined[:last_start]
        pending_group = [combined[last_start:]]
    yield from pending_group


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    _, offset_buffer, data = values.buffers()
    dtype = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_lists(
    lists: pa.ListArray, order: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather numeric lists by ``order`` and concatenate each group delimited by ``offsets``."""
    values = lists.values.to_numpy()
    # Arrow's take is several times faster on short binary values than on short lists.
    data, byte_offsets = flatten_bytes(
        binary_array(values, lists.offsets.to_numpy()).take(order)
    )
    return list_array(data.view(values.dtype), byte_offsets[offsets] // values.itemsize)
