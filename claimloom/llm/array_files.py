"""Files of named arrays that tasks write to shared storage and memory-map.

Files use the Arrow IPC format, with a single row and one list column per array.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyarrow import fs


class ArrayFile:
    """Zero-copy access to arrays in a memory-mapped file, reading only the pages in use.

    If the filesystem does not support memory mapping, the entire file is read.
    """

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            self._row = pa.ipc.open_file(source).get_batch(0)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.arrow(name).to_numpy()

    def arrow(self, name: str) -> pa.Array:
        """Return the named Arrow array, which may have any type and contain nulls."""
        return self._row[name].values


def write_arrays(uri: str, arrays: Mapping[str, ArrayLike | pa.Array]) -> None:
    """Write arrays to a file atomically, even if two task attempts run concurrently."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], pa.array(values))
            for name, values in arrays.items()
        }
    )
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow name the S3 scheme differently.
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
