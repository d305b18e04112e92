"""Store token ids in bit-packed binary files that training loaders can stream or randomly access.

A folder contains the ``*.tokens`` files and ``index``, a Parquet table that lists them in order
with their document and stream position ranges. The index is committed last and acts as the
manifest, so orphan files from failed task attempts are ignored. Each file contains these arrays:

=================  ==========================================================================
``width``          bits per token id: the minimum for the vocabulary size
``packed``         64-bit words; each block of whole documents is word-aligned
``block_offsets``  the word offset of each block, then the total word count
``block_docs``     the index of each block's first document, then the total document count
``doc_ids``        the document ids, in ascending order
``doc_starts``     the token offset of each document in the file, then the total token count
=================  ==========================================================================
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import bit_packing
from claimloom.llm.array_files import ArrayFile, write_arrays
from claimloom.llm.tasks import (
    Batches,
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_by_size,
)
from claimloom.operators.ordering import integer_block, with_preceding_aggregates
from claimloom.session import get_shuffle_partitions
from claimloom.sources.files import Location
from claimloom.sources.scratch import materialize

# Encodes a column of any type as lists of token ids.
Encoder = Callable[[pa.Array], pa.ListArray]

# Target file size, in tokens plus documents. A file rolls over after the block that reaches it.
FILE_TOKENS = 1 << 24


class _Block(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    packed: np.ndarray


class TokenFile:
    """A memory-mapped token file. Needs no Spark session, so training processes can open it too."""

    def __init__(self, uri: str):
        arrays = ArrayFile(uri)
        self.width = int(arrays["width"][0])
        self.doc_ids = arrays.arrow("doc_ids")
        self.doc_starts = arrays["doc_starts"]
        self._packed = arrays["packed"]
        self._block_docs = arrays["block_docs"]
        self._block_offsets = arrays["block_offsets"]
        self._block_starts = self.doc_starts[self._block_docs]

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at ``doc_index`` in :attr:`doc_ids`."""
        return self.tokens(self.doc_starts[doc_index], self.doc_starts[doc_index + 1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Unpack only the token ids at positions ``[start, stop)`` of the file."""
        if not 0 <= start <= stop <= self.doc_starts[-1]:
            raise IndexError(f"the file has no positions {start} to {stop}")
        starts = self._block_starts
        chunks = [np.empty(0, np.int64)]
        for block in range(
            starts.searchsorted(start, "right") - 1, starts.searchsorted(stop)
        ):
            positions = np.arange(
                max(start, starts[block]), min(stop, starts[block + 1])
            )
            chunks.append(
                bit_packing.take(
                    self._words(block), self.width, positions - starts[block]
                )
            )
        return np.concatenate(chunks)

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block's slice of document indices and its token ids."""
        for block, count in enumerate(np.diff(self._block_starts).tolist()):
            ids = bit_packing.unpack(
                self._words(block), self.width, count, np.dtype("<i4")
            )
            yield slice(*self._block_docs[block : block + 2].tolist()), ids

    def _words(self, block: int) -> np.ndarray:
        return self._packed[self._block_offsets[block] : self._block_offsets[block + 1]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_size: int,
    column: str = "token_ids",
    *,
    encoder: Encoder | None = None,
    end_id: int | None = None,
    id_column: str = "doc_id",
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write the token ids of all documents as one stream, in ascending order of ``id_column``.

    ``column`` contains lists of token ids, or the input to ``encoder``. ``end_id`` is appended to
    each document. Null lists are treated as empty. Null document ids sort first, ties are broken
    by a hash of ``column``, and duplicate rows are preserved. The job fails if a token id is null
    or out of vocabulary, or if the folder already has an index.
    """
    spark = docs.sparkSession
    width = bit_packing.min_bit_width(vocabulary_size)
    target = Location(spark, folder)
    if (target / "index").exists():
        raise FileExistsError(f"{folder} already holds token files")
    target.make_folder()
    uri = target.uri()

    def pack_blocks(batches: Batches) -> Iterator[_Block]:
        for batch in batches:
            for row_slice in slice_by_size(batch["content"]):
                content = batch["content"][row_slice]
                ids, lengths = _flatten_ids(
                    encoder(content) if encoder else content, end_id
                )
                if not np.all((ids >= 0) & (ids < vocabulary_size)):
                    raise ValueError(
                        f"a token id is null or not below {vocabulary_size}"
                    )
                doc_ids = pa.concat_arrays([batch["id"][row_slice]])
                yield _Block(doc_ids, lengths, bit_packing.pack(ids, width))

    def write_partition(batches: Batches) -> Batches:
        for file_number, blocks in enumerate(
            _group_blocks_by_file(pack_blocks(batches), file_tokens)
        ):
            yield _write_file(
                uri, TaskContext.get().partitionId(), file_number, blocks, width
            )

    content_df = docs.select(
        F.col(id_column).alias("id"), F.col(column).alias("content")
    )
    sort_keys = ["id", F.xxhash64("content")]
    id_type = content_df.schema["id"].dataType.simpleString()
    files = materialize(
        map_batches(
            content_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            write_partition,
            f"part int, number int, file string, first_id {id_type}, last_id {id_type},"
            " n_docs bigint, n_tokens bigint",
        )
    )
    sums = {"start": F.col("n_tokens")}
    index = with_preceding_aggregates(
        files, [], ["part", "number"], integer_block("part", 10), sums=sums
    )
    index.drop("part", "number").write.parquet((target / "index").path)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``first_id``, ``last_id``, ``n_docs``, ``n_tokens`` and ``start`` for each ``file``."""
    return spark.read.parquet((Location(spark, folder) / "index").path)


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids`` per document.

    With ``as_bytes``, the token ids are a single binary value of little-endian 32-bit integers.
    """
    uri = Location(spark, folder).uri()
    index = read_token_index(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(f"{uri}/{entry['file']}")
            for doc_slice, ids in file.blocks():
                starts = file.doc_starts[doc_slice.start : doc_slice.stop + 1]
                offsets = starts - starts[0]
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[doc_slice],
                        "start": starts[:-1] + entry["start"],
                        "n_tokens": np.diff(starts),
                        "token_ids": (binary_array if as_bytes else list_array)(
                            ids, offsets
                        ),
                    }
                )

    return map_batches(
        index.select("file", "start").repartition(
            get_shuffle_partitions(spark), "file"
        ),
        read_partition,
        f"doc_id {index.schema['first_id'].dataType.simpleString()}, start bigint,"
        f" n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}",
    )


def _flatten_ids(
    id_lists: pa.ListArray, end_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    if end_id is None:
        return ids, lengths
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def _group_blocks_by_file(
    blocks: Iterator[_Block], file_tokens: int
) -> Iterator[list[_Block]]:
    buffer, size = [], 0
    for block in blocks:
        buffer.append(block)
        size += block.lengths.sum() + len(block.lengths)
        if size >= file_tokens:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _write_file(
    uri: str, partition_id: int, file_number: int, blocks: list[_Block], width: int
) -> pa.RecordBatch:
    """Write one token file and return its index entry."""
    name = f"part-{partition_id:06}-{file_number:04}-{uuid.uuid4().hex}.tokens"
    doc_ids = pa.concat_arrays([block.doc_ids for block in blocks])
    doc_starts = lengths_to_offsets(np.concatenate([block.lengths for block in blocks]))
    write_arrays(
        f"{uri}/{name}",
        {
            "width": [width],
            "packed": np.concatenate([block.packed for block in blocks]),
            "block_offsets": lengths_to_offsets(
                [len(block.packed) for block in blocks]
            ),
            "block_docs": lengths_to_offsets([len(block.lengths) for block in blocks]),
            "doc_ids": doc_ids,
            "doc_starts": doc_starts,
        },
    )
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "number": pa.array([file_number], pa.int32()),
            "file": [name],
            "first_id": doc_ids[:1],
            "last_id": doc_ids[-1:],
            "n_docs": [len(doc_ids)],
            "n_tokens": doc_starts[-1:],
        }
    )
