"""Shuffling columns of integers as parcels: one row for all that a sender has for a recipient.

A row per n-gram would cost several times the bytes and the time. Numbers are written in base 128,
so frequent words with their small ids take one or two bytes. Nothing here loops over parcels, so
many small ones cost no more than their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import (
    Batches,
    binary_array,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    mark_run_starts,
    slice_by_keys,
)
from claimloom.session import get_shuffle_partitions

# A recipient is handed about this many rows at a time.
_ROWS_PER_BATCH = 1 << 16


class Mail(NamedTuple):
    """Rows for one recipient: who sent each, and their columns."""

    senders: np.ndarray
    columns: list[np.ndarray]


def schema(columns: int) -> str:
    packed = ", ".join(f"column{place} binary" for place in range(columns))
    return f"recipient bigint, sender bigint, size bigint, {packed}"


def pack_messages(
    recipients: np.ndarray | int,
    senders: np.ndarray | int,
    columns: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """One parcel for each run of rows with the same addresses. No number may be negative."""
    recipients, senders, _ = np.broadcast_arrays(recipients, senders, columns[0])
    firsts = np.flatnonzero(mark_run_starts(recipients, senders))
    borders = np.append(firsts, len(recipients))
    fields = {
        "recipient": recipients[firsts],
        "sender": senders[firsts],
        "size": np.diff(borders),
    }
    for place, column in enumerate(columns):
        digits, offsets = encode_varints(column)
        fields[f"column{place}"] = binary_array(digits, offsets[borders])
    return pa.record_batch(fields)


def create_empty_messages(recipients: DataFrame, columns: int) -> DataFrame:
    """A parcel without rows for every recipient, so that each of them gets its turn."""
    zeros = dict.fromkeys(("sender", "size"), F.lit(0).cast("bigint"))
    nothing = {f"column{place}": F.lit(b"") for place in range(columns)}
    return recipients.toDF("recipient").withColumns(zeros | nothing)


def deliver_messages(
    parcels: DataFrame, receive: Callable[[int, Iterator[Mail]], Batches], result: str
) -> DataFrame:
    """Call ``receive`` once for each recipient, with a stream of its rows ordered by sender."""

    def by_recipient(batches: Batches) -> Batches:
        pieces = (piece for batch in batches for piece in _split_batch(batch))
        for recipient, own in groupby(
            pieces, lambda piece: piece["recipient"][0].as_py()
        ):
            yield from receive(recipient, map(_unpack_messages, own))

    # Recipients that are numbered in a row are dealt evenly, where hashing would pile some up.
    tasks = get_shuffle_partitions(parcels.sparkSession)
    dealt = parcels.repartitionById(tasks, (F.col("recipient") % tasks).cast("int"))
    return map_batches(
        dealt.sortWithinPartitions("recipient", "sender"), by_recipient, result
    )


def concat_messages(mail: Iterator[Mail]) -> list[np.ndarray]:
    """All rows of a recipient at once."""
    return [np.concatenate(parts) for parts in zip(*(part.columns for part in mail))]


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seven bits a byte, lowest first, with the top bit set on all but a number's last byte.

    Also returns the offset of each number in the bytes.
    """
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    digits = np.empty(offsets[-1], np.uint8)
    places = offsets[:-1]
    while len(values):
        digits[places] = values.astype(np.uint8) | 128
        longer = np.flatnonzero(values >= 128)
        values = values[longer] >> 7
        places = places[longer] + 1
    digits[offsets[1:] - 1] &= 127
    return digits, offsets


def decode_varints(digits: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(digits < 128)
    values = digits[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    longer, read = np.flatnonzero(sizes > 1), 1
    while len(longer):
        values[longer] = values[longer] << 7 | digits[ends[longer] - read] & 127
        read += 1
        longer = longer[sizes[longer] > read]
    return values


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    stretch = lengths_to_offsets(batch["size"].to_numpy())[:-1] // _ROWS_PER_BATCH
    return [
        batch[rows] for rows in slice_by_keys(batch["recipient"].to_numpy(), stretch)
    ]


def _unpack_messages(batch: pa.RecordBatch) -> Mail:
    senders = np.repeat(batch["sender"].to_numpy(), batch["size"].to_numpy())
    return Mail(
        senders,
        [decode_varints(flatten_bytes(packed)[0]) for packed in batch.columns[3:]],
    )
