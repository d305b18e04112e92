"""Row hashes for comparing rows and distributing them evenly across partitions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash each row's content, including which columns are null."""
    columns = list(_hashable_columns(df))
    return F.xxhash64(F.lit(seed), *columns, *(column.isNull() for column in columns))


def deterministic_random(df: DataFrame) -> Column:
    """Return a pseudo-random bigint per row that is stable across task retries.

    ``rand()`` depends on row order, which a retry may change. This hashes the row content instead,
    along with the input partition ID so that heavily duplicated rows are also spread out.
    """
    return F.xxhash64(*_hashable_columns(df), F.spark_partition_id())


def _hashable_columns(df: DataFrame) -> Iterator[Column]:
    for field in df.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        yield column if _can_hash(field.dataType) else column.cast("string")


def _can_hash(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_can_hash(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _can_hash(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
