"""Small DataFrames embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Like ``createDataFrame`` for a few JSON-serializable rows, but without a Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )
