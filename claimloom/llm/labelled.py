"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.columns import sanitize_text
from claimloom.sources.scratch import materialize

# Capped because the sampled ids and labels are broadcast, and fitting runs in a single process.
MAX_SAMPLE_ROWS = 1_000_000


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    sample_rows: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``id``, ``label`` and full ``text`` of up to ``sample_rows`` labelled documents.

    Selects the documents with the smallest id hashes, so the sample is deterministic. Null ids,
    null labels and labels with no matching document are ignored. Rows are deduplicated by id,
    keeping the highest label and the first text in byte order.
    """
    if not 0 < sample_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"sample_rows must be from 1 to {MAX_SAMPLE_ROWS}")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sampled_labels = materialize(
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
    )
