"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.tables import DOCUMENTS
from tests.support import create_df

_SYLLABLES = "ka lo mi ren tu sha vo pel in or é ün".split()


def generate_text(seed: int, num_words: int = 150) -> str:
    """Generate sentences of synthetic words, with shorter words recurring more often."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 16))
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


# Null and duplicate IDs, duplicate rows, and null, blank, special-character or very long texts.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "  ÉCOLE École\u00a0no-break \x1c İ \x00 😀漢字\n\n"),
    (9006, generate_text(9006)),
    (9006, generate_text(9006)),
    (9006, generate_text(9007)),
    (None, generate_text(9008)),
    (None, None),
    (-(2**62), generate_text(9009, 40_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row key table fingerprint component rank size lane draw turn position host path rule "
    "verdict label score node cell digest vector content _hash _salt _block"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, ...)`` rows; omitted columns are null."""
    return create_df(spark, DOCUMENTS.ddl, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could conflict with an operator's internals."""
    edge_case_columns = {
        "dotted.name": F.lit(1),
        "pairs": F.create_map(F.lit(1), F.lit(2)),
    }
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(names, F.lit("mine")) | edge_case_columns)


def components(
    nodes: Iterable[Hashable], links: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in links:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
