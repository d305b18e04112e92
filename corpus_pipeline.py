"""Convert raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet extracts.
Both classifiers train on its labelled documents, including any that earlier stages filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import mixing
from claimloom.llm.bpe import ByteBpe
from claimloom.llm.near_duplicates import SimHashDedup
from claimloom.llm.quality import QualityClassifier
from claimloom.llm.queries import BYTE_VOCABULARY
from claimloom.llm.tables import DOCUMENTS, LABELS
from claimloom.llm.toxicity import ToxicityModel
from claimloom.llm.vocabularies import tokenizer_path
from claimloom.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Keep all documents if there are no labels."""
    classifier = QualityClassifier.fit(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir)
    )
    return classifier.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all documents if there are no labels."""
    model = ToxicityModel.fit(DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir))
    return model.keep_harmless(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate texts, keeping the row with the smallest ID in each group."""
    return SimHashDedup(shingle_words=3, radius=3).drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and interleave all sources, treating null as its own source."""
    return mixing.select_mixed_rows(docs, mixing.compute_tempered_targets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    round_trip = ByteBpe(spark, tokenizer_path(BYTE_VOCABULARY)).round_trip("text")
    token_columns = {
        "token_ids": round_trip["token_ids"],
        "n_tokens": F.size(round_trip["token_ids"]).cast("bigint"),
        "lossless": round_trip["decoded"] == F.coalesce("text", F.lit("")),
    }
    return docs.withColumns(token_columns).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
