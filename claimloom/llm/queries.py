"""Queries that run each corpus operator on a full extract, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import mixing, token_files, url_filter
from claimloom.llm.bpe import ByteBpe
from claimloom.llm.columns import to_hex, sanitize_text
from claimloom.llm.embedding_duplicates import EmbeddingDedup
from claimloom.llm.language_model import NgramModel
from claimloom.llm.near_duplicates import SimHashDedup
from claimloom.llm.quality import QualityClassifier
from claimloom.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from claimloom.llm.toxicity import ToxicityModel
from claimloom.llm.url_filter import ALLOW, BLOCK
from claimloom.llm.vocabularies import JsonTokenizer, tokenizer_path
from claimloom.sources.scratch import app_scoped_folder

# Vocabulary files in the directory set by TOKENIZER_DIR.
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

END_OF_DOCUMENT = 2

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip = ByteBpe(spark, tokenizer_path(BYTE_VOCABULARY)).round_trip("text")
    joined_ids = F.array_join(F.col("trip.token_ids").cast("array<string>"), ",")
    return (
        DOCUMENTS.read(spark, data_dir)
        .select("doc_id", round_trip.alias("trip"))
        .select(
            "doc_id",
            F.size("trip.token_ids").cast("bigint").alias("n_tokens"),
            F.sha2(joined_ids, 256).alias("ids_sha256"),
            F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    components = SimHashDedup().components(DOCUMENTS.read(spark, data_dir))
    return components.withColumn("fingerprint", to_hex("fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule; unmatched pages are allowed."""
    urls = PAGES.read(spark, data_dir).select("page_id", "url")
    return url_filter.apply_url_rules(
        urls, url_filter.create_url_rules(spark, URL_RULES)
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position and inclusion in a mix that downweights large sources."""
    docs = DOCUMENTS.read(spark, data_dir).drop("text")
    return mixing.mix_sources(docs, mixing.compute_tempered_targets(docs))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files and read back each document's offset, length and checksum."""
    vocabulary_path = tokenizer_path(WORD_VOCABULARY)
    tokenizer = JsonTokenizer(
        spark, vocabulary_path, by_word=True, uncased_letter_runs=True
    )
    docs = DOCUMENTS.read(spark, data_dir).withColumn("text", sanitize_text("text"))
    output_dir = app_scoped_folder(spark, "tokens").path
    token_files.write_token_files(
        docs,
        output_dir,
        tokenizer.vocabulary_size,
        "text",
        encoder=tokenizer,
        end_id=END_OF_DOCUMENT,
    )
    tokens_df = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.9, its group and a representative flag."""
    return EmbeddingDedup().groups(EMBEDDINGS.read(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = NgramModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.shards.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and predict each document's expected severity and grade."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(docs, LABELS.read(spark, data_dir).filter(~held_out))
    scored = docs.select("doc_id", held_out, model.assess().alias("found"))
    is_toxic = (F.col("found.grade") > 0).alias("toxic")
    return scored.select(
        "doc_id", "held_out", "found.severity", "found.grade", is_toxic
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and predict each document's probability of high quality."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, of=3)
    classifier = QualityClassifier.fit(
        docs, LABELS.read(spark, data_dir).filter(~held_out)
    )
    scored = docs.select("doc_id", held_out, classifier.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``; false for a null id."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % of
    return remainder.eqNullSafe(fold).alias("held_out")
