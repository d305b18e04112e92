"""End-to-end tests for the corpus queries and pipeline on full extracts."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimloom.llm import queries, queries_sql
from claimloom.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from claimloom.llm.vocabularies import tokenizer_path
from claimloom.sources.scratch import materialize
from tests.llm.test_bpe import create_tiktoken_encoding, load_published_ranks
from tests.llm.test_language_model import ReferenceLanguageModel
from tests.llm.test_simhash import reference_simhash
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    write_extract,
)


@pytest.fixture(scope="module")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(small) -> dict[int, str]:
    table = pq.read_table(DOCUMENTS.path(small)).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    sf_dir = tmp_path_factory.mktemp("no-corpus")
    for extract in (DOCUMENTS, EMBEDDINGS, LABELS, PAGES):
        write_extract(sf_dir, extract, [])
    return str(sf_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_round_trip(spark, small, texts):
    encode = create_tiktoken_encoding(load_published_ranks()).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small), expected)


def test_simhash_components(spark, small, texts):
    actual = collect_sorted_rows(queries.simhash_components(spark, small))
    assert [row[:2] for row in actual] == [
        (doc_id, f"{reference_simhash(text, 3) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert len({(texts[doc_id], component) for doc_id, _, component in actual}) == len(
        set(texts.values())
    )


def test_url_verdicts(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(PAGES.path(small)).create_view(PAGES.name)
        expected = connection.sql(queries_sql.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, small), expected)


def test_source_mix(spark, small, texts):
    schedule_df = queries.source_mix(spark, small)
    assert "Python" not in get_physical_plan(schedule_df)
    assert collect_sorted_rows(schedule_df.select("position", "in_mix")) == [
        (n, True) for n in range(len(texts))
    ]


def test_packed_token_files(spark, small, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))
    sequences = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for text in texts.values()
    ]
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids, offset in zip(
            texts, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert_same_rows(queries.packed_token_files(spark, small), expected)


def test_language_model_scores(spark, small, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 2
    )
    expected = [
        (doc_id, held_out[doc_id], *row[:2], reference_model.totals[()], *row[2:])
        for doc_id, row in zip(texts, map(reference_model.row, texts.values()))
    ]
    assert_same_rows(queries.language_model_scores(spark, small), expected)
    assert all(
        score > baseline
        for _, is_held_out, *_, baseline, score in expected
        if is_held_out
    )


@pytest.mark.parametrize(
    ("query", "answer", "label"),
    [
        (queries.quality_scores, "predicted", "quality"),
        (queries.toxicity_scores, "grade", "toxic"),
    ],
)
def test_held_out_recall_is_high_for_both_classes(spark, query, answer, label):
    sf_dir = data_dir("sf0.1")
    predictions_df = query(spark, sf_dir).filter("held_out").select("doc_id", answer)
    confusion = Counter(
        collect_sorted_rows(
            predictions_df.join(LABELS.read(spark, sf_dir), "doc_id")[label, answer]
        )
    )
    for class_id in (0, 1):
        assert (
            confusion[class_id, class_id]
            >= 0.9 * (confusion[class_id, 0] + confusion[class_id, 1])
            > 0
        )


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark):
    sf_dir = data_dir("sf0.01")
    labels = {
        doc_id: doc_labels
        for doc_id, *doc_labels in collect_sorted_rows(LABELS.read(spark, sf_dir))
    }
    stage_dfs = [DOCUMENTS.read(spark, sf_dir)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sf_dir)))
    stage_texts = (
        dict(collect_sorted_rows(docs.select("doc_id", "text")))
        for docs in stage_dfs[:-1]
    )
    raw, high_quality, non_toxic, deduplicated, mixed = stage_texts

    assert (
        raw.items()
        > high_quality.items()
        > non_toxic.items()
        > deduplicated.items()
        > mixed.items()
    )
    assert {labels[doc_id][0] for doc_id in high_quality if doc_id in labels} == {1}
    clean_ids = {
        doc_id for doc_id, doc_labels in labels.items() if doc_labels == [1, 0]
    }
    assert len(clean_ids - non_toxic.keys()) <= 0.01 * len(clean_ids)
    toxic_ids = {doc_id for doc_id, doc_labels in labels.items() if doc_labels[1]}
    assert len(toxic_ids & non_toxic.keys()) <= 0.1 * len(toxic_ids)
    assert len(set(deduplicated.values())) == len(deduplicated)
    assert collect_sorted_rows(stage_dfs[-1]["doc_id", "lossless"]) == [
        (doc_id, True) for doc_id in mixed
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.simhash_components,
        queries.url_verdicts,
        queries.source_mix,
        queries.packed_token_files,
        queries.embedding_groups,
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_extracts_return_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []
