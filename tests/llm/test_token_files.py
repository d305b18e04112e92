"""Round-trip tests for bit packing and token files."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from claimloom.llm import bit_packing
from claimloom.llm.queries import WORD_VOCABULARY
from claimloom.llm.token_files import (
    TokenFile,
    read_token_files,
    read_token_index,
    write_token_files,
)
from claimloom.llm.vocabularies import JsonTokenizer, tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.support import (
    configured,
    inject_task_failure,
    create_df,
    collect_sorted_rows,
)

TOKEN_IDS_SCHEMA = "doc_id bigint, token_ids array<int>"

SMALL_TASK_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("width", [1, 2, 7, 16, 17, 31, 33, 63])
@pytest.mark.parametrize("count", [0, 1, 64, 1000])
def test_bit_packing_round_trips_and_supports_random_access(width, count):
    values = np.random.default_rng(width).integers(0, 2**width, count)
    packed = bit_packing.pack(values, width)
    expected_int = sum(value << i * width for i, value in enumerate(values.tolist()))
    assert int.from_bytes(packed.tobytes(), "little") == expected_int
    assert bit_packing.unpack(packed, width, count).tolist() == values.tolist()
    assert (
        bit_packing.take(packed, width, np.arange(count)[::-3]).tolist()
        == values[::-3].tolist()
    )


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [bit_packing.min_bit_width(n) for n in (1, 2, 3, 65_536, 65_537)] == [
        1,
        1,
        2,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="3 bits"):
        bit_packing.pack(np.array([8]), 3)


def test_files_form_contiguous_stream_in_id_order_after_task_retries(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (n * n - 50, rng.choices(range(1000), k=rng.randint(0, 400)))
        for n in range(300)
    ]
    docs_df = create_df(spark, TOKEN_IDS_SCHEMA, rng.sample(rows, len(rows)))
    with configured(spark, SMALL_TASK_CONF):
        write_token_files(
            inject_task_failure(docs_df),
            f"{tmp_path}/é x",
            1000,
            end_id=7,
            file_tokens=5000,
        )

    sequences = [[*ids, 7] for _, ids in rows]
    offsets = list(accumulate(map(len, sequences), initial=0))
    assert collect_sorted_rows(read_token_files(spark, f"{tmp_path}/é x")) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, sequences)
    ]
    entries = read_token_index(spark, f"{tmp_path}/é x").collect()
    stream = sum(sequences, [])
    assert len(entries) > 8
    for entry in entries:
        token_file = TokenFile(f"{tmp_path}/é x/{entry.file}")
        start, stop = sorted(rng.choices(range(entry.n_tokens + 1), k=2))
        assert token_file.width == 10
        assert (
            token_file.tokens(start, stop).tolist() == stream[entry.start :][start:stop]
        )
        assert token_file.document(0).tolist() == sequences[offsets.index(entry.start)]


def test_writes_rows_with_null_ids_duplicate_ids_and_null_arrays(spark, tmp_path):
    rows = [(4, [1, 2]), (None, [3]), (4, [1, 2]), (2, None), (3, [])]
    write_token_files(
        with_conflicting_columns(create_df(spark, TOKEN_IDS_SCHEMA, rows)),
        str(tmp_path),
        4,
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path), as_bytes=True)
    ) == [
        (None, 0, 1, b"\3\0\0\0"),
        (2, 1, 0, b""),
        (3, 1, 0, b""),
        (4, 1, 2, b"\1\0\0\0\2\0\0\0"),
        (4, 3, 2, b"\1\0\0\0\2\0\0\0"),
    ]


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(create_df(spark, TOKEN_IDS_SCHEMA, []), str(tmp_path), 4)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, TOKEN_IDS_SCHEMA, []), str(tmp_path), 4)


@pytest.mark.parametrize("token", [5, -1, None])
def test_out_of_vocabulary_token_id_fails_job(spark, tmp_path, token):
    with pytest.raises(PythonException, match="not below 5"):
        write_token_files(
            create_df(spark, TOKEN_IDS_SCHEMA, [(1, [token])]), str(tmp_path), 5
        )
    assert not (tmp_path / "index").exists()


@pytest.mark.parametrize(
    "options", [(), ("by_word",), ("by_word", "uncased_letter_runs")]
)
def test_token_ids_match_huggingface_tokenizer(spark, monkeypatch, options):
    monkeypatch.setattr("claimloom.llm.vocabularies._CACHED_WORDS", 3)
    path = tokenizer_path(WORD_VOCABULARY)
    texts = [
        "ΟΔΟΣ e \u0301 it 's<|endoftext|>!\u2003 12",
        *(text for _, text in EDGE_CASE_DOCUMENTS),
    ]
    # Fuzz with synthetic text covering casing, Unicode composition, contractions and special tokens.
    fragments = [*"aJsS.,' \n7é\u030c", "Word", "'ll", "<|endoftext|>", "<|EndOfText|>"]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=seed % 12))
        for seed in range(3000)
    ]
    reference = Tokenizer.from_file(path)
    tokenizer = JsonTokenizer(spark, path, **dict.fromkeys(options, True))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    for offset in (0, 4, 0):
        assert tokenizer(pa.array(texts)[offset:]).to_pylist() == expected[offset:]
