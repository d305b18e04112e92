"""Test the BPE transducer against tiktoken and verify lossless round-trip decoding."""

from __future__ import annotations

import base64
import codecs
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.bpe import ByteBpe, Codec
from claimloom.llm.bpe_automata import MergeTransducer, Utf8StreamDecoder
from claimloom.llm.pieces import SPLIT_PATTERN, split_texts
from claimloom.llm.queries import BYTE_VOCABULARY
from claimloom.llm.transition_table import TransitionTable
from claimloom.llm.vocabularies import tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def load_published_ranks() -> dict[bytes, int]:
    lines = Path(tokenizer_path(BYTE_VOCABULARY)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def create_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected() -> tiktoken.Encoding:
    return create_tiktoken_encoding(load_published_ranks())


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(Path(tokenizer_path(BYTE_VOCABULARY)).read_bytes())


@hypothesis_settings
@given(
    st.text(
        st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n\x1c\x85'ste")
    )
)
def test_encode_matches_tiktoken(codec, expected, text):
    assert codec.encode(text).tolist() == expected.encode_ordinary(text)


@settings(hypothesis_settings, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from([*"'' \n\xa0sdlrveSé7!😀", "'ll", "'re", "'t", "  "]))
    )
)
def test_batch_split_matches_per_text_regex(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    matches = [
        [piece.encode() for piece in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split_texts(pa.array(["skipped '", *texts])[1:]).to_pylist() == matches


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\p{L}+|\p{N}{1,3}|[^\p{L}\p{N}]+"]
)
def test_split_matches_tiktoken_for_every_code_point(pattern):
    # A letter or digit merges with any following byte, so the token IDs expose every piece boundary.
    merges = [bytes([prefix, byte]) for prefix in b"a1" for byte in range(256)]
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(merges)}
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(t), rank) for t, rank in ranks.items()
    )
    codec = Codec(rank_file, pattern)
    oracle = create_tiktoken_encoding(ranks, pattern)
    for plane in range(0, sys.maxunicode, 1 << 16):
        # Unicode planes after the first four have no letters or digits, so a short prefix is enough.
        code_points = range(plane, plane + (1 << 16 if plane < 4 << 16 else 512))
        text = "".join(
            f"a{chr(c)}1{chr(c)}" for c in code_points if not 0xD800 <= c < 0xE000
        )
        assert np.array_equal(codec.encode(text), oracle.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    for _ in range(40):
        tokens.append(rng.choice(tokens[:12]) + rng.choice(tokens))
    merges = list(dict.fromkeys(tokens[3:]))
    if seed % 2:
        rng.shuffle(merges)
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(merges)}
    # Use a small cache so that most transitions are evicted and recomputed.
    transducer = MergeTransducer(ranks, max_transitions=16)
    oracle = create_tiktoken_encoding(ranks, ".+")
    pieces = [b"".join(rng.choices(tokens, k=12)) for _ in range(30)]
    expected_ids = [oracle.encode_ordinary(piece.decode()) for piece in pieces]
    assert [transducer.run(piece) for piece in pieces] == expected_ids
    assert TransitionTable(transducer).run(pa.array([b"", *pieces])).to_pylist() == [
        [],
        *expected_ids,
    ]


def test_transition_table_reset_preserves_token_ids(monkeypatch, codec, expected):
    monkeypatch.setattr("claimloom.llm.bpe._MAX_TRANSITIONS", 50)
    monkeypatch.setattr("claimloom.llm.bpe._BYTES_SIDE_BY_SIDE", 100)
    texts = [generate_text(1), "", "ab" * 128, "ab" * 129, generate_text(2), ""]
    ids = codec.encode_all(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == [expected.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize(
    "data", [b"a" * 5000, b"-" * 5000, b"".join(generate_text(1).encode().split())]
)
def test_lookahead_is_bounded(data):
    ranks = load_published_ranks()
    transducer = MergeTransducer(ranks)
    state = MergeTransducer.START
    max_lookahead = 0
    for byte in data:
        state, _ = transducer.step(state, byte)
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead <= 3 * max(map(len, ranks))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        MergeTransducer({b"a": 0})


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff"))
    )
)
def test_incremental_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()
    assert text == codecs.decode(b"".join(map(bytes, chunks)), "utf-8", "replace")


def test_decode_buffers_multibyte_character_until_complete(codec, expected):
    ids = [expected.encode_single_token(bytes([byte])) for byte in "a😀".encode()]
    assert list(codec.decode([token] for token in ids)) == ["a", "", "", "", "😀", ""]
    assert list(codec.decode([ids[:3]])) == ["a", "\ufffd"]


def test_column_encode_decode_round_trip(spark, expected):
    rows = [(1, "It's <|endoftext|>  42\t\n"), (2, "x" * 3000), *EDGE_CASE_DOCUMENTS]
    bpe = ByteBpe(spark, tokenizer_path(BYTE_VOCABULARY))
    encoded_df = create_documents_df(spark, rows).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    assert_same_rows(
        encoded_df.withColumn("text", bpe.decode("ids")),
        [
            (doc_id, expected.encode_ordinary(text or ""), text or "")
            for doc_id, text in rows
        ],
    )
    assert create_documents_df(spark, []).select(bpe.round_trip("text")).collect() == []


def test_null_and_unknown_ids_decode_to_replacement_characters(spark, expected):
    letter_id = expected.encode_single_token("a")
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([letter_id, None, -5, 10**9, letter_id],)]
    )
    decoded_df = ids_df.select(
        ByteBpe(spark, tokenizer_path(BYTE_VOCABULARY)).decode("ids")
    )
    assert collect_sorted_rows(decoded_df) == [("",), ("a\ufffd\ufffd\ufffda",)]
