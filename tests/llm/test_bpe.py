"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbook.frames import create_small_df
from tillbook.llm.bpe.codec import TokenCodec, decode, encode
from tillbook.llm.bpe.trie import Trie
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path

pytestmark = pytest.mark.usefixtures("tokenizers_present")

EDGE_CASE_FRAGMENTS = [
    *"'stlera10.-= \n\t\x85\xa0　é漢",
    "'ll",
    "aaa",
    "  ",
    "<|endoftext|>",
    "<|",
    "000",
]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return TokenCodec(vocabulary)


def assert_encoding_matches_reference(library, codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == library.encode(text, add_special_tokens=False).ids
        ), text
    assert codec.decode(ids, offsets).to_pylist() == texts


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie.of(pa.array([b"tea", b"a", b"ten", b"te"]))
    assert bytes(trie.labels) == b"atean"
    assert trie.depths.tolist() == [1, 1, 2, 3, 3]
    assert trie.words.tolist() == [1, -1, 3, 0, 2]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_for_arbitrary_text(library, codec, texts):
    assert_encoding_matches_reference(library, codec, texts)


def test_encode_matches_reference_across_unicode_scripts(library, codec):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x32000, 11),
    ]
    assert_encoding_matches_reference(
        library, codec, [f"{chr(cp)}'s  {chr(cp)}" for cp in code_points]
    )


def test_decode_matches_reference_for_random_ids(library, codec):
    rng = random.Random(3)
    rows = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(4)]
        for _ in range(2000)
    ]
    decoded = codec.decode(np.ravel(rows), np.arange(len(rows) + 1) * 4)
    assert decoded.to_pylist() == library.decode_batch(rows, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, library, vocabulary, packed):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(1), 100_000)]),
        (None, "x"),
        (3, "one"),
    ]
    encoded_df = encode(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary, packed
    )
    expected = [
        (n, library.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    assert_rows_equal(
        encoded_df.select("doc_id", "n_tokens", "token_ids"),
        [
            (n, len(ids), np.array(ids, "<u4").tobytes() if packed else ids)
            for n, ids in expected
        ],
    )
    decoded_df = decode(encoded_df, vocabulary).drop("n_tokens")
    assert_rows_equal(
        decoded_df, [(n, *CONFLICTING_COLUMN_NAMES, text or "") for n, text in rows]
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = create_small_df(
        spark, [[None], [[64, None, -1, 10**6, 65]]], "token_ids array<int>"
    )
    assert_rows_equal(decode(df, vocabulary), [[""], ["ab"]])


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert_rows_equal(
        encode(invalid_df, vocabulary, with_decoded=True).select("decoded"), [["a�b"]]
    )


def test_encode_handles_empty_input(spark, vocabulary):
    assert_rows_equal(encode(make_documents_df(spark, []), vocabulary), [])


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCodec(get_tokenizer_path(WORD_TOKENIZER))
