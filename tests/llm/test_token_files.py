"""Tests for grammar compression of token IDs and the token file format."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tillbook.llm.tokens.files import read_index, read_token_files, write_token_files
from tillbook.llm.tokens.grammar import Grammar
from tillbook.llm.tokens.shard import Shard, read_shards

pytestmark = pytest.mark.usefixtures("tokenizers_present")

PHRASES = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 200)
)


def expected_rows(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    return [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]


@settings(deadline=None)
@given(st.lists(PHRASES, min_size=1), st.sampled_from([0, 61_436, 70_000]), st.data())
def test_shard_round_trip_preserves_any_token_range(phrases, min_id, data):
    ids = min_id + np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], "<u4"
    )
    shard_bytes = Shard([7], np.array([0, len(ids)]), Grammar.compress(ids)).to_bytes()
    _, shard = read_shards(memoryview(shard_bytes * 2))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert shard.grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert shard.grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_nests_rules_and_prefers_most_frequent_pair():
    grammar = Grammar.compress(np.tile(np.arange(7, dtype="<u4"), 10_000))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 100
    assert grammar.rule_lengths.max() > 5_000

    overlapping_pairs = [
        token
        for filler in range(10, 16)
        for token in (1, 2, 3, filler, 2, 3, filler + 10)
    ]
    assert Grammar.compress(np.array(overlapping_pairs)).rules[0].tolist() == [2, 3]


@pytest.mark.parametrize(
    "damage", [lambda b: b[:70] + b"\xff" + b[71:], lambda b: b[:80], bytes.upper]
)
def test_corrupt_shard_raises(damage):
    shard_bytes = Shard(
        [1], np.array([0, 50]), Grammar.compress(np.arange(50))
    ).to_bytes()
    with pytest.raises(ValueError):
        list(read_shards(memoryview(damage(shard_bytes))))


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_edge_case_rows_match_reference_tokenizer(spark, tmp_path, name, by_word):
    rng = random.Random(5)
    fragments = [
        *"'sAΣİé1. \n\x0b\xa0\x1ć",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "Word,",
    ]
    fragments += ["J\N{COMBINING CARON}", "?"]
    docs = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *docs, prose(rng, 60_000)], -3),
        (None, "x"),
        (0, "again"),
    ]
    tokenizer_path = get_tokenizer_path(name)
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    write_token_files(
        docs, str(tmp_path), tokenizer_path, 2, by_word, shard_tokens=5_000
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), expected_rows(rows, tokenizer_path)
    )


def test_offsets_are_contiguous_across_shards_files_and_tasks(
    spark, tmp_path, configure, either_join
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(6)
    path = str(tmp_path)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    rows = [(doc_id, prose(rng, 20)) for doc_id in rng.sample(range(10**12), 300)]
    write_token_files(
        make_documents_df(spark, rows),
        path,
        tokenizer_path,
        2,
        True,
        300,
        shards_per_file=2,
    )
    expected = expected_rows(rows, tokenizer_path)
    assert read_index(spark, path).count() > 16
    assert_rows_equal(read_token_files(spark, path), expected)
    start = expected[100][1]
    stop = expected[140][1] + 1
    assert_rows_equal(read_token_files(spark, path, start, stop), expected[100:141])


def test_empty_input_produces_no_tokens(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "a b")])
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    with pytest.raises(PythonException, match="keeps white space"):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, 2, by_word=True)
    assert not list(tmp_path.iterdir())
