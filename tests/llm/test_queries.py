"""Tests for the full-table queries against the sample dataset."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tillbook.llm import queries


@pytest.fixture(scope="module")
def texts(typical_dir):
    sql = "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    return dict(fetch_sql_rows(sql, typical_dir))


@pytest.fixture(scope="module")
def labels(typical_dir):
    return dict(fetch_sql_rows("SELECT doc_id, quality FROM labels", typical_dir))


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.values()
    ]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.warc_revisits, queries.WARC_REVISITS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
    ],
    ids=["warc_revisits", "nearest_vectors", "line_dedup"],
)
def test_query_matches_reference_sql(spark, typical_dir, query, sql):
    assert_matches_sql(query(spark, typical_dir), sql, typical_dir)


def test_quality_filter_matches_reference_sql_and_labels(spark, typical_dir, labels):
    result_df = queries.quality_filter_results(spark, typical_dir)
    assert_matches_sql(
        result_df.drop("kept", "score"), queries.BASE_STATISTICS_SQL, typical_dir
    )
    rows = result_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    eval_rows = [row for row in rows if not row.base_failed and row.doc_id in labels]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_knn_predicts_held_out_labels(spark, typical_dir, texts, labels):
    rows = queries.knn_quality_scores(spark, typical_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95


def test_source_mix_upsamples_word_count_by_50_percent(spark, typical_dir, texts):
    rows = queries.source_mix(spark, typical_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    total_words = sum(row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * total_words, rel=0.03)


def test_bpe_round_trip_matches_reference_tokenizer(
    spark, typical_dir, texts, tokenizers_present
):
    def sha256_hex(content):
        return sha256(content).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(np.array(ids, "<u4")), sha256_hex(text.encode()))
        for (doc_id, text), ids in zip(
            texts.items(), reference_token_ids(queries.BYTE_TOKENIZER, texts)
        )
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, typical_dir), expected)


def test_token_files_match_reference_tokenizer(
    spark, typical_dir, texts, tokenizers_present
):
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER, texts)
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows_equal(queries.token_files_round_trip(spark, typical_dir), expected)
