"""Tests for cuckoo filters and line deduplication with an incrementally updated index."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tillbook.llm.dedup.cuckoo import CuckooFilter, ShardedFilters
from tillbook.llm.dedup.lines import LineIndex, LineDedupConfig, drop_common_lines
from tillbook.sources.store import Store

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def keys(count, seed):
    rng = random.Random(seed)
    return pa.array([rng.randbytes(16) for _ in range(count)])


def probe_filter(cuckoo, probe_keys):
    return ShardedFilters({0: cuckoo.to_bytes()}, shards=1).may_hold(probe_keys)


def reference_line_dedup(texts, min_docs):
    docs_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            docs_by_line[line].add(doc_id)
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept_lines = [
            x
            for x in lines
            if len(docs_by_line[x]) < min_docs or max(docs_by_line[x]) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_cuckoo_filter_supports_lookup_and_delete_with_few_false_positives():
    inserted_keys = keys(12_000, seed=1)
    cuckoo = CuckooFilter.holding(inserted_keys)
    assert probe_filter(cuckoo, inserted_keys).all()
    assert probe_filter(cuckoo, keys(100_000, seed=2)).sum() < 25
    cuckoo.delete(inserted_keys[:6000])
    assert (
        probe_filter(cuckoo, inserted_keys[6000:]).all()
        and probe_filter(cuckoo, inserted_keys[:6000]).sum() < 5
    )


def test_cuckoo_filter_reaches_high_load_factor_and_reports_when_full():
    cuckoo = CuckooFilter(bytes(2 * 4096))
    inserted_keys = keys(3800, seed=3)
    assert cuckoo.insert(inserted_keys) and probe_filter(cuckoo, inserted_keys).all()
    assert not cuckoo.insert(keys(300, seed=4))


def test_normalizes_ascii_case_and_padding_and_counts_code_points_and_distinct_docs(
    spark, either_join
):
    common = "é" * 37 + "abc"
    short = "é" * 39
    rare = "r" * 40
    rows = [
        (1, f"{common}\nown\n{common}\n{short}\n{rare}\n{rare}"),
        (2, f" \t{common[:-3]}ABC\r\n{short}\n{rare}"),
        (3, f"{common}\n{common.upper()}\n{short}\n{rare}"),
        (4, f"{short}\n{common}\n"),
        (9, f"{common}\n{short}\n{rare}\n{common}"),
    ]
    expected = [
        (1, f"own\n{short}\n{rare}\n{rare}", 6, 2),
        (2, f"{short}\n{rare}", 3, 1),
        (3, f"{common.upper()}\n{short}\n{rare}", 4, 1),
        (4, f"{short}\n", 3, 1),
        (*rows[4], 4, 0),
    ]
    assert_rows_equal(drop_common_lines(make_documents_df(spark, rows)), expected)


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    line = "c" * 40
    edge_cases = [
        (n, text, (text or "").count("\n") + 1)
        for n, text in enumerate(EDGE_CASE_TEXTS, 10)
    ]
    rows = [(1, line), (1, line), (2, f"{line}\n" * 100_000), (3, line), (None, line)]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows + [row[:2] for row in edge_cases])
    )
    cleaned_df = drop_common_lines(input_df, LineDedupConfig(min_docs=3))
    assert cleaned_df.columns == [*input_df.columns, "n_dropped"]
    expected = [(1, "", 1, 1)] * 2 + [(2, "", 100_001, 100_000)]
    expected += [(3, line, 1, 0), (None, line, 1, 0)]
    expected += [(n, text or "", n_lines, 0) for n, text, n_lines in edge_cases]
    assert_rows_equal(
        cleaned_df.select(*RESULT_COLUMNS, "keys", "row"),
        [(*row, "keys", "row") for row in expected],
    )


def test_incremental_upserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng, config, texts = (
        random.Random(5),
        LineDedupConfig(min_chars=1, min_docs=3, shards=2),
        {},
    )

    def make_batch(ids):
        return {
            n: "\n".join(f"line {rng.randrange(60)}" for _ in range(6)) for n in ids
        }

    for action, batch in [
        ("insert", make_batch(range(10))),
        ("insert", make_batch(range(7, 50))),
        ("delete", make_batch([*range(30, 50), 0, 99])),
    ]:
        index = LineIndex(spark, str(tmp_path), config)
        getattr(index, action)(make_documents_df(spark, batch.items()))
        texts = (
            texts | batch
            if action == "insert"
            else {n: texts[n] for n in texts - batch.keys()}
        )
        assert_rows_equal(
            index.clean(make_documents_df(spark, texts.items())),
            reference_line_dedup(texts, 3),
        )

        filters = ShardedFilters(
            dict(Store(spark, str(tmp_path)).read("filters").collect()), 2
        )
        all_keys = pa.array([config.key(f"line {n}".encode()) for n in range(60)])
        common_keys = {row.key for row in index.common_lines().collect()}
        assert (
            set(all_keys.filter(filters.may_hold(all_keys)).to_pylist()) == common_keys
        )
    assert LineIndex(spark, str(tmp_path)).rule == config


def test_insert_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path), LineDedupConfig(min_chars=1, min_docs=2))
    batch_df = make_documents_df(spark, [(1, "a\nb"), (2, "a")])
    index.insert(batch_df)
    index.insert(batch_df)
    monkeypatch.setattr(index, "_changed_filters", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        index.insert(make_documents_df(spark, [(3, "a\nb")]))
    assert_rows_equal(
        LineIndex(spark, str(tmp_path)).common_lines().drop("key"), [(2, 2)]
    )


def test_handles_empty_input_and_empty_index(spark, tmp_path):
    assert_rows_equal(drop_common_lines(make_documents_df(spark, [])), [])
    cleaned_df = LineIndex(spark, str(tmp_path)).clean(
        make_documents_df(spark, [(1, "a")])
    )
    assert_rows_equal(cleaned_df, [(1, "a", 1, 0)])
