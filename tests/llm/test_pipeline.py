"""End-to-end tests for the five-stage pipeline on a corpus with injected defects."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from tillbook.frames import create_small_df
from tillbook.llm.queries import BYTE_TOKENIZER, get_tokenizer_path

pytestmark = pytest.mark.usefixtures("tokenizers_present")

FOOTER = "This footer is made up, and stands below many of the documents."


def write_data_folder(spark, folder, texts, quality_labels):
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_conflicting_columns(create_small_df(spark, rows + rows[:3], schema))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = create_small_df(
        spark, enumerate(quality_labels), "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return docs_df


@pytest.fixture
def odd_corpus(spark, tmp_path):
    empty_df = write_data_folder(spark, tmp_path, [], [])
    text = prose(random.Random(2), 50)
    docs_df = make_documents_df(
        spark, [*enumerate([*EDGE_CASE_TEXTS, text]), (7, text), (None, text)]
    )
    return empty_df.unionByName(docs_df, allowMissingColumns=True), str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    texts, quality_labels = map(list, zip(*make_labelled_corpus(200, seed=4)))
    original = prose(rng, 30_000)
    texts += [f"{prose(rng, 90)}\n{FOOTER}" for _ in range(6)]
    texts += [original, original, f"{original} and a little more.", *EDGE_CASE_TEXTS]
    input_df = write_data_folder(spark, tmp_path, texts, quality_labels)

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    filtered, line_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )

    clean_ids = {doc_id for doc_id, label in enumerate(quality_labels) if label} | set(
        range(200, 209)
    )
    assert (
        {row.doc_id for row in filtered}
        == {row.doc_id for row in line_deduped}
        == clean_ids
    )
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [205]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in near_deduped) == sorted(clean_ids - {207, 208})
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "is_lossless"),
        [(row.doc_id, tokenizer.encode(row.text).ids, True) for row in mixed],
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [None, 7, 7]),
        ("line_dedup", [None, *range(8), 7]),
        ("near_dedup", [0, 3, 4, 5, 6, 7]),
        ("bpe_encoding", [None, *range(8), 7]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, odd_corpus, name, ids):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, *odd_corpus)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


def test_single_source_mix_samples_each_edge_case_row_once_or_twice(spark, odd_corpus):
    input_counts = Counter(odd_corpus[0].collect())
    mixed_counts = Counter(corpus_pipeline.mix(spark, *odd_corpus).collect())
    assert {
        mixed_counts[row] / input_counts[row] for row in input_counts | mixed_counts
    } == {1, 2}


def test_resume_skips_completed_stages_and_rejects_partial_output(
    spark, tmp_path, monkeypatch
):
    write_data_folder(spark, tmp_path, list("abcde"), [])
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_pipeline(num_stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_drop_stage, range(num_stages)))
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume=True)

    run_pipeline(2)
    assert_rows_equal(run_pipeline(3).select("doc_id"), [(3,), (4,)])
    assert started_stages == [0, 1, 2]
    (tmp_path / "out/without_3/_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException, match="already exists"):
        run_pipeline(4)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_data_folder(spark, tmp_path, [], [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
