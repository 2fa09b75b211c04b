"""Tests for publishing, upserts and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.comparison import assert_rows_equal, get_query_plan
from tillbook.frames import create_small_df
from tillbook.sources.scratch import create_scratch_folder, get_scratch_root
from tillbook.sources.store import PARTS_PER_COMPACTION, Store, publish


def make_key_value_df(spark, rows):
    return create_small_df(spark, rows, "id long, value string").coalesce(1)


def test_new_version_replaces_tables_without_affecting_active_readers(spark, tmp_path):
    root = f"{tmp_path}/shop [1]"
    store_v1 = publish(spark, root, {"a": spark.range(2), "b": spark.range(3)})
    snapshot_df = store_v1.read("a")
    store_v2 = publish(spark, root, {"a": spark.range(5), "b": spark.range(0)})
    assert (
        snapshot_df.count(),
        store_v2.read("a").count(),
        store_v2.read("b").count(),
    ) == (2, 5, 0)
    (superseded,) = store_v2.superseded_folders()
    assert store_v1.locations("a")[0].endswith(f"{superseded}/a")


def test_failed_write_publishes_no_tables(spark, tmp_path):
    publish(spark, str(tmp_path), {"a": spark.range(2)})
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="disk full"):
        publish(spark, str(tmp_path), {"a": spark.range(9), "b": failing_df})
    store = Store(spark, str(tmp_path))
    assert (store.names, store.read("a").count(), store.superseded_folders()) == (
        ["a"],
        2,
        [],
    )
    with pytest.raises(LookupError):
        store.read("b")


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    stale_store = Store(spark, str(tmp_path))
    publish(spark, str(tmp_path), {"a": spark.range(2)})
    with pytest.raises(FileExistsError), stale_store.change() as change:
        change.write({"a": spark.range(9)})
    assert Store(spark, str(tmp_path)).read("a").count() == 2


def test_upserts_keep_latest_row_and_compact_without_rewriting_large_base(
    spark, tmp_path
):
    base = {key: f"value {key**3}" for key in range(5000)}
    batches = [base] + [
        {n % 3: f"update {n}", -n: None} for n in range(1, PARTS_PER_COMPACTION + 3)
    ]
    expected = {}
    for batch in batches:
        with Store(spark, str(tmp_path)).change() as change:
            change.upsert("table", make_key_value_df(spark, batch.items()), ["id"])
        expected |= batch

    store = Store(spark, str(tmp_path))
    assert store.version == len(batches)
    assert_rows_equal(store.read("table"), expected.items())
    keys_df = make_key_value_df(spark, [(1, None), (4999, None), (7000, None)])
    assert_rows_equal(
        store.lookup("table", keys_df), [(1, expected[1]), (4999, expected[4999])]
    )
    versions = {
        Path(file).parts[-3].split("-")[0] for file in store.read("table").inputFiles()
    }
    assert "v1" in versions and len(versions) == 4


def upsert_batches(spark, root, batches):
    for batch in batches:
        with Store(spark, str(root)).change() as change:
            change.upsert("table", make_key_value_df(spark, batch), ["id"])
    return Store(spark, str(root))


def test_read_scans_each_part_once_when_most_rows_are_in_newer_parts(spark, tmp_path):
    batches = [
        [(key, f"part {n}") for key in range(50 * n, 50 * n + 100)] for n in range(3)
    ]
    result_df = upsert_batches(spark, tmp_path, batches).read("table")
    assert get_query_plan(result_df).count("FileScan") == len(batches)
    assert_rows_equal(result_df, dict(sum(batches, [])).items())


@pytest.mark.parametrize("base_rows", [0, 5000], ids=["small base", "large base"])
def test_null_and_duplicate_key_handling_is_independent_of_part_sizes(
    spark, tmp_path, base_rows
):
    unchanged_rows = [(None, "old"), (1, "old")] * 2 + [
        (key + 9, f"{key**3}") for key in range(base_rows)
    ]
    replaced_rows = [(2, "old")] * 2
    batch_2 = [(None, "new"), (2, None), (3, "new")] * 2
    batch_3 = [(None, "last"), (3, "last")] * 2
    result_df = upsert_batches(
        spark, tmp_path, [unchanged_rows + replaced_rows, batch_2, batch_3]
    ).read("table")
    assert_rows_equal(
        result_df, [*unchanged_rows, (None, "last"), (2, None), (3, "last")]
    )


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    assert get_scratch_root(make_stub_session("yarn", conf)) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", {}))


def test_scratch_folders_are_unique_and_under_scratch_root(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert get_scratch_root(spark).rstrip("/") in first
