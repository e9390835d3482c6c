import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import create_df, explain_plan, collect_sorted
from tillhouse.sources.folders import AlreadyRunningError, Folder
from tillhouse.sources.inputs import read_input
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import disposable_scratch, materialise, new_scratch_path
from tillhouse.sources.tables import AppendTable, DatasetGroup


def create_df_with_failing_partition(spark):
    """Create a DataFrame in which only the last partition raises an error when evaluated."""
    return spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7, "boom").isNull()
    )


def test_commits_support_time_travel_and_change_feed(spark, path):
    table = AppendTable(spark, path)
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 1))
    assert collect_sorted(table.read()) == [(0,), (10,), (20,)]
    assert collect_sorted(table.read(as_of=2)) == [(0,), (10,)]
    assert collect_sorted(table.change_feed(2, 3)) == [
        (2, "insert", 10),
        (3, "insert", 20),
    ]


def test_read_is_isolated_from_later_commits(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(5))
    assert snapshot_df.count() == 2


def test_failed_write_leaves_no_partial_data(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(1))
    with pytest.raises(Exception, match="boom"):
        table.append(create_df_with_failing_partition(spark))
    assert table.versions() == [1]
    assert spark.read.parquet(path).count() == 1


def test_existing_version_cannot_be_overwritten(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(1), version=1)
    with pytest.raises(FileExistsError):
        table.append(spark.range(5), version=1)
    assert table.read().count() == 1


def test_append_by_name_preserves_table_schema(spark, path):
    table = AppendTable(spark, path)
    table.append(
        create_df(spark, "item string, fit string, load_no int", [("a", "slim", 0)])
    )
    table.append_by_name(create_df(spark, "LOAD_NO bigint, Item string", [(1, "b")]))
    reloaded_df = AppendTable(spark, path).read()
    assert reloaded_df.dtypes == [
        ("item", "string"),
        ("fit", "string"),
        ("load_no", "int"),
    ]
    assert collect_sorted(reloaded_df) == [("a", "slim", 0), ("b", None, 1)]


@pytest.mark.parametrize("columns", [["id", "colour"], ["id", "ID"]])
def test_append_by_name_rejects_unknown_or_duplicate_columns(spark, path, columns):
    table = AppendTable(spark, path)
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="unknown or repeated"):
        table.append_by_name(spark.range(1).select("id", "id").toDF(*columns))
    assert table.versions() == [1]


def test_compaction_preserves_upserts(spark, path):
    table = KeyedTable(spark, path, ["key"])
    table.compact_every = 2
    expected = {}
    for step, key in enumerate(["a", None, "a", "b", None]):
        table.merge(create_df(spark, "key string, step int", [(key, step)]))
        expected[key] = step
        assert set(table.read().collect()) == set(expected.items())
    assert all("commit_version=5" in file for file in table.read().inputFiles())


def test_small_upserts_do_not_rewrite_a_large_table(spark, path):
    table = KeyedTable(spark, path, ["id"], compact_every=2)
    for step, ids in enumerate([range(100), [1, 2], [2, 100]]):
        table.merge(
            create_df(spark, "id int, step int", [(row_id, step) for row_id in ids])
        )
    assert table.read().count() == 101
    assert collect_sorted(table.read().filter("step > 0")) == [(1, 1), (2, 2), (100, 2)]
    assert spark.read.parquet(table.version_path(3)).count() == 3


def test_dataset_group_commit_is_atomic(spark, path):
    group = DatasetGroup(spark, path)
    group.commit({"a": spark.range(1), "b": spark.range(1)})
    group.commit({"a": spark.range(2), "b": spark.range(3)})
    with pytest.raises(Exception, match="boom"):
        group.commit(
            {"a": spark.range(9), "b": create_df_with_failing_partition(spark)}
        )
    assert {name: df.count() for name, df in group.read().items()} == {"a": 2, "b": 3}


def test_lock_stays_exclusive_until_released(spark, path):
    folder = Folder(spark, path)
    with folder.lock("job", expiry_seconds=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunningError), folder.lock("job", expiry_seconds=2):
            pass
    with folder.lock("job"):
        pass


def test_stale_lock_expires_without_being_deleted(spark, path):
    stale_lock = Path(path, "_locks", "job-0")
    stale_lock.parent.mkdir(parents=True)
    stale_lock.touch()
    os.utime(stale_lock, (0, time.time() - 3600))
    folder = Folder(spark, path)
    with folder.lock("job"), pytest.raises(AlreadyRunningError), folder.lock("job"):
        pass
    assert stale_lock.exists()


def test_disposable_scratch_deletes_only_paths_created_in_its_scope(spark):
    outer_dir = os.path.dirname(new_scratch_path(spark, "before"))
    outer_df = materialise(spark.range(3), "kept")
    with disposable_scratch(spark):
        inner_path = new_scratch_path(spark, "inner")
        spark.range(3).write.parquet(inner_path)
    assert not Folder(spark, os.path.dirname(inner_path)).has(
        os.path.basename(inner_path)
    )
    assert outer_df.count() == 3
    assert os.path.dirname(new_scratch_path(spark, "after")) == outer_dir


def test_read_input_repartitions_only_files_with_too_few_row_groups(
    spark, samples, tmp_path
):
    orders = pq.read_table(samples / "sf0.1" / "raw_orders.parquet")
    for name, num_row_groups in (("whole", 1), ("split", 8)):
        row_group_size = orders.num_rows // num_row_groups
        pq.write_table(
            orders, tmp_path / f"{name}.parquet", row_group_size=row_group_size
        )
    assert "Exchange" in explain_plan(read_input(spark, tmp_path, "whole", spread=True))
    assert "Exchange" not in explain_plan(
        read_input(spark, tmp_path, "split", spread=True)
    )


def test_commits_are_compressed_with_zstandard(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(10, numPartitions=1))
    (file,) = Path(table.version_path(1)).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
