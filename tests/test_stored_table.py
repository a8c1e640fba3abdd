"""Tests for StoredTable writes, including recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seismart.runtime import create_local_dataframe
from seismart.sources import stored
from seismart.sources.stored import BUCKETS_SETTING, StoredTable
from tests.support import SimulatedJobFailure, to_sorted_rows, settings, stopping

SCHEMA = "part int, key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(
        spark, str(tmp_path), "table", SCHEMA, ["part", "key"], {"part": F.col("part")}
    )
    assert table.read().isEmpty()
    assert (
        table.insert_missing(rows((1, "a", 0), (1, None, 0), (2, "b", 0), (3, "c", 0)))
        == 4
    )
    return table


def test_insert_skips_existing_keys_including_nulls(table, rows):
    assert table.insert_missing(rows((1, "a", 9), (1, None, 9), (4, "d", 9))) == 1
    assert table.insert_missing(rows()) == 0
    assert to_sorted_rows(table.read().where("value = 9")) == [(4, "d", 9)]


def test_merge_rewrites_only_affected_partitions_and_can_empty_a_partition(
    spark, table, rows
):
    unaffected_files = set(Path(table.path, "part=3").iterdir())
    table.merge(
        rows((1, None, 5), (2, "b", -1), (4, "d", 5)), is_deletion=F.col("value") < 0
    )
    expected = {(1, "a", 0), (1, None, 5), (3, "c", 0), (4, "d", 5)}
    assert set(to_sorted_rows(table.read())) == expected
    assert (
        set(to_sorted_rows(spark.read.parquet(table.path).select(*table.columns)))
        == expected
    )
    assert set(Path(table.path, "part=3").iterdir()) == unaffected_files


def test_delete_can_empty_the_table(table, rows):
    table.delete(rows((0, "", 0)), ["value"])
    assert table.read().isEmpty()
    table.upsert(rows((1, "a", 1)))
    assert to_sorted_rows(table.read()) == [(1, "a", 1)]


def test_read_recovers_partition_after_interrupted_swap(table, rows):
    with stopping(StoredTable, "_swap_in"), pytest.raises(SimulatedJobFailure):
        table.upsert(rows((1, "a", 5)))
    for file in Path(table.path, "part=1").iterdir():
        file.unlink()
    assert set(to_sorted_rows(table.read())) == {
        (1, "a", 5),
        (1, None, 0),
        (2, "b", 0),
        (3, "c", 0),
    }


def test_many_small_appends_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(stored, "SMALL_FILES", 3)
    unaffected_files = set(Path(table.path, "part=3").iterdir())
    for i in range(5):
        assert table.insert_missing(rows((1, str(i), 1))) == 1
    assert len(list(Path(table.path, "part=1").glob("part-*"))) <= 3
    assert set(Path(table.path, "part=3").iterdir()) == unaffected_files
    assert table.read().count() == 9


def test_writes_and_lookups_prune_unrelated_partitions(table, rows):
    # Add a corrupt file so that any scan of this partition fails.
    Path(table.path, "part=3", "part-damaged.parquet").write_bytes(b"not Parquet")
    assert table.insert_missing(rows((1, "a", 1), (1, "e", 1))) == 1
    table.upsert(rows((2, "b", 2)))
    assert to_sorted_rows(
        table.matching(rows((1, "e", 0), (2, "b", 0)), ["part", "key"])
    ) == [(1, "e", 1), (2, "b", 2)]


def test_first_batch_size_determines_bucket_count(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_PER_BUCKET", 50)
    table = StoredTable(spark, str(tmp_path), "table", SCHEMA, ["key"])
    table.upsert(rows(*((0, str(i), 0) for i in range(1000))))
    initial_files = set(tmp_path.glob("table.parquet/bucket=*/part-*"))
    table.upsert(rows((0, "7", 1)))
    assert len({file.parent for file in initial_files}) == 20
    assert (
        len(
            {
                file.parent
                for file in initial_files
                - set(tmp_path.glob("table.parquet/bucket=*/part-*"))
            }
        )
        == 1
    )


def test_bucket_count_is_fixed_at_table_creation(spark, tmp_path, rows):
    batch_df = rows(*((0, str(i), 0) for i in range(30)))
    for num_buckets, expected_inserts in (("3", 30), ("5", 0)):
        with settings(spark, {BUCKETS_SETTING: num_buckets}):
            assert (
                StoredTable(
                    spark, str(tmp_path), "table", SCHEMA, ["key"]
                ).insert_missing(batch_df)
                == expected_inserts
            )


def test_unpartitioned_table_supports_all_write_operations(spark, tmp_path, rows):
    table = StoredTable(
        spark, str(tmp_path), "table", SCHEMA, ["key"], stored.UNPARTITIONED
    )
    table.replace(rows((0, "a", 0), (0, "b", 0)))
    assert table.insert_missing(rows((0, "b", 1), (0, "c", 1))) == 1
    with stopping(StoredTable, "_swap_in"), pytest.raises(SimulatedJobFailure):
        table.merge(rows((0, "a", -1), (0, "b", 2)), is_deletion=F.col("value") < 0)
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(spark.read.parquet(table.path))
        == [(0, "b", 2), (0, "c", 1)]
    )
    table.delete(rows((0, "", 0)), ["part"])
    assert table.read().isEmpty()
