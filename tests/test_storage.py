"""Tests for table storage: keyed merges, atomic commits and scratch space."""

import random
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.literals import create_literal_df
from ledgerloom.storage import scratch, tables
from ledgerloom.storage.merge import get_high_water_mark, insert_new, upsert
from ledgerloom.storage.tables import TableSpec, Warehouse
from tests.rows import collect_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))
DAY_PARTITIONED_SPEC = TableSpec("totals", ("key", "day"), lambda: F.col("day"))
MUTABLE_PARTITION_SPEC = TableSpec(
    "records", ("key",), lambda: F.col("day"), keys_move=True
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(
        spark, values, "key string, day date, value int"
    )


def test_upsert_is_idempotent_and_preserves_unmatched_rows(warehouse, rows):
    upsert(
        warehouse.table(DAY_PARTITIONED_SPEC),
        rows(("a", JANUARY, 1), ("b", JANUARY, 2), (None, None, 3)),
    )
    for _ in range(2):
        upsert(
            warehouse.table(DAY_PARTITIONED_SPEC),
            rows(("a", JANUARY, 4), ("a", MARCH, 5), (None, None, 6)),
        )
        assert collect_tuples(warehouse.read(DAY_PARTITIONED_SPEC.name)) == [
            ("a", JANUARY, 4),
            ("a", MARCH, 5),
            ("b", JANUARY, 2),
            (None, None, 6),
        ]


def test_upsert_without_null_safe_equality_reinserts_null_keys(warehouse, rows):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    for value in (1, 2):
        upsert(
            table, rows(("a", JANUARY, value), (None, JANUARY, value)), null_safe=False
        )
    assert collect_tuples(table.read(), "key", "value") == [
        ("a", 2),
        (None, 1),
        (None, 2),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_upsert_keeps_latest_row_when_key_changes_partition(
    spark, tmp_path, rows, bucketed
):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% odd"))
    rng, expected, table = random.Random(5), {}, warehouse.table(MUTABLE_PARTITION_SPEC)
    table.overwrite(rows(), bucketed=bucketed)
    for step in range(6):
        keys = rng.sample("abcdefghijkl", 3 if step else 9)
        updates = {
            key: (key, rng.choice([JANUARY, FEBRUARY, MARCH, None]), step)
            for key in keys
        }
        upsert(table, rows(*updates.values()))
        expected |= updates
        assert collect_tuples(table.read()) == sorted(expected.values())
    assert not spark.catalog.listTables(pattern="ledgerloom_*")
    march_rows = [row for row in sorted(expected.values()) if row[1] == MARCH]
    assert collect_tuples(table.scan(["2025-03-01"])) == march_rows


def test_upsert_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.overwrite(rows(("a", JANUARY, 1), ("a", FEBRUARY, 2), ("a", MARCH, 3)))
    files_before = set(table.read().inputFiles())

    upsert(table, rows(("a", MARCH, 4)), deleting=rows(("a", FEBRUARY, None)))

    assert collect_tuples(table.read(), "day", "value") == [(JANUARY, 1), (MARCH, 4)]
    (reused_file,) = files_before & set(table.read().inputFiles())
    assert "2025-01-01" in reused_file
    unused_paths = table.unused_paths()
    files = {*files_before, *table.read().inputFiles()}
    assert {
        file for file in files if any(path in file for path in unused_paths)
    } == files_before - {reused_file}


def test_read_since_date_prunes_earlier_partitions(warehouse, rows):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.overwrite(
        rows(("a", JANUARY, 1), ("a", FEBRUARY, 2), ("a", MARCH, 3), ("a", None, 4))
    )
    for since, expected in {date(2025, 2, 28): [2, 3], date(2025, 3, 1): [3]}.items():
        assert [
            value for (value,) in collect_tuples(table.read(since), "value")
        ] == expected
        assert len(table.read(since).inputFiles()) == len(expected)


def test_uncommitted_write_is_not_visible(warehouse, rows, stop_before_publishing):
    upsert(
        warehouse.table(DAY_PARTITIONED_SPEC),
        rows(("a", JANUARY, 1)),
        progress={"batch": 1},
    )
    with stop_before_publishing(DAY_PARTITIONED_SPEC.name):
        upsert(
            warehouse.table(DAY_PARTITIONED_SPEC),
            rows(("a", JANUARY, 2)),
            progress={"batch": 2},
        )
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    assert (collect_tuples(table.read()), table.progress) == (
        [("a", JANUARY, 1)],
        {"batch": 1},
    )
    assert table.unused_paths()


def test_removing_unused_paths_preserves_table_data(spark, tmp_path, warehouse, rows):
    table = warehouse.table(MUTABLE_PARTITION_SPEC)
    upsert(table, rows(("a", JANUARY, 1), ("b", FEBRUARY, 2)))
    for update in [("a", MARCH, 3), ("c", None, 4)]:
        upsert(table, rows(update))
    unused_paths = table.unused_paths()

    def get_unused_names(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{directory}/{name}" in unused_paths]

    shutil.copytree(warehouse.root, tmp_path / "tidy", ignore=get_unused_names)

    vacuumed_table = Warehouse(spark, str(tmp_path / "tidy")).table(
        MUTABLE_PARTITION_SPEC
    )
    assert collect_tuples(vacuumed_table.read()) == [
        ("a", MARCH, 3),
        ("b", FEBRUARY, 2),
        ("c", None, 4),
    ]
    assert unused_paths and not vacuumed_table.unused_paths()


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(warehouse, rows):
    snapshot_df = warehouse.store(DAY_PARTITIONED_SPEC, rows(("a", JANUARY, 1)))
    first_writer = warehouse.table(DAY_PARTITIONED_SPEC)
    second_writer = warehouse.table(DAY_PARTITIONED_SPEC)
    first_writer.overwrite(rows(("a", JANUARY, 2)))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(rows(("a", JANUARY, 3)))
    assert collect_tuples(snapshot_df, "value") == [(1,)]
    assert collect_tuples(warehouse.read(DAY_PARTITIONED_SPEC.name), "value") == [(2,)]


def test_append_rejects_schema_mismatch(warehouse, rows):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.overwrite(rows(("a", JANUARY, 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows(("b", JANUARY, 1)).withColumn("value", F.lit("one")))


def test_insert_new_skips_existing_keys_without_rewriting_files(warehouse, rows):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    for value, key in enumerate("bcde"):
        insert_new(table, rows(("a", JANUARY, value), (key, JANUARY, value)))
    assert collect_tuples(table.read(), "key", "value") == list(
        zip("abcde", [0, 0, 1, 2, 3])
    )
    assert all("_versions" in path for path in table.unused_paths())


def test_table_keeps_original_partition_granularity(spark, tmp_path, rows):
    daily_session = spark.newSession()
    daily_session.conf.set(tables.PARTITION_SETTING, "daily")
    Warehouse(daily_session, str(tmp_path)).store(
        DAY_PARTITIONED_SPEC, rows(("a", JANUARY, 1))
    )
    table = Warehouse(spark, str(tmp_path)).table(DAY_PARTITIONED_SPEC)
    assert table.partitions_of(rows(("a", MARCH, 1), ("b", None, 1))) == {
        "2025-03-15",
        "undated",
    }


def test_high_water_mark_defaults_to_epoch(warehouse, rows):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.overwrite(rows(("a", None, 1)))
    assert get_high_water_mark(table, "day") == date(1970, 1, 1)
    table.append(rows(("a", MARCH, 1), ("a", JANUARY, 1)))
    assert get_high_water_mark(table, "day") == MARCH


def test_scratch_context_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)
    assert outer_df.count() == 3


def test_only_materialized_results_can_be_released(spark, warehouse, rows):
    materialized_df = scratch.materialize(spark.range(3))
    files = materialized_df.inputFiles()
    scratch.release(materialized_df)
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)
    with pytest.raises(KeyError):
        scratch.release(warehouse.store(DAY_PARTITIONED_SPEC, rows(("a", JANUARY, 1))))
