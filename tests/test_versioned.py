"""Tests for atomic, idempotent writes to versioned Parquet tables."""

import pytest
from pyspark import TaskContext

from airlens.sources.versioned import (
    VersionedTable,
    format_batch_label,
    list_obsolete_folders,
)
from tests.crashes import crash_before_publishing
from tests.rows import day, make_dataframe, collect_rows

SCHEMA = "id bigint, date date, note string"
APRIL, MAY, JUNE = day(-1), day(0), day(31)
APRIL_PARTITIONS = [APRIL.replace(day=1)]


@pytest.fixture
def table(spark, work):
    table = VersionedTable(work / "table", SCHEMA, dated_by="date", numbered_by="id")
    table.append(
        make_dataframe(spark, SCHEMA, [(1, APRIL, "a"), (2, MAY, "b"), (9, MAY, "c")])
    )
    return table


def read_notes(table: VersionedTable) -> str:
    return "".join(sorted(note for (note,) in collect_rows(table.read(), "note")))


def list_obsolete_paths(table: VersionedTable) -> list[str]:
    return [
        path.removeprefix(f"{table.folder.path}/")
        for path in list_obsolete_folders(table.folder)
    ]


def test_labelled_append_is_idempotent(spark, table):
    df = make_dataframe(spark, SCHEMA, [(10, JUNE, "d")])
    assert [
        table.append(df, "first"),
        table.append(df, "first"),
        table.append(df, "second"),
    ] == [1, 0, 1]
    assert read_notes(table) == "abcdd"


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    april_files = table.read(APRIL_PARTITIONS).inputFiles()
    table.upsert(
        make_dataframe(spark, SCHEMA, [(2, MAY, "x"), (3, JUNE, "y")]), ["id", "date"]
    )
    assert read_notes(table) == "acxy"
    assert april_files and table.read(APRIL_PARTITIONS).inputFiles() == april_files
    assert sorted(collect_rows(snapshot_df, "note")) == [("a",), ("b",), ("c",)]
    assert list_obsolete_paths(table) == ["version=1/month=2026-05-01"]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    df = spark.range(10, 50_010, numPartitions=2).selectExpr(
        "id", "DATE '2026-06-01' AS date", "'' AS note"
    )
    assert table.append(df.mapInArrow(fail_first_attempt, SCHEMA)) == 50_000
    assert (table.read().count(), table.manifest().last_id) == (50_003, 50_009)


def test_failed_write_rolls_back_and_can_be_retried(spark, table):
    df = make_dataframe(spark, SCHEMA, [(2, MAY, "x")])
    with crash_before_publishing("version=2"):
        table.replace(df, "swap")
    assert (read_notes(table), table.folder.names()) == ("abc", ["version=1"])
    table.replace(df, "swap")
    assert read_notes(table) == "x"


def test_truncating_partition_preserves_last_id(spark, table):
    table.replace(make_dataframe(spark, SCHEMA, []), months=[MAY])
    assert (read_notes(table), table.months(), table.manifest().last_id) == (
        "a",
        APRIL_PARTITIONS,
        9,
    )


def test_second_concurrent_commit_fails(spark, table):
    with pytest.raises(FileExistsError), table.folder.new_version() as pending_version:
        pending_version.write_text("part", "")
        table.append(make_dataframe(spark, SCHEMA, [(10, JUNE, "d")]))
    assert read_notes(table) == "abcd"


def test_compaction_preserves_rows_and_makes_earlier_versions_obsolete(spark, table):
    table.append(make_dataframe(spark, SCHEMA, [(10, MAY, "d")]))
    assert list_obsolete_paths(table) == []
    table.compact()
    assert read_notes(table) == "abcd"
    assert len(table.read().inputFiles()) == 2
    assert list_obsolete_paths(table) == ["version=1", "version=2"]


def test_files_are_sorted_and_file_count_is_independent_of_input_partitions(
    spark, work
):
    for num_partitions in (1, 12):
        table = VersionedTable(
            work / f"from-{num_partitions}", SCHEMA, dated_by="date", sorted_by=["id"]
        )
        ids_df = spark.range(600, 0, -1, num_partitions)
        table.append(
            ids_df.selectExpr(
                "id", "DATE '2026-04-01' + int(id % 61) AS date", "'' note"
            )
        )
        assert len(table.read().inputFiles()) == 2
        april_rows = collect_rows(table.read(APRIL_PARTITIONS), "date", "id")
        assert april_rows == sorted(april_rows)


def test_manifest_retains_only_latest_batch_label_per_stream(spark, table):
    for label in (
        format_batch_label("a", 0),
        "load",
        format_batch_label("ab", 0),
        format_batch_label("a", 1),
        format_batch_label("a", 1),
    ):
        table.append(make_dataframe(spark, SCHEMA, [(10, JUNE, "d")]), label)
    assert read_notes(table) == "abcdddd"
    assert table.manifest().labels == [
        "load",
        format_batch_label("ab", 0),
        format_batch_label("a", 1),
    ]
