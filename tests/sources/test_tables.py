from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from strata.session import run_in_parallel, create_local_df
from strata.sources.tables import (
    Table,
    TableError,
    TableExistsError,
    WriteConflictError,
)
from tests.people import collect_sorted

TABLE_IDENTIFIER = ("raw", "dbo", "numbers")


@pytest.fixture
def table(lake) -> Table:
    return lake.table(*TABLE_IDENTIFIER)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("overwrite", [5]), ("append", [0, 1, 5]), ("ignore", [0, 1])],
)
def test_write_creates_table_then_respects_save_mode(spark, lake, mode, expected):
    lake.write(spark.range(2), *TABLE_IDENTIFIER, mode)
    lake.write(spark.range(5, 6), *TABLE_IDENTIFIER, mode)
    assert ids(lake.read(*TABLE_IDENTIFIER)) == expected


def test_error_mode_raises_with_table_name_and_preserves_data(spark, table):
    table.write(spark.range(2), "error")
    with pytest.raises(TableExistsError, match="dbo/numbers"):
        table.write(spark.range(5), "error")
    assert ids(table.read()) == [0, 1]


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, table):
    table.write(spark.range(3), "error")
    snapshot_df = table.read()
    table.write(table.read().withColumn("id", F.col("id") * 10), "overwrite")
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [0, 10, 20])
    assert ids(table.read(table.version(1))) == [0, 1, 2]
    assert len(table.unused_folders()) == 1


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    table.write(spark.range(2), "error")
    failing_df = spark.range(0, 8, numPartitions=4).where(
        "id < 6 OR isnull(raise_error('disk full'))"
    )
    with pytest.raises(Exception, match="disk full"):
        table.write(failing_df, "overwrite")
    assert ids(table.read()) == [0, 1]


def test_staging_without_publishing_does_not_create_table(spark, lake, table):
    table.stage(spark.range(2))
    assert not lake.exists(*TABLE_IDENTIFIER)
    with pytest.raises(TableError, match="raw.dbo.numbers"):
        lake.read(*TABLE_IDENTIFIER)


def test_publish_from_stale_version_raises_write_conflict(spark, table):
    table.write(spark.range(1), "error")
    base_version = table.current()
    table.publish(base_version, table.stage(spark.range(1, 2)))
    with pytest.raises(WriteConflictError):
        table.publish(base_version, table.stage(spark.range(2, 3)))
    assert ids(table.read()) == [1]


def test_concurrent_appends_are_all_committed(spark, lake):
    run_in_parallel(
        spark,
        lambda i: lake.write(spark.range(i, i + 1), *TABLE_IDENTIFIER, "append"),
        range(7),
    )
    assert ids(lake.read(*TABLE_IDENTIFIER)) == list(range(7))
    assert lake.table(*TABLE_IDENTIFIER).current().number == 7


def test_append_merges_schema_by_name_and_widens_types(spark, table):
    table.write(create_local_df(spark, [(1, "a")], "id int, old string"), "append")
    table.write(
        create_local_df(spark, [(True, 2**40)], "new boolean, id bigint"), "append"
    )
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("old", "string"),
        ("new", "boolean"),
    ]
    assert collect_sorted(table.read()) == [(1, "a", None), (2**40, None, True)]


def test_append_rejects_incompatible_type_before_writing(spark, table):
    table.write(spark.range(1), "append")
    with pytest.raises(TableError, match="stored as bigint"):
        table.write(create_local_df(spark, [("x",)], "id string"), "append")
    assert table.unused_folders() == []


def test_discard_only_accepts_data_staged_by_current_run(spark, lake, table):
    staged = table.stage(spark.range(2))
    for table_instance, folder in (
        (lake.table(*TABLE_IDENTIFIER), staged.folder),
        (table, "data"),
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            table_instance.discard(replace(staged, folder=folder))
    table.discard(staged)
    assert table.folder.subfolders("data") == []


def test_rewriting_shallow_clone_leaves_source_unchanged(spark, table, tmp_path):
    source_path = str(tmp_path / "original")
    spark.range(3).write.parquet(source_path)
    table.adopt(source_path)
    table.rewrite(lambda df: df.where("id > 0"))
    assert (ids(table.read()), ids(spark.read.parquet(source_path))) == (
        [1, 2],
        [0, 1, 2],
    )


def test_externally_written_table_is_read_only(spark, lake):
    spark.range(2).write.parquet(lake.path(*TABLE_IDENTIFIER))
    assert lake.exists(*TABLE_IDENTIFIER)
    with pytest.raises(TableError, match="another tool's parquet table"):
        lake.write(spark.range(5), *TABLE_IDENTIFIER, "overwrite")
    assert ids(lake.read(*TABLE_IDENTIFIER)) == [0, 1]


def test_column_lists_are_trimmed_and_validated(spark, lake):
    lake.write(
        create_local_df(spark, [(1, 2, 3)], "a int, `b.c` int, d int"),
        *TABLE_IDENTIFIER,
        "error"
    )
    assert lake.read(*TABLE_IDENTIFIER, " b.c ,a").collect() == [(2, 1)]
    assert lake.read(*TABLE_IDENTIFIER, " * ").columns == ["a", "b.c", "d"]
    with pytest.raises(ValueError, match="'a, e'"):
        lake.read(*TABLE_IDENTIFIER, "a, e")


def test_arguments_are_validated_before_writing(spark, lake):
    df = spark.range(1)
    for args in (
        ([1], *TABLE_IDENTIFIER, "error"),
        (df, "raw", None, "t", "error"),
        (df, *TABLE_IDENTIFIER, 1),
    ):
        with pytest.raises(TypeError):
            lake.write(*args)
    for args in (
        (*TABLE_IDENTIFIER, "upsert"),
        ("raw", "..", "t", "error"),
        ("raw", "dbo", "a/b", "error"),
    ):
        with pytest.raises(ValueError):
            lake.write(df, *args)
    with pytest.raises(TypeError, match="columns"):
        lake.read(*TABLE_IDENTIFIER, ["a"])
    assert not lake.exists(*TABLE_IDENTIFIER)
