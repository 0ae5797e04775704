"""Tests that stream output is independent of micro-batch boundaries and that replaying a batch is idempotent."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from strata.plans.upkeep import purge
from strata.sources.tables import Table
from strata.streaming.batches import Progress
from strata.streaming.feeds import (
    start_change_metrics_stream,
    start_upsert_stream,
    start_dedup_stream,
)
from strata.streaming.history import start_history_stream
from tests.model import OPEN_END_DATE
from tests.people import (
    SOURCE_SCHEMA,
    SPEC,
    before,
    day,
    collect_sorted,
    make_source_row,
    make_source_df,
    versions,
)

STREAMS = {
    "history": lambda stream_df, table, progress: start_history_stream(
        stream_df, table, SPEC, progress
    ),
    "current": lambda stream_df, table, progress: start_upsert_stream(
        stream_df, table, SPEC, progress
    ),
    "once": lambda stream_df, table, progress: start_dedup_stream(
        stream_df, table, ["id", "name"], progress
    ),
    "counts": lambda stream_df, table, progress: start_change_metrics_stream(
        stream_df, table, SPEC, progress, timedelta(days=1)
    ),
}


@pytest.fixture
def table(lake) -> Table:
    return lake.table("staging", "dbo", "target")


@pytest.fixture
def feed(spark, table, tmp_path):
    """Return a function that resumes a stream from its checkpoint and processes the given rows as one micro-batch."""
    input_path = str(tmp_path / "inbox")
    progress = Progress(str(tmp_path / "progress"))

    def process_batch(kind: str, *rows: tuple) -> None:
        make_source_df(spark, *rows).coalesce(1).write.parquet(
            input_path, mode="append"
        )
        STREAMS[kind](
            spark.readStream.schema(SOURCE_SCHEMA).parquet(input_path), table, progress
        ).awaitTermination()

    return process_batch


def state(name: str, load_day: int, deleted=OPEN_END_DATE) -> tuple:
    return make_source_row(1, name, None, day(load_day), deleted)


@pytest.mark.parametrize("batch_size", [1, 2, 5])
def test_history_is_independent_of_batch_boundaries(feed, table, batch_size):
    rows = [
        state("A", 1),
        state("B", 2),
        state("A", 2),
        state("A", 3),
        state("A", 4, deleted=day(4)),
    ]
    for offset in range(0, len(rows), batch_size):
        feed("history", *rows[offset : offset + batch_size])
    assert versions(table.read()) == [
        (1, "A", day(1), before(2), 0),
        (1, "A", day(3), day(4), 0),
        (1, "B", day(2), before(3), 0),
    ]


def test_small_batch_preserves_history_of_unaffected_keys(feed, table, tiny_slices):
    feed("history")
    feed("history", *[make_source_row(key, "A", None, day(1)) for key in range(30)])
    feed("history", state("B", 2))
    feed("history", make_source_row(2, "A", None, day(3)))
    changed_versions = [
        (1, "A", day(1), before(2), 0),
        (1, "B", day(2), OPEN_END_DATE, 1),
    ]
    assert versions(table.read()) == sorted(
        changed_versions
        + [(key, "A", day(1), OPEN_END_DATE, 1) for key in range(30) if key != 1]
    )


def test_history_stream_rejects_out_of_order_loads(feed):
    feed("history", state("B", 2))
    with pytest.raises(StreamingQueryException, match="came after rows loaded at"):
        feed("history", state("A", 1))


def test_upsert_reinserts_deleted_key_only_on_newer_change(feed, table):
    feed(
        "current",
        make_source_row(1, "A", day(2), deleted=day(5)),
        make_source_row(2, "X", day(2)),
        make_source_row(None, "?", day(2)),
    )
    feed(
        "current",
        make_source_row(1, "A", day(2), day(9)),
        make_source_row(2, "older", day(1), day(9)),
    )
    assert collect_sorted(table.read().select("id", "name")) == [(2, "X")]
    feed("current", make_source_row(1, "back", day(6)))
    assert collect_sorted(table.read().select("id", "name")) == [(1, "back"), (2, "X")]


@pytest.mark.parametrize(
    ("kind", "measure", "expected"),
    [("once", "count(*)", 2), ("counts", "sum(row_count)", 4)],
)
def test_batch_replayed_after_failure_is_applied_exactly_once(
    feed, table, monkeypatch, kind, measure, expected
):
    original_publish = Table.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "publish", publish_then_fail)
        feed(kind, state(None, 1), state(None, 2))
    feed(kind, state(None, 3), state("B", 3))
    assert table.read().selectExpr(measure).first()[0] == expected


@pytest.mark.parametrize("kind", ["history", "current"])
def test_single_row_update_to_large_table_writes_few_rows_exactly_once(
    feed, table, monkeypatch, kind
):
    feed(kind, *[make_source_row(key, "A", day(1)) for key in range(5_000)])
    initial_row_count = table.read_all_files().count()
    original_publish = Table.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "publish", publish_then_fail)
        feed(kind, make_source_row(1, "B", day(2)))
    assert table.read_all_files().count() - initial_row_count <= 5
    feed(kind, make_source_row(2, "A", day(1), day(3), deleted=day(3)))
    active_df = table.read().where("__is_active = 1" if kind == "history" else "true")
    assert collect_sorted(active_df.groupBy("name").count()) == [("A", 4_998), ("B", 1)]
    assert table.read().count() == (5_001 if kind == "history" else 4_999)


def test_purge_removes_key_from_stream_state_and_stream_resumes(spark, feed, table):
    feed(
        "history",
        *[make_source_row(key, name, day(1)) for key in (1, 2) for name in "AB"],
    )
    purge({"people": table}, spark.range(2, 3))
    table.vacuum()
    assert table.read_all_files().where("id = 2").isEmpty()
    feed("history", state("C", 2))
    assert [row[1:] for row in versions(table.read())] == [
        ("A", day(1), day(1), 0),
        ("B", day(1), before(2), 0),
        ("C", day(2), OPEN_END_DATE, 1),
    ]
