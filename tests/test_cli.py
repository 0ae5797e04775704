"""End-to-end CLI tests, from file ingestion to auditing the history table. All input files are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strata import cli
from strata.streaming.feeds import watch_landing
from tests.model import OPEN_END_DATE
from tests.people import (
    CONFIG,
    before,
    day,
    make_history_df,
    collect_sorted,
    make_source_row,
    make_source_df,
    stored,
    versions,
)

CONFIG_HEADER = "source_table_name,sink_table_name,primary_key,incremental_column,hard_delete_column,selected_columns"


@pytest.fixture
def strata(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: cli.main(["--lake", lake.root, *map(str, args)])


@pytest.fixture
def config(tmp_path):
    path = tmp_path / "loads.csv"
    path.write_text(f"{CONFIG_HEADER}\nperson,person_history,id,changed,deleted_at,\n")
    return path


def test_ingest_and_run_build_history_from_landing_files(
    strata, staging, config, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for load_day, name in ((1, "Ann"), (2, "Anna")):
        (landing_dir / f"{load_day}.csv").write_text(
            f"id,name,changed,deleted at\n7,{name},{day(load_day)},\n8,Bo,{day(1)},\n"
        )
        assert (
            strata(
                "ingest",
                "raw.dbo.person",
                landing_dir,
                "--source-name",
                "crm",
                "--entity-name",
                "person",
            )
            == 0
        )
        assert strata("run", config, "--run-id", f"day-{load_day}") == 0
    assert versions(staging.sink(CONFIG).read()) == [
        ("7", "Ann", day(1), before(2), 0),
        ("7", "Anna", day(2), OPEN_END_DATE, 1),
        ("8", "Bo", day(1), OPEN_END_DATE, 1),
    ]
    assert (
        "person_history SCD Success row_count=3 new=0 updated=1"
        in capsys.readouterr().out
    )

    strata("sql", "SELECT max(name) FROM person_history", "staging.dbo.person_history")
    strata("plan", config)
    strata("health", "staging.monitor.staging_log")
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("Bo", "incremental", "is_stale"))


def test_ingests_watched_folder_until_stream_is_stopped(
    strata, staging, tmp_path, monkeypatch
):
    def start_and_capture_query(*args):
        queries.append(watch_landing(*args))
        return queries[-1]

    monkeypatch.setattr(cli, "watch_landing", start_and_capture_query)
    landing_dir = tmp_path / "landing"
    raw_table = staging.source(CONFIG)
    queries = []
    landing_dir.mkdir()
    options = (
        "--source-name",
        "crm",
        "--entity-name",
        "person",
        "--watch-every",
        "1 second",
    )
    with ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(
            strata, "ingest", "raw.dbo.person", landing_dir, *options
        )
        try:
            for file_number in (1, 2):
                (tmp_path / "upload").write_text(f"id\n{file_number}\n")
                (tmp_path / "upload").rename(landing_dir / f"{file_number}.csv")
                deadline = time.monotonic() + 120
                while not (
                    raw_table.exists() and raw_table.current().number == file_number
                ):
                    assert time.monotonic() < deadline and not ingest_future.done()
                    time.sleep(0.2)
        finally:
            for query in queries:
                query.stop()
    assert (ingest_future.result(), collect_sorted(raw_table.read().select("id"))) == (
        0,
        [("1",), ("2",)],
    )


def test_load_csv_creates_exportable_table(spark, strata, lake, config, tmp_path):
    assert strata("load-csv", "raw.dbo.loads", config) == 0
    assert collect_sorted(lake.read("raw", "dbo", "loads", "primary_key")) == [("id",)]
    strata("export", "raw.dbo.loads", tmp_path / "copy", "--format", "orc")
    assert collect_sorted(spark.read.orc(str(tmp_path / "copy"))) == collect_sorted(
        lake.read("raw", "dbo", "loads")
    )


def test_imported_history_can_be_audited_repaired_and_rolled_back(
    spark, strata, lake, staging, config, tmp_path
):
    make_history_df(
        spark, stored(1, "A", day(1)), stored(1, "B", day(3))
    ).write.parquet(str(tmp_path / "old"))
    strata("import", "staging.dbo.person_history", tmp_path / "old")
    strata("audit", config, "person_history", "--save-as", "staging.monitor.faults")
    assert collect_sorted(
        lake.read("staging", "monitor", "faults", "id, extra_active")
    ) == [(1, 1)]

    strata("repair", config, "person_history", "--quarantine", "staging.dbo.rejected")
    strata("archive", "staging.dbo.person_history", "--before", day(9))
    strata("consolidate", "staging.dbo.person_history")
    assert versions(staging.sink(CONFIG).read()) == [
        (1, "A", day(1), before(3), 0),
        (1, "B", day(3), OPEN_END_DATE, 1),
    ]
    strata("roll-back", config, "person_history", "--to", day(2))
    assert versions(staging.sink(CONFIG).read()) == [(1, "A", day(1), OPEN_END_DATE, 1)]


def test_loads_resume_after_backfill_and_restatement(spark, strata, staging, config):
    def append_source_rows(*rows: tuple) -> None:
        string_casts = {
            name: F.col(name).cast("string") for name in ("changed", "deleted_at")
        }
        staging.source(CONFIG).write(
            make_source_df(spark, *rows).withColumns(string_casts), "append"
        )

    append_source_rows(make_source_row(1, "A", day(1)), make_source_row(1, "C", day(5)))
    strata("backfill", config, "person_history", "--quarantine", "staging.dbo.rejected")
    append_source_rows(
        make_source_row(1, "B", day(3)), make_source_row(1, "D", day(7), deleted=day(8))
    )
    strata("missed", config, "person_history", "--save-as", "staging.monitor.missed")
    strata("preview", config, "person_history", "--save-as", "staging.monitor.preview")
    reports = [
        collect_sorted(staging.lake.read("staging", "monitor", name, "name"))
        for name in ("missed", "preview")
    ]
    assert reports == [[("B",)], [("C",), ("D",)]]
    strata("restate", config, "person_history")
    assert strata("run", config) == 0
    assert versions(staging.sink(CONFIG).read()) == [
        (1, "A", day(1), before(3), 0),
        (1, "B", day(3), before(5), 0),
        (1, "C", day(5), before(7), 0),
        (1, "D", day(7), day(8), 0),
    ]


def test_catch_up_processes_backlog_up_to_run_time(spark, strata, staging, config):
    source_df = make_source_df(
        spark,
        make_source_row(1, "A", day(1)),
        make_source_row(1, "B", day(4), deleted=day(6)),
    )
    staging.source(CONFIG).write(source_df, "error")
    strata(
        "catch-up",
        config,
        "--series-id",
        "s",
        "--first-run",
        day(1),
        "--every-days",
        2,
        "--run-time",
        day(4),
    )
    strata("apply-deletes", config)
    assert versions(staging.sink(CONFIG).read()) == [
        (1, "A", day(1), before(4), 0),
        (1, "B", day(4), day(6), 0),
    ]
    assert staging.log.table.read().count() == 4


def test_failures_return_nonzero_exit_code(strata, config, capsys):
    assert [
        strata("run", config),
        strata("audit", config, "unknown"),
        strata("consolidate", "a.b.c"),
    ] == [1, 1, 1]
    assert "The source person does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        strata("consolidate", "no_lakehouse")
