"""Test multi-step jobs on stored tables against the pure-Python reference model."""

from strata.columns import (
    IS_ACTIVE,
    EFFECTIVE_TO,
    LOADED_AT,
    EFFECTIVE_FROM,
    get_business_columns,
)
from strata.jobs.firm import (
    ASSET_LOAD,
    CUSTOMER_SPEC,
    FIRST_RUN_TIME,
    PAYMENT_LOAD,
    PRODUCT_LOAD,
    RUN_TIME,
)
from strata.jobs.loads.jobs import scd2_full_extract_load, scd2_small_batch_load
from strata.jobs.reports.jobs import FIRST_WAREHOUSE_RUN, star_schema_load
from strata.jobs.tables.jobs import sink_sql_by_name
from strata.jobs.upkeep.jobs import PURGE_DELETED_BEFORE, sink_vacuum
from strata.plans.dispatch import HARD_DELETE
from tests import model
from tests.compare import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    stringify_history_dates,
)


def expected_customer_history(data_dir: str) -> list[dict]:
    stored = read_input_rows(data_dir, "stg_customer")
    source = read_input_rows(data_dir, "raw_customer")
    return model.apply_incremental_load(stored, source, CUSTOMER_SPEC, RUN_TIME)[0]


def test_batched_extracts_match_sequential_loads(spark, data_dir, either_slicing):
    stored = read_input_rows(data_dir, "asset_history")
    extracts = read_input_rows(data_dir, "asset_extracts")
    expected = model.apply_extracts(stored, extracts, HARD_DELETE.spec(ASSET_LOAD))
    assert_same_rows(
        scd2_full_extract_load(spark, data_dir), stringify_history_dates(expected)
    )


def test_small_batch_load_updates_only_keys_in_batch(spark, data_dir):
    stored = read_input_rows(data_dir, "stg_customer")
    batch = read_input_rows(data_dir, "customer_delivery")
    merged, _ = model.apply_incremental_load(
        stored, batch, CUSTOMER_SPEC, FIRST_RUN_TIME
    )
    batch_keys = {row["customer_id"] for row in batch}
    expected = [row for row in merged if row["customer_id"] in batch_keys]
    expected += [row for row in stored if row["customer_id"] not in batch_keys]
    assert_same_rows(
        scd2_small_batch_load(spark, data_dir), stringify_history_dates(expected)
    )


def test_sql_reflects_latest_load_of_each_sink(spark, data_dir):
    def summarize_table(stage: str, table: str, rows: list[dict]) -> dict:
        stats = {
            "column_names": ",".join(sorted({name for row in rows for name in row})),
            "row_count": len(rows),
            "active_rows": sum(row[IS_ACTIVE] == 1 for row in rows),
            "last_loaded_at": model.max_non_null(row[LOADED_AT] for row in rows),
            "last_closed_at": model.max_non_null(
                row[EFFECTIVE_TO]
                for row in rows
                if row[EFFECTIVE_TO] and row[EFFECTIVE_TO] < model.OPEN_END_DATE
            ),
        }
        labels = {"stage": stage, "sink_table": table, "found": bool(rows)}
        return labels | (stats if rows else dict.fromkeys(stats))

    expected = [
        summarize_table("before", name, read_input_rows(data_dir, name))
        for name in ("stg_customer", "stg_product")
    ]
    expected += [
        summarize_table("before", "stg_payment", []),
        summarize_table("after", "stg_customer", expected_customer_history(data_dir)),
    ]
    for config in (PRODUCT_LOAD, PAYMENT_LOAD):
        rows = model.apply_initial_load(
            read_input_rows(data_dir, config.source_table_name),
            HARD_DELETE.spec(config),
            RUN_TIME,
        )
        expected.append(summarize_table("after", config.sink_table_name, rows))
    assert_same_rows(sink_sql_by_name(spark, data_dir), expected)


def test_vacuum_preserves_history_except_purged_keys(spark, data_dir):
    source_by_key = model.group_rows(
        read_input_rows(data_dir, "raw_customer"), CUSTOMER_SPEC.keys
    )
    purged_keys = set()
    for (key,), rows in model.group_rows(
        read_input_rows(data_dir, "stg_customer"), CUSTOMER_SPEC.keys
    ).items():
        deleted_at = model.max_non_null(
            row["deleted_at"]
            for row in rows
            if row["deleted_at"] != model.OPEN_END_DATE
        )
        if (
            key is not None
            and deleted_at
            and deleted_at < PURGE_DELETED_BEFORE
            and not any(row[IS_ACTIVE] for row in rows)
        ):
            if (
                model.max_non_null(
                    [deleted_at, *(row["modified_at"] for row in source_by_key[key,])]
                )
                == deleted_at
            ):
                purged_keys.add(key)
    expected = [
        row
        for row in expected_customer_history(data_dir)
        if row["customer_id"] not in purged_keys
    ]
    assert_same_rows(sink_vacuum(spark, data_dir), stringify_history_dates(expected))


def test_facts_reference_dimension_versions_by_stable_surrogate_key(spark, data_dir):
    payments = read_input_rows(data_dir, "raw_payment")
    stored = read_input_rows(data_dir, "stg_customer")
    fact_columns = get_business_columns(payments[0])
    version_columns = [*CUSTOMER_SPEC.tracked(stored[0]), LOADED_AT, EFFECTIVE_FROM]
    histories = [
        model.group_rows(rows, CUSTOMER_SPEC.keys) | {(None,): []}
        for rows in (stored, expected_customer_history(data_dir))
    ]
    facts = collect_rows(star_schema_load(spark, data_dir))
    payment_groups = model.group_rows(payments, fact_columns)
    key_version_pairs = {(0, None)}
    assert model.group_rows(
        facts, fact_columns
    ).keys() == payment_groups.keys() and len(facts) == len(payment_groups)
    for fact in facts:
        first, final = (
            model.get_version_as_of(
                rows[fact["customer_id"],], fact["paid_at"], CUSTOMER_SPEC
            )
            for rows in histories
        )
        assert [fact[name] for name in ("version_start", "city", "segment")] == [
            final and final[name] for name in (EFFECTIVE_FROM, "city", "segment")
        ]
        first, final = (
            version and tuple(version[name] for name in version_columns)
            for version in (first, final)
        )
        key_version_pairs.add((fact["customer_key"], final))
        if (
            min(
                row[LOADED_AT]
                for row in payment_groups[tuple(fact[name] for name in fact_columns)]
            )
            < FIRST_WAREHOUSE_RUN
        ):
            key_version_pairs.add((fact["first_key"], first))
            assert fact["action"] == ("unchanged" if first == final else "repointed")
        else:
            assert (fact["first_key"], fact["action"]) == (None, "inserted")
    keys, versions = map(set, zip(*key_version_pairs))
    assert len(keys) == len(versions) == len(key_version_pairs) and min(keys) == 0
