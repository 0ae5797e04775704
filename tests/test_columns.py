from strata.columns import (
    get_business_columns,
    merge_column_order,
    quote_identifier,
    parse_key_columns,
    parse_column_list,
    columns_through_last,
    without,
)


def test_parse_column_list_splits_on_commas_and_trims():
    assert parse_column_list(" b,a ,\tc d") == ["b", "a", "c d"]


def test_parse_key_columns_splits_on_pipes():
    assert [parse_key_columns(setting) for setting in (None, "", "a", "a|b")] == [
        (),
        (),
        ("a",),
        ("a", "b"),
    ]


def test_business_columns_exclude_metadata_and_delete_columns():
    assert get_business_columns(["id", "_own", "gone", "__source_name"], "gone") == [
        "id",
        "_own",
    ]


def test_without_preserves_order_and_deduplicates():
    assert without(["b", "a", "b", "c"], ["c", None]) == ["b", "a"]


def test_columns_through_last_ends_at_last_requested_column():
    assert columns_through_last(
        ["start", "a", "b", "notes", "start"], ["b", "start"]
    ) == ["start", "a", "b"]


def test_quote_identifier_escapes_backticks():
    assert quote_identifier("a.`b") == "`a.``b`"


def test_merge_column_order_preserves_relative_position_of_new_columns():
    assert (
        merge_column_order(["a", "old", "z"], ["first", "a", "new", "z", "last"])
        == "first a old new z last".split()
    )
