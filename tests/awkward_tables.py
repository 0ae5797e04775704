"""Small synthetic test tables whose low cardinality makes ties, nulls, duplicates and overlaps common."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model import OPEN_END_DATE

TIME = pa.timestamp("us")
MONEY = pa.decimal128(12, 2)

# Boundary timestamps that affect job results, plus one that falls in New York's DST gap.
_BOUNDARY_TIMES = [
    datetime(2022, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 15, 12),
    datetime(2024, 4, 1),
    datetime(2024, 4, 15),
    datetime(2024, 5, 1),
    datetime(2024, 5, 13),
    datetime(2024, 6, 1),
    datetime(2024, 7, 1),
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (-61, -60, -1e-6, 0, 0, 1e-6, 30, 60)
]
_TIMES = [boundary + offset for boundary in _BOUNDARY_TIMES for offset in _TIME_OFFSETS]
_PAST_TIMES = [time for time in _TIMES if time < datetime(2024, 4, 20)]
_STRINGS = [None, "", " ", "a", "A", "a|b", "é", "\U0001f600", "\uffff"]
_TIMESTAMP_STRINGS = [
    None,
    "n/a",
    "2024-02-30 08:00:00",
    "2024-5-1 00:00:00",
    "2024-05-01 00:00:00\n",
    *map(str, _BOUNDARY_TIMES),
]

_CUSTOMER = {
    "customer_id": (pa.int64(), [None, *[1] * 12, *range(2, 40)]),
    "full_name": (pa.string(), ["Ann"]),
    "email": (pa.string(), [None, ""]),
    "phone": (pa.string(), [None]),
    "city": (pa.string(), ["\U0001f600", "\uffff"]),
    "segment": (pa.string(), [None, "retail", "retail", "retail "]),
    "parent_id": (pa.int64(), [None, *range(1, 42)]),
    "balance": (MONEY, [None, Decimal("-0.50"), Decimal("0.00")]),
    "notes": (pa.string(), [None]),
    "modified_at": (TIME, [None] * 8 + _TIMES),
}
_STOCK = {
    "site_code": (pa.string(), [None, "W1", "W1", "W12"]),
    "bin_code": (pa.string(), [None, "", "23", "23", "3"]),
    "sku": (pa.string(), ["a", "a", "a", "b", "c|d"]),
    "on_hand": (pa.int32(), [None, -5, 2**31 - 1]),
    "reserved": (pa.int32(), [None, -5]),
    "stock_state": (pa.string(), [None, ""]),
}
_SUBSCRIPTION = {
    "subscription_id": (pa.int64(), [None, *range(30)]),
    "customer_id": (pa.int64(), [*_CUSTOMER["customer_id"][1], 98, 99]),
    "plan_code": (pa.string(), [None, "basic"]),
    "seats": (pa.int32(), [1]),
    "monthly_fee": (MONEY, [None, Decimal("9.90")]),
    "auto_renew": (pa.bool_(), [None, False, True]),
    "renews_on": (pa.date32(), [date(2025, 1, 1)]),
    "promo_code": (pa.string(), [None, "x"]),
    "sales_channel": (pa.string(), [None, None, "web"]),
    "modified_at": _CUSTOMER["modified_at"],
}
_PRODUCT = {
    "sku": (pa.string(), [*_STRINGS, *"bcdefghijklmnop"]),
    "title": (pa.string(), [None, "t"]),
    "category": (pa.string(), ["c"]),
    "list_price": (pa.string(), ["1,50", "1.50"]),
    "eco_label": (pa.string(), [None, "A"]),
    "modified_at": (pa.string(), _TIMESTAMP_STRINGS),
}
_PAYMENT = {
    "receipt_no": (pa.string(), [None, "r1"]),
    "customer_id": _SUBSCRIPTION["customer_id"],
    "amount": (MONEY, [None, Decimal("-1.25"), Decimal("9999999999.99")]),
    "pay_method": (pa.string(), [None, "card"]),
    "paid_at": _CUSTOMER["modified_at"],
}
_ASSET = {
    "asset_id": (pa.int64(), [None, 1, 1, 1, *range(2, 25)]),
    "asset_name": (pa.string(), [None, "a", "a", "a "]),
    "site_code": (pa.string(), ["W1"]),
    "asset_state": (pa.string(), [""]),
    "book_value": (MONEY, [None, Decimal("1.00")]),
    "inspected_on": (pa.date32(), [date(2024, 1, 1)]),
}
_LOG = {
    "process_type": (pa.string(), ["FL", "SCD", "SCD", "SCD"]),
    "source_schema": (pa.string(), [None, "trade"]),
    "source_table": (pa.string(), ["raw"]),
    "sink_schema": (pa.string(), [None, "trade"]),
    "sink_table": (pa.string(), [None, "a", "a", "a", "a", *"bcdefgh"]),
    "row_count": (pa.int32(), [None, 10, 11, 2**31 - 1]),
    "new": (pa.int32(), [None, -1, 1, 2**31 - 1]),
    "updated": (pa.int32(), [None, 0, 2**31 - 1]),
    "inactive": (pa.int32(), [None]),
    "status": (pa.string(), ["Success", "Success", "Skipped", "Fail", "Fail", "fail"]),
    "status_message": (
        pa.string(),
        ["", "IOError: x", "Bad one: y", ": z", "Ärger: x", "x\nOops: y", "E2:"],
    ),
    "log_date": (TIME, _PAST_TIMES),
}
_EVENTS = {
    "event_id": (pa.int64(), [1, 2, 3]),
    "ts": _CUSTOMER["modified_at"],
    "user_id": (pa.int64(), [None, 1, 1, 1, *range(2, 9)]),
    "event_type": (pa.string(), [None, "view", "view", "click"]),
}
_SOFT_DELETE = {
    "__is_deleted": (pa.int32(), [None, 0, 1]),
    "__deleted_at": (TIME, [None, *_BOUNDARY_TIMES]),
}
_VALIDITY = {
    "__effective_from_date": (TIME, [None] * 4 + _PAST_TIMES),
    "__effective_to_date": (TIME, [None] * 4 + [OPEN_END_DATE] * 20 + _PAST_TIMES),
    "__is_active": (pa.int32(), [0, 0, 0, 1]),
}

_CONFIG_COLUMNS = "source_table_name sink_table_name primary_key incremental_column hard_delete_column selected_columns"
_STORED_SUBSCRIPTION = ",".join(_SUBSCRIPTION).replace("sales_channel,", "")
_CONFIG = [
    ("raw_customer", "stg_customer", "customer_id", "modified_at", "deleted_at", None),
    (
        "raw_stock",
        "stg_stock",
        "site_code|bin_code|sku",
        "__data_loaded_at",
        "deleted_at",
        None,
    ),
    (
        "raw_product",
        "stg_product",
        "sku",
        "modified_at",
        None,
        " sku,title , category,list_price,modified_at ",
    ),
    (
        "raw_subscription",
        "stg_subscription",
        "id",
        "modified_at",
        None,
        _STORED_SUBSCRIPTION,
    ),
    ("raw_payment", "keyless", None, "paid_at", None, None),
    (
        "raw_payment",
        "half_key",
        "receipt_no|customer_id",
        "paid_at",
        None,
        "receipt_no, paid_at",
    ),
    ("raw_payment", "no_clock", "receipt_no", None, None, None),
    ("raw_payment", "twice", "receipt_no", "paid_at", None, None),
    ("raw_stock", "twice", "sku", "__data_loaded_at", None, None),
    ("raw_payment", None, "paid_at", "paid_at", None, None),
    (None, None, None, None, None, None),
]

_CSV_FIELD_VALUES = {
    "Customer Id": ["1", "2", " 3 ", "007", "", "-4", "٣", "1" * 19, "5\n"],
    "Email": ["", " ", 'say "hi"', "a,b", "back\\"],
    "City": ["", "two\nlines", "\n", "Köln"],
    "Segment": ["#retail"],
    "Balance": ["", "1", " -0.5", "1.234", "1,5", "12345678901", ".5"],
    "Modified At": [text or "" for text in _TIMESTAMP_STRINGS]
    + [" 2024-01-01 00:00:00 ", "0000-01-01 00:00:00"],
    "Deleted At": ["", "", "  ", "9999-12-01 00:00:00", "2024-01-01 24:00:00"],
    "Loyalty Tier Code": ["gold"],
    "Not Asked For": ["x"],
}


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Generate all job input tables and write them to ``folder``."""
    rng = random.Random(seed)

    def generate_rows(columns: dict, count: int) -> list[dict]:
        return [
            {name: rng.choice(values) for name, (_, values) in columns.items()}
            for _ in range(count)
        ]

    def write_table(name: str, columns: dict, rows: list[dict]) -> None:
        schema = pa.schema(
            [(column, data_type) for column, (data_type, _) in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(rows + rng.choices(rows, k=20), schema),
            folder / f"{name}.parquet",
        )

    def write_sampled_table(
        name: str,
        business_columns: dict,
        base_rows: list[dict],
        metadata_columns: dict,
        count: int,
    ) -> None:
        write_table(
            name,
            business_columns | metadata_columns,
            [
                rng.choice(base_rows) | row
                for row in generate_rows(metadata_columns, count)
            ],
        )

    def build_hard_delete_column(times: list) -> dict:
        return {"deleted_at": (TIME, [None] * 30 + [OPEN_END_DATE] * 150 + times)}

    entities = [
        (
            "customer",
            _CUSTOMER,
            build_hard_delete_column(_TIMES),
            build_hard_delete_column(_PAST_TIMES),
        ),
        (
            "stock",
            _STOCK,
            build_hard_delete_column(_TIMES),
            build_hard_delete_column(_PAST_TIMES),
        ),
        ("subscription", _SUBSCRIPTION, _SOFT_DELETE, _SOFT_DELETE),
        ("product", _PRODUCT, {}, {}),
    ]
    for (
        entity,
        business_columns,
        raw_delete_columns,
        staging_delete_columns,
    ) in entities:
        base_rows = generate_rows(business_columns, 110)
        staging_columns = {
            name: column
            for name, column in business_columns.items()
            if name not in ("sales_channel", "eco_label")
        }
        write_sampled_table(
            f"raw_{entity}",
            business_columns,
            base_rows,
            raw_delete_columns | _ingest_columns(_TIMES),
            300,
        )
        write_sampled_table(
            f"stg_{entity}",
            staging_columns,
            base_rows,
            staging_delete_columns | _ingest_columns(_PAST_TIMES[-16:]) | _VALIDITY,
            160,
        )
    write_sampled_table(
        "raw_payment",
        _PAYMENT,
        generate_rows(_PAYMENT, 300),
        _ingest_columns(_TIMES),
        400,
    )
    write_table("staging_log", _LOG, generate_rows(_LOG, 400))
    write_table("events", _EVENTS, generate_rows(_EVENTS, 300))

    locations = {
        "source_lh": "lake_raw",
        "sink_lh": "lake_staging",
        "source_schema": "trade",
        "sink_schema": "trade",
    }
    config = [locations | dict(zip(_CONFIG_COLUMNS.split(), row)) for row in _CONFIG]
    pq.write_table(pa.Table.from_pylist(config), folder / "load_config.parquet")
    pq.write_table(
        pa.Table.from_pylist(_generate_landing_files(rng)),
        folder / "landing_files.parquet",
    )

    existing_customers = pq.read_table(
        folder / "stg_customer.parquet", columns=list(_CUSTOMER)
    ).to_pylist()
    delivery_metadata_columns = build_hard_delete_column(_TIMES) | _ingest_columns(
        [datetime(2024, 5, 1)]
    )
    write_sampled_table(
        "customer_delivery",
        _CUSTOMER,
        existing_customers[:20] + generate_rows(_CUSTOMER, 10),
        delivery_metadata_columns,
        30,
    )
    assets = generate_rows(_ASSET, 40)
    write_sampled_table(
        "asset_extracts", _ASSET, assets, _ingest_columns(_BOUNDARY_TIMES[-6:]), 240
    )
    write_sampled_table(
        "asset_history",
        _ASSET,
        assets,
        _ingest_columns(_PAST_TIMES[-16:]) | _VALIDITY,
        200,
    )


def _ingest_columns(load_times: list) -> dict:
    return {
        "__data_loaded_at": (TIME, load_times),
        "__source_name": (pa.string(), ["crm", "CRM"]),
        "__entity_name": (pa.string(), ["x", "y"]),
    }


def _generate_landing_files(rng: random.Random) -> list[dict]:
    def format_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerow(fields)
        return rng.choice(["", "", "", "\n", "\r\n"]) + buffer.getvalue()

    contents = ["", "\ufeff", "\r\n\n"]
    for _ in range(24):
        header = rng.sample(list(_CSV_FIELD_VALUES), rng.choice([1, 7, 9, 9, 9]))
        records = [
            [rng.choice(_CSV_FIELD_VALUES[name]) for name in header] + ["", "surplus"]
            for _ in range(rng.randrange(20))
        ]
        ragged_records = (
            record[: len(header) + rng.choice([-1, 0, 0, 0, 1, 2])]
            for record in records
        )
        text = format_csv_line(header) + "".join(map(format_csv_line, ragged_records))
        contents.append(
            rng.choice(["", "\ufeff"])
            + rng.choice([text, text.removesuffix("\n").removesuffix("\r")])
        )
    return [
        {
            "file_id": file_id,
            "file_name": "../same name.csv",
            "source_name": rng.choice(["a/b", "ü"]),
            "entity_name": "customer",
            "landed_at": rng.choice(_TIMES),
            "content": content,
        }
        for file_id, content in enumerate(
            contents + rng.choices(contents, k=4), start=-2
        )
    ]
