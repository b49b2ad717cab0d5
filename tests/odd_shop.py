"""Synthetic edge-case data for the shop tables.

Each column is sampled from a small pool of values, so ties, duplicates and nulls are common. The
data is skewed: one hot key accounts for a third of each table.
"""

from __future__ import annotations

import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")

CUSTOMER_IDS = ["HOT"] * 35 + [
    None,
    "",
    " ",
    "c1",
    "C1 ",
    "é",
    "😀",
    "￿",
    "NULL",
    "a||b",
]
CUSTOMER_IDS += [f"C{n}" for n in range(60)]
ORDER_IDS = (
    ["STUCK"] * 50 + [None, None, "", "o1", " O1"] + [f"O{n}" for n in range(95)]
)
EMAILS = [None] * 60 + [
    "",
    "  ",
    "NULL",
    "\tt@x.test",
    " n@x.test",
    "É@x.test",
    "é@x.test",
] * 4
EMAILS += [
    f"{pad}user{n}@mail{n % 3}.test{pad}" for n in range(400) for pad in ("", " ")
]
AGES = [
    None,
    "",
    "0",
    "-1",
    "+7",
    " 41 ",
    "007",
    "149",
    "150",
    "30",
    "31",
    "41 yrs",
    "3.0",
    "1e2",
]
AGES += ["2147483647", "2147483648", "\t9", "٣"]
COUNTRIES = [
    None,
    "",
    " ",
    "042",
    "42",
    "north",
    "North",
    "NORTH ",
    "Straße",
    "雲嶺",
    "a/b=c%20",
]
COUNTRIES += [
    "x}",
    "{y*",
    "__HIVE_DEFAULT_PARTITION__",
    "far " * 90,
    "l'île, sud",
    "two\nlines",
]
COUNTRIES += ["a+b", ".."]
TIMES = [None, at("1970-01-01"), at("2099-12-31"), at("2024-12-31T23:59:59.999999")]
TIMES += [at(f"2025-0{month}-01") for month in (1, 2, 3)]
TIMES += [
    at(f"2025-0{month}-1{day}T08:05:00.120") for month in (1, 2, 3) for day in range(4)
]
AMOUNTS = [None, "", "0", "-0.0", "-3.5", "NaN", "Infinity", "1e999", "12d", "0x1p3"]
AMOUNTS += ["$4.10", "12,50"]
AMOUNTS += ["$1,5", "1,000.00"] + [
    "5",
    " 12.50 ",
    "+.5",
    "7.",
    "1.25e2",
    "3000000000",
    "20.00",
] * 4
STATUSES = [
    None,
    "",
    "placed",
    "PLACED",
    "Placed",
    "placed ",
    "paid",
    "Paid",
    "größer",
    "payé",
]
TIME_TEXTS = [
    None,
    "",
    "tbd",
    "2025",
    "2025-1-5",
    "08:05:00",
    "31.01.2025 08:05",
    "2025-02-30",
]
TIME_TEXTS += ["0000-00-00 00:00:00", "1970-01-01 00:00:00", "2099-12-31"]
TIME_TEXTS += ["2025-03-01", "2025-04-01"]
TIME_TEXTS += [
    "2025-03-01T05:29:59+05:30",
    "2025-02-28 23:59:59",
    "2025-01-31T23:00:00-07:00",
]
TIME_TEXTS += [
    "2025-01-15T08:05:00Z",
    "2025-01-15 08:05:00",
    "2025-03-31 23:59:59.999900",
]
TIME_TEXTS += [
    f"2025-0{month}-10 0{hour}:00:00" for month in (1, 2, 3) for hour in range(4)
]
CHANGE_TYPES = [
    None,
    "insert",
    "update_preimage",
    "update_postimage",
    "delete",
    "DELETE",
    "merge",
]

COLUMNS = {
    "bronze_customers": {
        "cust_id": (TEXT, CUSTOMER_IDS),
        "email": (TEXT, EMAILS),
        "age": (TEXT, AGES),
        "country": (TEXT, COUNTRIES),
        "updated_at": (TIME, TIMES),
    },
    "bronze_orders": {
        "order_id": (TEXT, ORDER_IDS),
        "customer_id": (TEXT, CUSTOMER_IDS + ["stranger"] * 5),
        "amount": (TEXT, AMOUNTS),
        "status": (TEXT, STATUSES),
        "order_timestamp": (TEXT, TIME_TEXTS),
    },
    "bronze_order_lines": {
        "order_id": (TEXT, ORDER_IDS),
        "line_item_id": (pa.int64(), [None, 1, 1, 1, 2, 2**40]),
        "sku": (TEXT, [None, "", "a-1", "A-1", "A-1", "B-2"]),
        "quantity": (pa.int32(), [None, 0, -2, 1, 1, 4, -(2**31)]),
        "unit_price": (
            pa.decimal128(10, 2),
            [
                None,
                *map(
                    Decimal,
                    ["0", "-1", "99999999.99", "25", *["4.90", "5", "5.25"] * 4],
                ),
            ],
        ),
        "note": (TEXT, [None, None, "", "a||b", "😀\nwrapped", "x" * 5000]),
        "updated_at": (TIME, TIMES),
        "version_number": (pa.int32(), [None, 1, 2, 3]),
        "is_deleted": (pa.bool_(), [None, True, False, False]),
    },
    "customer_feed": {
        "customer_id": (TEXT, CUSTOMER_IDS),
        "email": (TEXT, [None, "a@x.test", "B@x.test"]),
        "age": (pa.int32(), [None, 0, 30, 31]),
        "country": (TEXT, COUNTRIES),
        "updated_at": (TIME, TIMES[:5]),
        "_change_type": (TEXT, CHANGE_TYPES),
        "_commit_version": (pa.int64(), [0, 1, 2, 3, 5, 8, 13, 2**40]),
        "_commit_timestamp": (TIME, TIMES[3:6]),
    },
    "customer_extracts": {
        "extract_date": (pa.date32(), [date(2025, month, 1) for month in (1, 2, 3, 7)]),
        "country": (TEXT, [None, "north"]),
        "email": (TEXT, [None, " a@x.test", " a@x.test"]),
        "customer_id": (TEXT, CUSTOMER_IDS + [f"E{n}" for n in range(10)]),
        "tier": (TEXT, [None, "plus"]),
        "record_state": (TEXT, [None, "A", "A", "A", "D", "d"]),
        "updated_at": (TIME, TIMES),
    },
}

JSON_LINES = [
    "",
    "   ",
    "\t",
    "not json",
    "{}",
    "null",
    "[1]",
    '[{"order_id":"O1"}]',
    '{"order_id":"O1"',
    '{"order_id":"O1"} and more',
    '{"order_id":"O1"}{"order_id":"O2"}',
    '{"order_id":"O1"},{"order_id":"O2"}',
    "{'order_id':'O1'}",
    ' {"amount" : 12.50, "order_id":"O\\u00e9", "order_timestamp":"2025-04-02"} ',
    '{"order_id":7,"amount":1E2,"status":true,"Order_ID":"other","tags":[],"device":{"a":"b"}}',
    '{"extra":1,"extra":"twice","":null}',
]
CSV_LINES = [
    "",
    "  ",
    "\t",
    ",,,,",
    '"","","","",""',
    "C1,a@x.test,30",
    "C1,a@x.test,30,north,2025-04-02 08:05:00,extra",
    "C1,a@x.test,30,north,2025-04-02 08:05:00",
    "#C2, a@x.test , 30 ,雲嶺,",
    'C3,"""home"", a@x.test",,"north, far","2025-04-02 08:05:00"',
    'C4,back\\slash,5"6,NULL,',
    'C5,"never closed,30,north,',
    'C6,"closed"early,30,north,',
    "C7,a@x.test,30,north,tbd",
    "C8,a@x.test,30,north,2025-04-02",
    "C9,a@x.test,30,north,2025-02-30 08:05:00",
    "C10,a@x.test,30,north,2025-04-02 08:05:00 or so",
    "cust_id,email,age,country,updated_at",
]
FILE_NAMES = ["big.txt", "big.txt", "_hidden.txt", "a b+c%41.txt", "é:1=2.txt", "0042"]


def write(output_dir: Path, rows: int) -> str:
    """Write each table as Parquet with roughly `rows` rows and return the output directory."""
    rng = random.Random(7)
    for name, columns in COLUMNS.items():
        records = [_generate_row(rng, columns) for _ in range(rows)]
        records += records[: rows // 10] + records[:1] * (rows // 10)
        schema = pa.schema({column: dtype for column, (dtype, _) in columns.items()})
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    orders = [
        json.dumps(_generate_row(rng, COLUMNS["bronze_orders"])) for _ in range(120)
    ]
    lines_by_table = {
        "order_json_lines": JSON_LINES + orders,
        "customer_csv_lines": CSV_LINES,
    }
    for name, sample_lines in lines_by_table.items():
        pq.write_table(_lines(rng, sample_lines, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_row(rng: random.Random, columns: dict) -> dict:
    return {column: rng.choice(values) for column, (_, values) in columns.items()}


def _lines(rng: random.Random, sample_lines: list[str], rows: int) -> pa.Table:
    line_counts = dict.fromkeys(FILE_NAMES, 0)
    lines = []
    for name in rng.choices(FILE_NAMES, k=rows):
        line_counts[name] += 1
        landed_at = at(f"2025-04-0{FILE_NAMES.index(name) // 2 + 1}")
        lines.append((name, line_counts[name], landed_at, rng.choice(sample_lines)))
    rng.shuffle(lines)
    columns = {
        "file_name": TEXT,
        "line_no": pa.int64(),
        "landed_at": TIME,
        "line_text": TEXT,
    }
    schema = pa.schema(columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, line)) for line in lines], schema
    )
