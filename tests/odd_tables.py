"""Small raw test tables with nulls, duplicates and malformed text. All names and data errors are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.columns import SALE_FIELDS
from tillhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

# Batch numbers need not start at 1 or be consecutive.
BATCHES = (2, 3, 7)
START = datetime(2019, 3, 30, 23, 30, tzinfo=timezone.utc)

_VALID_DATES = [
    "29/02/2016",
    "31/03/2018",
    "30/06/2018",
    "30/11/2018",
    "30/12/2018",
    "01/01/2019",
    "28/02/2019",
    "31/03/2019",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "  ",
    "\t",
    "5/3/2018",
    "2018-03-05",
    "05.03.2018",
    "03/25/2018",
    "29/02/2018",
    " 01/01/2019",
]
_EDGE_CASE_AMOUNTS = ["$12.5", "1,012.50", "12,50", "NaN", "1e999", "", None]
_FIELD_VALUES = {
    "order_id": [*(f"O-{n}" for n in range(25)), "o-1", " O-1", "", None],
    "order_date": [
        *_VALID_DATES * 4,
        *_EDGE_CASE_DATES,
        "01/01/0000",
        "soon",
        "01/01/2019\n",
    ],
    "ship_date": [
        *_VALID_DATES * 2,
        *_EDGE_CASE_DATES,
        "01/01/1970",
        "02/01/2019",
        "03/04/2019",
        "31/12/2018",
    ],
    "ship_mode": ["Post", " post ", "Courier", "", None],
    "customer_id": ["C-0"] * 6 + ["C-1", "C-2", "C-3", "C-4", "c-1", "Ç-5", "", None],
    "customer_name": [
        "Ana Brel",
        "ana  brel",
        " Ana Brel",
        "Tov",
        "Íl de Mar ",
        "Ana\u00a0Brel",
        "Юна\tЛи",
        "",
        None,
    ],
    "segment": ["Trade", "Household", "\U0001f3e0", "\uff28", None],
    "country": ["Velmorra", "Ílvaria", "", None],
    "city": ["Ulm||gri", "Ulm", "", None],
    "postal_code": ["00417", " 00417", "Q2 7X", "10203", "", None],
    "product_id": ["P1", "P1", "P2", "P3", "P4", "p1", None],
    "category": ["Garden", "Textiles", "", None],
    "sub_category": ["Rugs", None],
    "product_name": ['Rug, 5" \\ "wide"', "x" * 3000, None],
    "sales": ["12.5", "12.50", " 1.25e1 ", "-3", "+.5", "-0", "0", *_EDGE_CASE_AMOUNTS],
}

_HEADER = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,Sales"
_RECORD = "1,O-1,05/03/2018,07/03/2018,Post,C-1,Ana Brel,Trade,Velmorra,Ulm,12.5"
_FILES = [
    (
        2,
        "north/a.csv",
        f"{_HEADER}\n{_RECORD}\n{_RECORD}0\n2,O-2,soon,, Post ,C-2,Tov,,,,N/A\n",
    ),
    (
        2,
        "north/b c+d%20[1].csv",
        f"\ufeff{_HEADER}\r\n\r\n{_RECORD}\r\n{_HEADER}\r\n3,O-3\r\n \r\n{_RECORD},x,y",
    ),
    (2, "north/empty.csv", ""),
    (2, "south/blank.csv", "\ufeff\n\r\n"),
    (2, "south/header.csv", "Order ID,Gift-Wrap\n"),
    (2, "south/twice.csv", "Order ID,Ship Mode,Ship-Mode\nO-9,Post,Courier\n"),
    (
        3,
        "north/a.csv",
        f'{_HEADER}\n{_RECORD}\n4,O-4,29/02/2016,"",Post,C-1,"Brel, ""Ana""",,Ílvaria,"U\nlm",1e1\n',
    ),
    (
        3,
        "south/twice.csv",
        "\n\nSALES,ORDER-ID,City,row_id\n3000000000,O-9,C:\\dir\\,7\n,,,\n 07 ,O-9,,8\n",
    ),
    (
        3,
        "loose.csv",
        "order_id,Quantity,Price.Net,Buyer's `Note`\nO-5,2,1.5,k\nO-5,99999999999999999999,,k\n",
    ),
    (7, "north/a.csv", "Order ID,order id\nO-1,O-1\n"),
    (7, "north/copy.csv", f"{_HEADER}\n{_RECORD}\n"),
    (
        7,
        "south/new.csv",
        f"{_HEADER},Discount,Sales Channel\n{_RECORD},,\n{_RECORD},0.1,web\n",
    ),
]


def write_table(data_dir: Path, name: str, rows: list[dict]) -> str:
    """Write a raw table as Parquet and return the data directory. Fields missing from a row are null."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    write_table(data_dir, "order_feed", _generate_feed(rng))
    write_table(data_dir, "landing_files", _generate_landing_files())
    write_table(
        data_dir,
        "folder_listing",
        _generate_file_versions(rng, BATCHES, is_dir=[False] * 6 + [True]),
    )
    write_table(
        data_dir,
        "file_ledger",
        _generate_file_versions(
            rng, BATCHES[:-1], data_written=[True, True, False, None]
        ),
    )
    write_table(data_dir, "ledger_documents", _generate_state_documents())
    return write_table(data_dir, "run_manifests", _manifests(rng))


def _generate_feed(rng: random.Random) -> list[dict]:
    lines = [
        {name: rng.choice(_FIELD_VALUES[name]) for name in SALE_FIELDS}
        for _ in range(200)
    ]
    for name in ("sales", "order_date", "ship_date", "product_id"):
        lines += [
            {**line, name: rng.choice(_FIELD_VALUES[name])}
            for line in rng.sample(lines, 30)
        ]
    lines += [
        {},
        {"city": "Ulm"},
        {"country": "Ulm"},
        {"city": "Ulm||gri"},
        {"country": "Ulm", "city": "gri"},
    ] * 2
    paths = [f"store_{n % 4}/orders {n}.csv" for n in range(60)] + ["loose.csv"]
    rows = []
    for line in lines + rng.choices(lines, k=40):
        batch_no = rng.choice(BATCHES)
        ingestion_metadata = {
            "row_id": rng.choice([None, 1, 2]),
            "file_path": rng.choice(paths),
            "batch_no": batch_no,
            "landed_at": START
            + timedelta(days=3 * batch_no, hours=rng.choice([0, 0.5, 30])),
        }
        rows.append({**line, **ingestion_metadata})
    return rows + rng.choices(rows, k=30)


def _generate_landing_files() -> list[dict]:
    return [
        {
            "path": path,
            "batch_no": batch_no,
            "modified": START + timedelta(days=batch_no, microseconds=17),
            "size_bytes": len(content.encode()),
            "content": content,
        }
        for batch_no, path, content in _FILES
    ]


def _generate_file_versions(
    rng: random.Random, batches: tuple[int, ...], **flag_values: list
) -> list[dict]:
    field_values = {
        "modified": [START] * 4 + [START - timedelta(days=1), None],
        "size_bytes": [10] * 4 + [2**40, None],
    }
    rows = [
        {
            "path": path,
            "batch_no": batch_no,
            **{
                name: rng.choice(values)
                for name, values in (field_values | flag_values).items()
            },
        }
        for path in [f"store_{n % 3}/file {n}.csv" for n in range(40)] + ["loose.csv"]
        for batch_no in batches
        if rng.random() < 0.75
    ]
    return rows + rng.choices(rows, k=10)


def _generate_state_documents() -> list[dict]:
    entry = {
        "modified": "2018-03-05T10:20:30",
        "size_bytes": "5000000000",
        "data_written": True,
    }
    file_entries = [
        {
            "a.csv": entry,
            'é "b".csv': {**entry, "modified": "2018-03-05T10:20:30.250000"},
        },
        {"a.csv": {"size_bytes": "12"}},
        {
            "c.csv": {
                "modified": "2018-02-30T00:00:00",
                "size_bytes": "-1",
                "data_written": "true",
            }
        },
        {
            "d.csv": {
                "modified": "yesterday",
                "size_bytes": "1 KB",
                "data_written": False,
            }
        },
        {},
    ]
    valid_json = json.dumps({"bronze_files_list": file_entries, "bronze_schema": "{}"})
    bodies = [
        valid_json,
        json.dumps(json.loads(valid_json), indent=2),
        valid_json[:-1],
        valid_json[:90],
        valid_json + "}",
        "",
        "{}",
        "[]",
    ]
    return [
        {"doc_path": f"kiosk_{n}/state.json", "body": body}
        for n, body in enumerate(bodies)
    ]


def _manifests(rng: random.Random) -> list[dict]:
    types = {
        "id": ["integer", "long"],
        "a.b": ["float", "double"],
        "é": ["string"],
        "É": ["long", "string", "string"],
    }
    rows = []
    for run_id in rng.sample(range(1000), 60):
        fields = [
            {
                "metadata": {},
                "name": name,
                "nullable": rng.random() < 0.1,
                "type": rng.choice(types[name]),
            }
            for name in rng.sample(sorted(types), rng.choice([0, 3, 4, 4, 4]))
        ]
        schema = json.dumps({"fields": fields, "type": "struct"})
        rows.append(
            {
                "run_id": run_id,
                "data_path": rng.choice(["hot"] * 8 + [f"unit_{n}" for n in range(8)]),
                "execution_time": START + timedelta(hours=rng.randrange(12)),
                "schema_json": rng.choice([schema] * 12 + [schema[:-2], "{}", None]),
                "total_columns_written": rng.choice([len(fields)] * 3 + [9, None]),
                "total_rows_written": rng.choice([rng.randrange(10**10)] * 8 + [None]),
                "data_written": rng.choice([True] * 8 + [False, None]),
            }
        )
    return rows + rng.choices(rows, k=8)
