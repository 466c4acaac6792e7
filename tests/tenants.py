"""Small tenant datasets for tests. All names, numbers and malformed strings are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StringType,
    StructField,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.sources.schemas import SCHEMAS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table in ``table``'s schema, coercing numeric amounts and timestamp strings."""

    def coerce_value(name: str, value):
        data_type = SCHEMAS[table][name].dataType
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            parse_utc(value)
            if isinstance(value, str) and data_type == TimestampType()
            else value
        )

    converted = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(converted, to_arrow_schema(SCHEMAS[table]))


def write_tenant(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> Path:
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return folder


DOC_NUMBERS = ["A-1", "A-1", "B-1", "1", "A-2-x", "", "-", "A-", "a-1"]
EDGE_TIMES = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01",
    "2024-10-01 23:59:59.999999",
    "2024-10-02",
    "2024-10-03",
    "2024-10-09",
    "2024-12-01",
    "2024-12-31",
    "2024-12-31 00:00:00.000001",
]
TEXTS = ["x", "X", "y", "", " ", "é", "🌿", "～"]
CHOICES = {
    "source": [0, 1, 64, 64, 128, 131076, 7],
    "store_id": [1, 2, 3, 11, 99],
    "location_id": [11, 11, 11, 12, 12, 1, 99],
    "item_group_id": [31, 31, 31, 32, 32, 1],
    "bin_id": [21, 22, 23, 24, 1, 99],
    "channel_status": ["paid", "paid", "paid", "void", "Void", "new", ""],
    "action_id": [
        "120",
        "300",
        "600",
        "700",
        "800",
        "900",
        "999",
        "912",
        "50",
        "0120",
        "999 ",
    ],
    "payment_method": [
        "NON COD",
        "X NON COD",
        "Cash\non🌿Delivery",
        "cod",
        "Bayar di Tempat",
        "",
    ],
    "note": [
        "a b",
        " a\u00a0 b\u200b",
        "a\r\nb\n",
        "\u200c\u200d",
        "\t",
        "a\u2003b",
        '"q",\\',
        "",
    ],
    "extra_info": [
        '{"cod_mutual_check": true, "pickup_code": 12}',
        '{"cod_mutual_check": " Ye ", "pickup_code": "P\\u00e9"}',
        '{"cod_mutual_check": 0, "pickup_code": null}',
        '{"cod_mutual_check": "o", "old": {"pickup_code": "x"}}',
        '{"pickup_code": "cut", "cod_mutual_check": tr',
        '{"pickup_code": "trailing"} x',
        "{'pickup_code': 'quotes'}",
        '[{"pickup_code": "listed"}]',
        "",
    ],
    "variation_values": [
        [],
        [None],
        ['{"value": "Red"}', '{"value": 42}'],
        ['{"value": ""}', '{"label": "x"}', '{"value": null}', '{"value": "\\"A\\""}'],
        ['{"value": "cut"', '{"value": "a"} b', '[{"value": "c"}]'],
    ],
    "price": [0, 1, 1, 3, "0.50", "19.99", "-2.50", "123456789.12"],
    "qty_in_base": [0, 1, 1, 1, 2, -1, "0.5", "0.3333"],
    "qty": [0, 1, 2, -1, "0.0001", "2.5"],
    "amount": ["-10.005", "-3.3333", "2.0050", 0],
}


class _MessyDataGenerator:
    """Generate random rows from small value ranges to force key collisions and ties."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def key(self, count: int) -> int:
        """Return a skewed id: 1 a third of the time, and occasionally an orphan above ``count``."""
        return (
            1
            if self.random.random() < 1 / 3
            else self.random.randint(1, count + count // 20)
        )

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def number(self) -> str | None:
        regular_no = f"N-{self.random.randint(2, 90)}"
        return self.maybe(
            self.random.choice(DOC_NUMBERS)
            if self.random.random() < 0.2
            else regular_no
        )

    def time(self) -> datetime:
        hours = self.random.choice([0, 0, 1, 24, self.random.uniform(0, 300)])
        return parse_utc(self.random.choice(EDGE_TIMES)) + timedelta(hours=hours)

    def row(self, table: str, **overrides) -> dict:
        return {f.name: self.maybe(self._value(f)) for f in SCHEMAS[table]} | overrides

    def _value(self, field: StructField):
        if field.name in CHOICES:
            return self.random.choice(CHOICES[field.name])
        if field.dataType == TimestampType():
            return self.time()
        if field.dataType == BooleanType():
            return self.random.random() < (0.9 if field.name == "is_paid" else 0.25)
        if isinstance(field.dataType, DecimalType):
            return self.random.choice([0, 1, "0.01", "0.05", "-7.35", "2.50", 100000])
        return self.random.choice(TEXTS) if field.dataType == StringType() else None

    def label_list(self, order_id: int) -> str | None:
        def make_record() -> dict:
            choice = self.random.choice
            fields = {
                "salesorder_id": choice(
                    [order_id, str(order_id), f" {order_id}", -3, 1.5, 2**63, True]
                ),
                "city_code": choice(["C1", "c1", 7, ""]),
                "district_code": choice(["D", False]),
                "shipping_service": choice(
                    ["SameDay", "sameday", "Drop Point", "Instant"]
                ),
                "logo_dropoff": choice(["d.png", "D.PNG"]),
                "logo_delivery": choice(["s.png", "S.png"]),
                "masked_customer_name": choice(["É***a", "é***A"]),
                "masked_customer_phone": "+0***1",
                "hints": {"city_code": "nested"},
            }
            return {
                name: self.maybe(value)
                for name, value in fields.items()
                if self.maybe(name)
            }

        valid = json.dumps(
            [make_record() for _ in range(self.random.choice([0, 1, 1, 2, 3]))]
        )
        invalid = [
            valid[:-1],
            valid + " x",
            valid + valid,
            "",
            " ",
            "null",
            "7",
            "[null]",
            "[[]]",
        ]
        invalid += [
            json.dumps(make_record()),
            json.dumps([make_record(), "again"]),
            '[{"city_code": x}]',
        ]
        return self.maybe(
            valid if self.random.random() < 0.8 else self.random.choice(invalid)
        )


def _master_data() -> list[dict]:
    def pickup_json(address):
        return json.dumps({"default_pickup_address": {"address": address}})

    entries_by_kind = {
        "store": {
            1: {
                "name": "🌿 LUNAVO",
                "setting": pickup_json("A - B - C"),
                "logo": ['{"thumbnail": "t"}'],
            },
            2: {
                "name": " b",
                "setting": pickup_json("A-B"),
                "logo": [None, '{"thumbnail": "u"}'],
            },
            3: {"setting": pickup_json("A - B")[:-1], "logo": [], "store_phone": "1"},
            4: {"name": "Idle", "address": "", "setting": pickup_json("A - B")},
        },
        "location": {11: {"name": "North"}, 12: {}, 13: {"name": "Idle"}},
        "bin": {21: {"name": "G-9"}, 22: {"name": "G-10"}, 23: {"name": "g-1"}, 24: {}},
        "item_group": {31: {"package_weight": "12.5"}, 32: {}},
        "channel": {
            42: {"source": 64, "name": "Second"},
            41: {"source": 64, "name": "First"},
            43: {"source": 1},
            44: {"source": 1, "name": "Hidden"},
            45: {"name": "No source"},
        },
        "channel_status": {
            51: {"source": 64, "channel_status": "void", "internal_status": "CANCELED"},
            52: {"source": 64, "channel_status": "Void", "internal_status": "Canceled"},
            53: {"source": 128, "channel_status": "paid", "name": "Paid"},
            54: {
                "source": 128,
                "channel_status": "paid",
                "internal_status": "CANCELED",
            },
            55: {
                "source": 0,
                "channel_status": "paid",
                "name": "OK",
                "internal_status": "PAID",
            },
            56: {"source": 1, "internal_status": "CANCELED"},
        },
    }
    return [
        {"kind": kind, "master_id": master_id, **fields}
        for kind, entries in entries_by_kind.items()
        for master_id, fields in entries.items()
    ]


def write_messy_tenant(folder: Path, seed: int) -> Path:
    """Write a randomized tenant dataset that guarantees only unique ids and non-null keys."""
    generator = _MessyDataGenerator(seed)
    random_key = generator.key
    maybe_null = generator.maybe
    randint = generator.random.randint
    n_orders = 120
    n_lines = 500
    n_invoices = 100
    n_items = 40
    n_contacts = 60
    n_picklists = 12

    def make_rows(table: str, count: int, make_fields) -> list[dict]:
        id_col = SCHEMAS[table].names[0]
        return [
            generator.row(table, **{id_col: n, **make_fields()})
            for n in range(1, count + 1)
        ]

    def nullable_key(count: int) -> int | None:
        return maybe_null(random_key(count))

    tables = {
        "salesorder_header": make_rows(
            "salesorder_header",
            n_orders,
            lambda: {
                "salesorder_no": generator.number(),
                "contact_id": nullable_key(n_contacts),
                "picked_in": nullable_key(n_picklists),
            },
        ),
        "salesorder_detail": make_rows(
            "salesorder_detail",
            n_lines,
            lambda: {
                "salesorder_id": random_key(n_orders),
                "item_id": nullable_key(n_items),
            },
        ),
        "salesorder_status": make_rows(
            "salesorder_status",
            2000,
            lambda: {
                "salesorder_id": random_key(n_orders),
                "logged_at": generator.time(),
            },
        ),
        "invoice_header": make_rows(
            "invoice_header",
            n_invoices,
            lambda: {
                "invoice_no": generator.number(),
                "ref_no": generator.number(),
                "contact_id": nullable_key(n_contacts),
            },
        ),
        "invoice_detail": make_rows(
            "invoice_detail",
            300,
            lambda: {
                "invoice_id": random_key(n_invoices),
                "item_id": nullable_key(n_items),
                "salesorder_detail_id": generator.random.choice(
                    [None, random_key(n_lines)]
                ),
            },
        ),
        "item_movement": make_rows(
            "item_movement",
            400,
            lambda: {
                "trx_no": generator.number(),
                "invoice_detail_id": nullable_key(300),
                "item_id": nullable_key(n_items),
            },
        ),
        "picklist_detail": make_rows(
            "picklist_detail",
            300,
            lambda: {
                "picklist_id": random_key(n_picklists),
                "salesorder_id": nullable_key(n_orders),
                "salesorder_detail_id": nullable_key(n_lines),
            },
        ),
        "item": make_rows(
            "item", n_items, lambda: {"item_code": maybe_null(f"I{randint(1, 30)}")}
        ),
        "bom_composition": make_rows(
            "bom_composition",
            110,
            lambda: {
                "bom_id": 1,
                "bundle_item_id": maybe_null(randint(1, n_items)),
                "item_id": nullable_key(n_items),
            },
        ),
        "contact": make_rows(
            "contact",
            n_contacts,
            lambda: {
                "email": maybe_null(
                    generator.random.choice([" U{}@x", "u{}@X ", "-"]).format(
                        randint(1, 30)
                    )
                ),
                "phone": maybe_null(
                    generator.random.choice(["+00 0000-{}", "000000{}"]).format(
                        randint(1, 90)
                    )
                ),
            },
        ),
        "master_data": _master_data(),
    }

    # Add a bundle that leads into a two-node cycle and another with multi-level nesting.
    bom_edges = [
        (101, 102),
        (102, 103),
        (103, 102),
        (104, 105),
        (105, 106),
        (106, 107),
        (104, 107),
    ]
    tables["item"] += [
        generator.row("item", item_id=n, item_code=f"I{n}", is_bundle=True)
        for n in range(101, 108)
    ]
    tables["bom_composition"] += [
        generator.row(
            "bom_composition",
            bom_composition_id=-n,
            bom_id=2,
            bundle_item_id=parent,
            item_id=child,
        )
        for n, (parent, child) in enumerate(bom_edges)
    ]

    # Simulate duplicate imports so that different order ids merge into one label.
    headers = tables["salesorder_header"]
    for n in range(0, 20, 2):
        headers[n + 1] = headers[n] | {"salesorder_id": n + 2}
    details = tables["salesorder_detail"]
    details += [
        line
        | {
            "salesorder_detail_id": 1000 + n,
            "salesorder_id": line["salesorder_id"] + n % 2,
        }
        for n, line in enumerate(details[:150])
    ]

    request_keys = sorted(
        {(random_key(20), random_key(n_orders)) for _ in range(150)} | {(1, 1), (1, 2)}
    )
    requests = [
        {
            "request_id": request_id,
            "salesorder_id": order_id,
            "requested_at": generator.time(),
            "label_list": generator.label_list(order_id),
        }
        for request_id, order_id in request_keys
    ]
    tables["label_request"] = requests + generator.random.choices(requests, k=30)
    generator.random.shuffle(tables["label_request"])
    tables["salesorder_status"] += generator.random.choices(
        tables["salesorder_status"], k=200
    )
    tables["item_qty_cogs"] = make_rows("item_qty_cogs", n_items // 2, dict)
    print_calls = make_rows(
        "print_call",
        40,
        lambda: {
            "called_at": generator.time(),
            "order_ids": maybe_null(
                [nullable_key(n_orders) for _ in range(randint(0, 6))]
            ),
            "label_list": generator.label_list(random_key(3)),
        },
    )
    tables["print_call"] = print_calls + generator.random.choices(print_calls, k=15)
    return write_tenant(folder, tables)
