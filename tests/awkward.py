"""Generate a small retail dataset covering the edge cases the schemas allow.

All data is synthetic, including the deliberately corrupted text. Values are sampled from short
lists so that ties, duplicates and boundary values are common. Every table is skewed, with one hot
key holding about a third of the rows.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, StructType

from tests.support import make_arrow_table, at, days_ago
from tillwise import schemas

EDGE_CASE_CUSTOMER_IDS = [f"C{n}" for n in range(60)] + ["c1", "C1 ", "Ç", "😀", "～"]
PRODUCT_IDS = [f"P{n}" for n in range(24)]
LONG_TEXT = "x" * 9000
NAMES = [
    "Ana",
    'Bo "B", Jr.',
    "two\nlines",
    "back\\",
    " padded ",
    "#1",
    "李",
    "N/A",
    LONG_TEXT,
    None,
]
EMAILS = [" m{}@X.test\t", "M{}@x.test", "No-Email@x.test", " ", "{}"]
CATEGORIES = ["Toys", "toys", "Toys ", "007", 'A, "B"', None]
STATUSES = (
    ["Completed"] * 9
    + ["Returned"] * 3
    + ["Cancelled", "completed", "Completed ", None]
)
REVENUES = [
    "0",
    "0.01",
    "0.50",
    "2.50",
    "10",
    "10",
    "-10",
    "-1200.50",
    "5000",
    "5000",
    "10000.01",
]
DAYS_AGO = [
    -3,
    0,
    1,
    2,
    89,
    90,
    91,
    92,
    180,
    181,
    182,
    183,
    184,
    365,
    366,
    608,
    609,
    639,
    640,
    800,
]

VALID_NUMBERS = [
    "1",
    "2.5",
    " 3 ",
    "+4",
    ".125",
    "5.",
    "1e1",
    "-1.5",
    "0",
    "-999",
    "-9.99e2",
    "-998",
]
INVALID_NUMBERS = [
    "1d",
    "1,248",
    "inf",
    "1e999",
    "0x10",
    "1_0",
    ".",
    "-",
    "٣",
    "NaN",
    "",
    " ",
    None,
]
VALID_DATES = [
    "2023-03-05",
    "2023-3-5",
    "03/05/2023",
    "5-3-2023",
    "2024/02/29",
    "2024-09-30",
]
INVALID_DATES = [
    "2023-02-30",
    "13/01/2023",
    "23-03-05",
    "2023-03-05\n",
    "0000-01-01",
    "N/A",
    None,
]
LABELS = [
    "Gold",
    "\tgOLD ",
    "in-STORE",
    "won't say",
    "b2b",
    "ÉPICERIE",
    "  ",
    "null",
    None,
]
CSV_FIELDS = [
    "a",
    "",
    " b ",
    '"c,d"',
    '"e""f"',
    '""',
    '""""',
    'g"h',
    "i\\",
    "N/A",
    "é",
] * 4
MALFORMED_CSV_FIELDS = ['"open', '"j"k', '"""', '"']

PRODUCTS_SCHEMA = schemas.EXPORT_SCHEMAS["products"][:3].add(
    "base_price", schemas.PRICE_TYPE
)
CATALOG_SCHEMA = (
    StructType()
    .add("category", "string")
    .add("shelf_no", "integer")
    .add(
        "entries",
        ArrayType(
            StructType([PRODUCTS_SCHEMA["product_name"], PRODUCTS_SCHEMA["base_price"]])
        ),
    )
)
LINES_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "integer")
    .add("line", "string")
)


class _DataGenerator(Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def customer(self, customer_id):
        return {
            "customer_id": customer_id,
            "full_name": self.choice(NAMES),
            "email": self.choice(EMAILS).format(self.randrange(25)),
            "phone": self.choice(["+6-3 {}", "63{}", "N/A", "{}"]).format(
                self.randrange(25)
            ),
            "gender": self.choice(["Female", None]),
            "region": self.skewed(["North", "north", "South ", "Unknown"]),
            "channel": self.choice(["Online", "Both", None]),
            "tier": self.choice(["Gold", "Bronze"]),
            "signup_date": self.choice([days_ago(366), days_ago(900), None]),
        }

    def product(self, product_id):
        return {
            "product_id": product_id,
            "product_name": self.choice(["Kite", "Ball", "12", "Top", None]),
            "category": self.choice(CATEGORIES),
            "base_price": self.choice([Decimal("9.99"), Decimal(250), None]),
        }

    def order(self):
        customer_id = self.skewed(
            [*EDGE_CASE_CUSTOMER_IDS[:-8], *EDGE_CASE_CUSTOMER_IDS[-5:], "stranger"]
        )
        dates = [
            days_ago(n)
            for n in DAYS_AGO[Random(customer_id).randrange(len(DAYS_AGO) + 1) :]
        ]
        if customer_id == EDGE_CASE_CUSTOMER_IDS[0]:
            dates = [days_ago(n) for n in DAYS_AGO]
        return {
            "order_id": self.skewed([None, *(f"O{n}" for n in range(300))]),
            "order_date": self.choice([*dates, None]),
            "customer_id": customer_id,
            "product_id": self.skewed([*PRODUCT_IDS[:-2], "gone"]),
            "quantity": self.choice([-1, 0, 1, 2, 7]),
            "unit_price": self.choice(["0", "9.99", "250"]),
            "discount": self.choice(["0", "0.05", "0.15", "1"]),
            "status": self.choice(STATUSES),
            "revenue": self.choice(REVENUES),
        }

    def feed_times(self):
        changed_at = at(
            days=self.choice([0, 1, 30, 31, 33, 60]), minutes=30 * self.randrange(5)
        )
        changed_at += timedelta(microseconds=self.choice([0, 0, 1]))
        delay = timedelta(hours=self.choice([0, 24, 24.001, 900]))
        return {"changed_at": changed_at, "received_at": changed_at + delay}

    def order_event(self, event_id):
        record = self.order() | {
            "order_date": days_ago(self.choice([-91, -60, -7, -6, -1, 0, 45]))
        }
        record = {
            name: None if self.random() < 0.05 else value
            for name, value in record.items()
        }
        order_id = self.skewed([f"O{n}" for n in range(250, 340)])
        return record | self.feed_times() | {"event_id": event_id, "order_id": order_id}

    def customer_change(self, change_id):
        record = self.customer(self.skewed([*EDGE_CASE_CUSTOMER_IDS[:20], "stranger"]))
        op = self.choice(["upsert"] * 5 + ["delete", "delete", "DELETE"])
        common_attrs = {
            "region": "North",
            "channel": None,
            "tier": self.choice(["Gold", None]),
        }
        record |= self.choice([common_attrs, common_attrs, {}])
        return record | self.feed_times() | {"change_id": change_id, "op": op}

    def contact(self, contact_id):
        day = self.choice(
            [-370, -200, -95, -31, -30, -2, -1, 0, 1, 2, 6, 30, 61, 62, 91, 92]
        )
        return {
            "contact_id": contact_id,
            "campaign": self.skewed(["Spring", "spring", "A/B", "Autumn"]),
            "customer_id": self.skewed([*EDGE_CASE_CUSTOMER_IDS, "stranger", None]),
            "sent_at": self.choice(
                [*(at(days=day, hours=hour) for hour in (0, 0, 3, 23)), None]
            ),
            "held_out": self.choice([False, False, False, True, True, None]),
        }

    def raw(self, **values_by_column):
        return {name: self.skewed(values) for name, values in values_by_column.items()}

    def with_repeats(self, records):
        with_duplicates = (
            records + self.choices(records, k=len(records) // 5) + records[:1] * 25
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def line(self):
        fields = self.choices(
            CSV_FIELDS + MALFORMED_CSV_FIELDS, k=self.choice([1, 8, 9, 9, 9, 10])
        )
        text = self.choice(
            [",".join(fields)] * 8 + ["", ",".join(schemas.CUSTOMER_COLUMNS)]
        )
        return self.choice(["", "", "\ufeff"]) + text


def _generate_tables(gen):
    numbers = VALID_NUMBERS * 2 + INVALID_NUMBERS
    dates = VALID_DATES * 2 + INVALID_DATES
    customer_ids = [*EDGE_CASE_CUSTOMER_IDS[:30], "NULL", None]
    product_ids = [*PRODUCT_IDS, "", None]
    raw_customers = [
        gen.raw(
            customer_id=customer_ids,
            full_name=NAMES,
            email=["a@x.test", "nan"],
            signup_date=dates,
        )
        | gen.raw(
            phone=["1", None], gender=LABELS, region=LABELS, channel=LABELS, tier=LABELS
        )
        for _ in range(120)
    ]
    raw_products = [
        gen.raw(product_id=product_ids, category=LABELS, base_price=numbers)
        for _ in range(90)
    ]
    raw_orders = [
        gen.raw(order_id=["O1", "O2", None], order_date=dates, customer_id=customer_ids)
        | gen.raw(
            product_id=product_ids,
            quantity=numbers,
            unit_price=numbers,
            status=STATUSES,
        )
        | gen.raw(discount=["0", "0.15", ".5", "10%", None])
        for _ in range(400)
    ] + [{"customer_id": "C1", "product_id": "never priced", "unit_price": "-999"}]
    blank_rows = [{}, {"customer_id": "", "product_id": "<NA>"}] * 20
    entry = {"product_name": "Kite", "base_price": Decimal("9.99")}
    entry_arrays = [None, [], [entry, None, entry, {}], [entry] * 600]
    return {
        "raw_customers": (
            schemas.EXPORT_SCHEMAS["customers"],
            gen.with_repeats(raw_customers + blank_rows),
        ),
        "raw_products": (
            schemas.EXPORT_SCHEMAS["products"],
            gen.with_repeats(raw_products + blank_rows),
        ),
        "raw_orders": (
            schemas.EXPORT_SCHEMAS["orders"],
            gen.with_repeats(raw_orders + blank_rows),
        ),
        "shop_customers": (
            schemas.CUSTOMERS_SCHEMA,
            [gen.customer(id_) for id_ in EDGE_CASE_CUSTOMER_IDS],
        ),
        "shop_products": (PRODUCTS_SCHEMA, [gen.product(id_) for id_ in PRODUCT_IDS]),
        "shop_orders": (
            schemas.ORDERS_SCHEMA,
            gen.with_repeats([gen.order() for _ in range(700)]),
        ),
        "order_feed": (
            schemas.ORDER_FEED_SCHEMA,
            gen.with_repeats([*map(gen.order_event, range(400))]),
        ),
        "customer_feed": (
            schemas.CUSTOMER_FEED_SCHEMA,
            gen.with_repeats([*map(gen.customer_change, range(200))]),
        ),
        "customer_lines": (
            LINES_SCHEMA,
            [
                {"file_name": f"f{n % 2}", "line_no": n // 2 + 1, "line": gen.line()}
                for n in range(300)
            ],
        ),
        "catalog_groups": (
            CATALOG_SCHEMA,
            [
                {
                    "category": category,
                    "shelf_no": n % 3,
                    "entries": entry_arrays[n % 4],
                }
                for n, category in enumerate("baZcdefg")
            ],
        ),
        "campaign_contacts": (
            schemas.CONTACTS_SCHEMA,
            gen.with_repeats([*map(gen.contact, range(500))]),
        ),
    }


def write_tables(output_dir, seed=1, empty=False):
    """Write all tables as Parquet (schema only if ``empty``) and return the directory path."""
    for name, (schema, records) in _generate_tables(_DataGenerator(seed)).items():
        pq.write_table(
            make_arrow_table([] if empty else records, schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
