"""Small retail test dataset with dirty data, a hot key in each table, and many ties.

All names, addresses and corrupted strings are synthetic.
"""

import csv
import io
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from tillroll.schemas import DATASET_SCHEMAS

HOT_CUSTOMER = "C07"
HOT_PRODUCT = "Kettle"
HOT_ORDER = "O-hot"

_CUSTOMER_NAMES = [
    "Ada",
    "ada",
    " Bo\t",
    "Émile",
    "zed",
    'Ka, "Jr"',
    "two\nlines",
    "50% Coast",
]
_CUSTOMER_NAMES += ["", " ", None]
_REGIONS = [
    "North Coast",
    "North Coast",
    " Évora\x1f",
    "north coast",
    "Hills",
    "nan",
    "",
    None,
]
_STATUSES = ["completed"] * 9 + [
    "done",
    " COMPLETED\xa0",
    "refund",
    "Refunded",
    "canceled",
]
_STATUSES += ["in progress", "Pending", None, "Done", " ", "on hold"]
_BAD_DATES = [None, "31/02/2024", "2024-05-15 10:00:00", " 2024-05-15"]
_BAD_DATES += ["1/2/24", "2024-05-15\n", "?"]
_EDGE_CASE_AMOUNTS = [None, None, None, nan, inf, -inf, 0.0, -0.0, -25.5, 99999.99]

PRODUCTS = [
    ("P1", HOT_PRODUCT, "Kitchen", 30.0),
    ("P2", "Lamp", "Home", 25.0),
    ("P2", "Lamp", "Home", 25.0),
    ("P3", 'Tray, 6"', "Kitchen", 20.5),
    ("P4", 'Tray, 6"', "Home", nan),
    ("P5", "Rake", None, 40.0),
    (None, "Sock", "home", 0.0),
    ("P6", "Crème Pot", "Kitchen ", None),
    ("P7", None, "Garden", 5.0),
    ("P8", "Unsold", "Garden", inf),
    ("P9", "Unsold", None, 9.0),
    ("P10", "Unpriced", "Gifts", 12.0),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    orders = [_random_order(rng, f"O{rng.randrange(900)}") for _ in range(900)]
    customers = [_random_customer(rng, 55) for _ in range(130)]
    customers.append(
        ("C99", "Never Buys", "never@shop.example", "Outpost", "2023-03-03")
    )
    feed_orders = [
        _random_order(
            rng, HOT_ORDER if rng.random() < 1 / 3 else f"O{rng.randrange(860, 940)}"
        )
        for _ in range(260)
    ]
    feed_customers = [_random_customer(rng, 65) for _ in range(60)]
    return {
        "raw_orders": orders + orders[:30],
        "raw_customers": customers + customers[:10],
        "raw_products": PRODUCTS,
        "order_feed": _random_feed_rows(rng, feed_orders + feed_orders[:25]),
        "customer_feed": _random_feed_rows(rng, feed_customers + feed_customers[:6]),
        "csv_uploads": _random_feed_rows(rng, _random_uploads(rng)),
    }


def _random_customer_id(rng: Random, num_customers: int) -> str | None:
    regular_id = f"C{rng.randrange(num_customers):02}"
    return rng.choices(
        [HOT_CUSTOMER, regular_id, None, " C01", "c02"], [33, 60, 4, 2, 1]
    )[0]


def _random_order(rng: Random, order_id: str) -> tuple:
    day = date(2024, 1, 1) + timedelta(days=rng.choice([*range(150), *range(220, 700)]))
    date_strings = [
        f"{day}",
        f"{day:%d/%m/%Y}",
        f"{day.day}/{day.month}/{day.year}",
        f"{day:%m-%d-%Y}",
    ]
    other_products = ["Lamp", 'Tray, 6"', "Rake", "Sock"] * 3
    other_products += ["Crème Pot", "Unpriced", "lamp ", "Rkae", None]
    product = HOT_PRODUCT if rng.random() < 1 / 3 else rng.choice(other_products)
    has_valid_amount = rng.random() < 0.8
    amount = (
        rng.randrange(1500, 4500) / 100
        if has_valid_amount
        else rng.choice(_EDGE_CASE_AMOUNTS)
    )
    return (
        order_id if rng.random() < 0.88 else None,
        _random_customer_id(rng, 60),
        product,
        None if product == "Unpriced" else amount,
        rng.choice(date_strings if rng.random() < 0.92 else _BAD_DATES),
        rng.choice(_STATUSES),
    )


def _random_customer(rng: Random, num_customers: int) -> tuple:
    username = f"user{rng.randrange(150)}"
    emails = [
        f"{username}@shop.example",
        f" {username.upper()}@Shop.Example",
        f"{username}@post.test",
    ]
    emails += ["none@till.invalid"] * 2
    emails += [f"{username}@nodot", f"a.b@c.d@{username}", "@", " NaN", None]
    dates = [
        "2023-03-03",
        "2023-3-3",
        "2024-04-01",
        "2024-09-30",
        "2025-02-01",
        "03/03/2023",
        None,
    ]
    column_choices = [_CUSTOMER_NAMES, emails, _REGIONS, dates]
    return _random_customer_id(rng, num_customers), *map(rng.choice, column_choices)


def _random_feed_rows(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend random unique ids and arrival timestamps that often tie or differ by microseconds."""
    ids = rng.sample(range(1000, 9000), len(rows))
    start = datetime(2026, 1, 25)
    timestamps = [
        start
        + timedelta(days=rng.randrange(30) / 2, microseconds=rng.choice([0, 0, 1, -1]))
        for _ in rows
    ]
    return [
        (row_id, timestamp, *row)
        for row_id, timestamp, row in zip(ids, timestamps, rows)
    ]


def _random_uploads(rng: Random) -> list[tuple]:
    header = ",".join(DATASET_SCHEMAS["orders"].names)
    invalid_contents = [None, "", "﻿", "\r\n\n", header, f"﻿{header}\r\n\r\n"]
    invalid_contents.append("order_id,amount\nO1,5\n")
    files = [("orders", content) for content in invalid_contents]
    files += [
        (None, f"{header}\n,,,,,\n"),
        ("invoices", None),
        ("products", "product_id\nP1"),
    ]
    files.append(
        (
            "customers",
            '\ncustomer_id,name,email,region,signup_date\n""\n \nC1,5" tall,,,',
        )
    )
    files += [
        (dataset, _random_csv_text(rng, dataset))
        for dataset in list(DATASET_SCHEMAS) * 6
    ]
    return files + files[:2] + files[-2:] * 2


def _random_csv_text(rng: Random, dataset: str) -> str:
    columns = rng.sample(
        [*DATASET_SCHEMAS[dataset].names, "remark"], len(DATASET_SCHEMAS[dataset]) + 1
    )
    texts = ["plain", " padded ", "a,b", 'say "hi"', '"']
    texts += ["one\r\ntwo", "x\n\ny", "back\\", "#1", "é"]
    numbers = [
        "12.5",
        " -3 ",
        "+.5",
        "1e3",
        "7.",
        "1,299.00",
        "12d",
        "Infinity",
        "1e999",
        "0x10",
    ]
    ids = ["P1", "P2", "P8", "P77", "p1"]
    values_by_column = {"amount": numbers, "unit_price": numbers, "product_id": ids}
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(columns)
    for _ in range(rng.randrange(1, 12)):
        fields = [
            rng.choice([*values_by_column.get(column, texts), "", "NA"])
            for column in columns
        ]
        writer.writerow(rng.choice([fields] * 6 + [fields[:-2], [*fields, ""], []]))
    content = buffer.getvalue()
    return rng.choice(["", "\ufeff"]) + rng.choice(
        [content, content.removesuffix(line_ending)]
    )
