"""Small hand-written event rows with known answers.

The rows are made up for the tests: two months of a toy shop with an event at
exactly 06:00:00, repeated rows, a missing price, missing categories, brands and
sessions, a spend of exactly 1000 and a discounted purchase.
"""

from __future__ import annotations

import datetime as dt

from shopper_insights.schema import DELIVERED_SCHEMA

UTC = dt.timezone.utc


def _t(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


# event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
ROWS = [
    ("2024-01-01 00:00:00", "view", "p1", "c1", "tech.phone", "acme", 500.00, "u1", "s1"),
    ("2024-01-01 05:59:59", "cart", "p1", "c1", "tech.phone", "acme", 500.00, "u1", "s1"),
    ("2024-01-01 06:00:00", "purchase", "p1", "c1", "tech.phone", "acme", 500.00, "u1", "s1"),
    ("2024-01-01 06:00:01", "purchase", "p3", "c2", "home.desk", "bolt", 500.00, "u1", "s1"),
    ("2024-01-02 03:00:00", "view", "p2", "c1", "tech.phone", "acme", 100.00, "u2", "s2"),
    ("2024-01-02 03:00:00", "view", "p2", "c1", "tech.phone", "acme", 100.00, "u2", "s2"),
    ("2024-01-02 12:00:00", "purchase", "p2", "c1", "tech.phone", "acme", 200.00, "u2", "s2"),
    ("2024-01-02 12:30:00", "purchase", "p2", "c1", "tech.phone", "acme", 300.00, "u2", "s2"),
    ("2024-01-03 04:00:00", "purchase", "p3", "c2", "home.desk", "bolt", 499.99, "u3", None),
    ("2024-01-03 12:00:00", "purchase", "p4", "c3", None, None, 10.00, "u4", None),
    ("2024-01-03 13:00:00", "purchase", "p4", "c3", None, None, 10.00, "u4", "s4"),
    ("2024-01-04 09:00:00", "view", "p5", "c1", "tech.phone", "acme", None, "u5", "s5"),
    ("2024-01-04 09:01:00", "remove_from_cart", "p3", "c2", "home.desk", "bolt", 400.00, "u5", "s5"),
    ("2024-01-31 23:59:59", "discount_purchase", "p1", "c1", "tech.phone", "acme", 400.00, "u5", "s6"),
    ("2024-02-01 00:00:00", "view", "p1", "c1", "tech.phone", "acme", 450.00, "u1", "s7"),
]


def events(spark, with_february: bool = False):
    """The rows as a delivered event table; February's single row only on request."""
    rows = ROWS if with_february else ROWS[:14]
    source = ["2024-Jan.csv"] * 14 + ["2024-Feb.csv"]
    data = [(_t(r[0]), *r[1:], source[i]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, DELIVERED_SCHEMA)


def row_numbers(df) -> list[int]:
    """1-based positions in ROWS of the rows of ``df`` (repeats map to each matching position once)."""
    keys = [(_t(r[0]), *r[1:]) for r in ROWS]
    found, used = [], set()
    for row in df.collect():
        value = tuple(row[c] for c in ("event_time", "event_type", "product_id", "category_id", "category_code",
                                       "brand", "price", "user_id", "user_session"))
        value = (value[0].replace(tzinfo=UTC) if value[0].tzinfo is None else value[0], *value[1:])
        for i, key in enumerate(keys):
            if i not in used and key == value:
                used.add(i)
                found.append(i + 1)
                break
    return sorted(found)
