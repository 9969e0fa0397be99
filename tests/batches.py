"""Small hand-written feed batches for tests.

All rows here are made up for the tests: they cover every cleaning rule on
one sale date, 2024-06-26.
"""

from __future__ import annotations

from datetime import date, datetime

from tillflow import schemas

DAY = "2024-06-26"
AS_OF = date(2024, 6, 26)
ARRIVED = datetime(2024, 6, 26, 12, 0, 0)

# (seq, id, product, category, quantity, price, time, customer, region)
DIRTY = [
    (1, "T01", "Laptop", "Electronics", "2", "979.99", "09:00:00", "CUST-10001", "North"),
    (2, "T02", "T-Shirt", "Clothing", "5", "22.99", "09:00:00", "CUST-10002", "South"),
    (3, "T03", "Monitor", "Electronics", "abc", "299.99", "09:00:00", "CUST-10003", "East"),
    (4, "T04", "Blender", "Home", "2.9", "60.00", "09:00:00", "CUST-10004", "West"),
    (5, "T05", "Hat", "Clothing", "0.5", "24.99", "09:00:00", "CUST-10005", "West"),
    (6, "T06", "Jeans", "Clothing", "-1", "-49.99", "09:00:00", "CUST-10006", "West"),
    (7, "T07", "Mouse", "Electronics", "3", "n/a", "09:00:00", "CUST-10007", "East"),
    (8, "T08", "Mouse", "Electronics", "3", "NaN", "09:00:00", "CUST-10008", "East"),
    (9, "T09", None, None, None, "10.00", "09:00:00", None, None),
    (10, "T10", "Toaster", "Home", "1", "40.00", "09:00:00", "CUST-10010", "Central"),
    (11, "T10", "Toaster", "Home", "2", "40.00", "09:00:00", "CUST-10010", "Central"),
    (12, "T10", "Toaster", "Home", "0", "40.00", "09:00:00", "CUST-10010", "Central"),
    (13, "T11", "Hat", "Clothing", "1", "25.00", "09:00:00", "CUST-10011", "South"),
    (14, "T11", "Hat", "Clothing", "1", "0.004", "09:00:00", "CUST-10011", "South"),
    (15, None, "Shoes", "Clothing", "1", "79.99", "09:00:00", "CUST-10012", "North"),
    (16, "T12", "Mouse", "Electronics", "1", "0.125", "09:00:00", "CUST-10013", "North"),
    (17, "T13", "Vacuum", "Home", "1", "300.00", None, "CUST-10014", "West"),
]


def feed_rows(rows, day: str = DAY, arrived: datetime = ARRIVED):
    """Full feed rows (with sale_date and created_at) from the short form."""
    out = []
    for seq, tid, product, category, qty, price, time_, customer, region in rows:
        out.append((seq, tid, product, category, qty, price, day, time_, customer, region, arrived))
    return out


def feed_df(spark, rows, day: str = DAY, arrived: datetime = ARRIVED):
    return spark.createDataFrame(feed_rows(rows, day, arrived), schemas.FEED)


def sale(seq, tid, qty="1", price="10.00", product="Mouse", category="Electronics", region="North", customer="CUST-10001", time_="10:00:00"):
    """One clean made-up sale in the short form."""
    return (seq, tid, product, category, qty, price, time_, customer, region)
