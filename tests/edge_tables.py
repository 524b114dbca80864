"""A ten-sale star schema built by hand to sit on every threshold: ties,
month gaps, a customer who never buys, a product never sold and a store
without sales. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.schema import CUSTOMERS, LANDED_SALES, PRODUCTS, STORES
from shelfwise.sources.tables import CleanTables

D = Decimal


def edge_tables(spark) -> CleanTables:
    customers = spark.createDataFrame(
        [
            (1, "Ann", "Lee", "ann@example.com", "Female", 30, "Tula", "WA", dt.date(2024, 1, 5), "Gold"),
            (2, "Bo", "Kim", "bo@example.com", "Male", 41, "Tula", "WA", dt.date(2024, 2, 5), "Silver"),
            (3, "Cy", "Ng", "cy@example.com", "Non-binary", 25, "Ora", "TX", dt.date(2024, 3, 5), "Bronze"),
            (4, "Di", "Ro", "di@example.com", "Female", 52, "Ora", "TX", dt.date(2025, 4, 5), "Bronze"),
            (5, "Ed", "Su", "ed@example.com", "Male", 63, "Ora", "TX", dt.date(2025, 5, 5), "Silver"),
            (6, "Fay", "Wu", "fay@example.com", "Female", 70, "Ora", "TX", dt.date(2025, 6, 5), "Platinum"),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (1, "Phone", "Electronics", "Phones", D("100.00"), D("60.00")),
            (2, "Novel", "Books", "Fiction", D("10.10"), D("9.00")),
            (3, "Lamp", "Home", "Decor", D("50.00"), D("20.00")),
            (4, "Atlas", "Books", "Nonfiction", D("5.00"), D("2.00")),
        ],
        PRODUCTS,
    )
    stores = spark.createDataFrame(
        [
            (1, "North", "Tula", "WA", "West"),
            (2, "East", "Tula", "WA", "West"),
            (3, "Dock", "Ora", "TX", "South"),
            (4, "Mill", "Ora", "TX", "South"),
        ],
        STORES,
    )
    sale_rows = [
        (1, 1, 1, 1, dt.date(2024, 12, 31), 2, D("100.00"), D("0.00"), D("200.00"), D("80.00")),
        (2, 1, 1, 1, dt.date(2025, 1, 4), 2, D("100.00"), D("0.00"), D("200.00"), D("80.00")),
        (3, 1, 1, 1, dt.date(2025, 1, 5), 2, D("100.00"), D("0.00"), D("200.00"), D("80.00")),
        (4, 1, 1, 1, dt.date(2025, 3, 3), 3, D("100.00"), D("0.00"), D("300.00"), D("120.00")),
        (5, 1, 1, 1, dt.date(2025, 7, 4), 1, D("100.00"), D("0.00"), D("100.00"), D("40.00")),
        (6, 2, 3, 2, dt.date(2024, 11, 15), 10, D("50.00"), D("0.20"), D("400.00"), D("200.00")),
        (7, 2, 3, 2, dt.date(2025, 12, 31), 12, D("50.00"), D("0.00"), D("600.00"), D("360.00")),
        (8, 3, 2, 3, dt.date(2025, 7, 3), 1, D("10.10"), D("0.25"), D("7.58"), D("-1.43")),
        (9, 4, 2, 3, dt.date(2025, 12, 1), 1, D("10.10"), D("0.10"), D("9.09"), D("0.09")),
        (10, 5, 2, 3, dt.date(2025, 10, 2), 1, D("10.10"), D("0.15"), D("8.59"), D("-0.42")),
    ]
    landed = [
        (t, c, p, s, d, q, u, disc, "Credit Card", rev, prof, dt.datetime.combine(d, dt.time(3)) + dt.timedelta(days=1))
        for (t, c, p, s, d, q, u, disc, rev, prof) in sale_rows
    ]
    sales = spark.createDataFrame(landed, LANDED_SALES)
    return CleanTables(customers=customers, products=products, stores=stores, sales=sales)
