"""Pseudonyms keep formats, link equal values and can be undone. All personal
data here is made up for the test."""

from __future__ import annotations

import re

from shelfwise.llm import pii
from tests.llm.conftest import frame

VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "123-45-6789": r"\d{3}-\d{2}-\d{4}",
    "(415) 555-2671": r"\([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "2021-02-28": r"\d{4}-\d\d-\d\d",
    "12/31/1999": r"\d\d/\d\d/\d{4}",
    "192.168.7.1": r"\d+\.\d+\.\d+\.\d+",
}
LEFT_ALONE = ["4111 1111 1111 1112", "2021-02-30", "999.1.1.1", "000-12-3456", "room 1234", None, "", "no digits"]


def valid_card(text: str) -> bool:
    digits = [int(c) for c in reversed(re.sub(r"\D", "", text))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_formats_links_and_the_way_back(spark):
    texts = [f"first {v}, then" for v in VALUES] + [f"{v}" for v in VALUES] + LEFT_ALONE
    docs = frame(spark, texts)
    out = pii.pseudonymize(docs, "secret")
    rows = [r for r in out.orderBy("doc_id").collect()]
    n = len(VALUES)
    for (value, form), long, short in zip(VALUES.items(), rows, rows[n:], strict=False):
        assert re.fullmatch(form, short.text) and short.text != value
        assert long.text == f"first {short.text}, then" and long.n_replaced == 1
    assert valid_card(rows[n].text)
    assert [r.text for r in rows[2 * n :]] == LEFT_ALONE
    assert [r.text for r in pii.pseudonymize(out.drop("n_replaced"), "secret", back=True).orderBy("doc_id").collect()] == texts


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"  # made up for the test, like what stands beside it
    around = ["{} 12/27", "{} 123", "7 {}", "{} 2027", "2024 {} 123", "{}"]
    rows = pii.pseudonymize(frame(spark, [a.format(card) for a in around] + ["7 4111111111111111"]), "secret").orderBy("doc_id").collect()
    new = rows[5].text
    assert new != card and valid_card(new)
    assert [r.text for r in rows] == [a.format(new) for a in around] + ["7 " + new.replace(" ", "")]
    assert {r.n_replaced for r in rows} == {1}


def test_addresses_are_linked_and_tables_may_be_empty(spark):
    rows = pii.pseudonymize(frame(spark, ["Ann.Lee@mail.example and", "ann.lee@MAIL.example"]), "k").orderBy("doc_id").collect()
    assert rows[0].text == rows[1].text + " and" and "lee" not in rows[0].text.lower()
    assert pii.pseudonymize(frame(spark, ["x"]).limit(0), "k").count() == 0


def test_the_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    moved = spark.range(150 * 487).select("id", pii.feistel(F.col("id"), 150, 487, F.lit("k")).alias("to"))
    assert moved.agg(F.countDistinct("to"), F.min("to"), F.max("to")).first() == (73_050, 0, 73_049)
    assert moved.where(pii.feistel(F.col("to"), 150, 487, F.lit("k"), back=True) != F.col("id")).isEmpty()


def test_day_first_dates_keep_their_order(spark):
    import datetime as dt

    days = [dt.date(1900, 1, 1) + dt.timedelta(i) for i in range(0, 73_049, 7)] + [dt.date(2099, 12, 31), dt.date(1900, 1, 13)]
    dates = sorted({d.strftime(form) for d in days for form in ("%d/%m/%Y", "%m/%d/%Y")})
    out = pii.pseudonymize(frame(spark, dates), "secret").orderBy("doc_id")
    new = [r.text for r in out.collect()]
    assert len(set(new)) == len(dates)
    assert all((int(a[:2]) > 12) == (int(b[:2]) > 12) for a, b in zip(dates, new, strict=True))
    assert [r.text for r in pii.pseudonymize(out.drop("n_replaced"), "secret", back=True).orderBy("doc_id").collect()] == dates
