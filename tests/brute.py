"""Plain-Python statements of the upload format, used to check the Spark
jobs row by row on small inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

RULES = [
    ("transaction_id", "int", 64),
    ("customer_id", "int", 64),
    ("product_id", "int", 64),
    ("store_id", "int", 64),
    ("transaction_date", "date", None),
    ("quantity", "int", 32),
    ("unit_price", "dec", 8),
    ("discount_percent", "dec", 3),
    ("payment_method", "text", 30),
    ("revenue", "dec", 10),
    ("profit", "dec", 10),
]
REQUIRED = ["transaction_id", "customer_id", "product_id", "store_id", "transaction_date", "quantity", "unit_price", "discount_percent"]


def _value(text: str, kind: str, size):
    if kind == "int":
        if not re.fullmatch(r"-?[0-9]+", text):
            return None, False
        v = int(text)
        lim = 2 ** (size - 1)
        return (v, True) if -lim <= v < lim else (None, False)
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None, False
        try:
            return dt.date.fromisoformat(text), True
        except ValueError:
            return None, False
    if kind == "dec":
        if not re.fullmatch(rf"-?[0-9]{{1,{size}}}(\.[0-9]{{1,2}})?", text):
            return None, False
        return Decimal(text), True
    return (text, True) if len(text) <= size else (None, False)


def parse_lines(lines: list[tuple]) -> dict:
    """{(file, line_number): (values dict, bad list, has_revenue, has_profit, raw)}"""
    headers = {f: [h.strip(" ") for h in line.split(",")] for (f, n, line, _) in lines if n == 1}
    out = {}
    for f, n, line, _ in lines:
        if n == 1 or line.strip(" ") == "" or f not in headers:
            continue
        header = headers[f]
        fields = line.split(",")
        values = {name: None for name, _, _ in RULES}
        if len(fields) != len(header):
            bad = ["field_count"]
        else:
            bad = []
            m = {}
            for h, x in zip(header, fields):
                m.setdefault(h, x.strip(" "))
            for name, kind, size in RULES:
                raw = m.get(name)
                if raw is None or raw == "":
                    continue
                v, ok = _value(raw, kind, size)
                if ok:
                    values[name] = v
                else:
                    bad.append(name)
            bad.sort()
        out[(f, n)] = (values, bad, "revenue" in header, "profit" in header, line)
    return out


def reason(values: dict, bad: list) -> str | None:
    if bad == ["field_count"]:
        return "field_count"
    if bad:
        return "bad:" + bad[0]
    for c in REQUIRED:
        if values[c] is None:
            return "missing:" + c
    q, p, d = values["quantity"], values["unit_price"], values["discount_percent"]
    if q <= 0 or p <= 0 or d < 0 or d > 1:
        return "range"
    return None
