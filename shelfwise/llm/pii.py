"""Pseudonyms for personal numbers and dates that keep their format.

A value is found by a pattern, validated, read as a number in the range that
its format allows, and permuted there by a keyed Feistel network. The same value
thus becomes the same pseudonym in every document, two values never become one,
and whoever holds the key can undo it. Everything is built from Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# The two moduli whose product is the number of days from FIRST_DAY to 2100-01-01.
DAYS = (150, 487)
# The same for the days after the 12th of a month alone, to 2100-01-13. A date that
# is written day first must keep such a day, or it would read as month first.
LATE_DAYS = (177, 250)


@dataclass(frozen=True)
class Kind:
    """A kind of value: its name and its pattern, without capturing groups."""

    name: str
    pattern: str


# The usual ways to write a card number.
CARD = "|".join([r"\d{13,19}", *(gap.join(rf"\d{{{n}}}" for n in sizes) for gap in " -" for sizes in ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4)))])
# Rarer ways, which may as well be a usual one beside another number: up to seven
# groups of four digits, a last group of three, and a first group of six.
WIDE_CARD = "|".join(
    rf"\d{{4}}(?:{gap}\d{{4}}){{4,6}}(?!\d|{gap}\d{{4}}(?!\d))|(?:\d{{4}}{gap}){{4}}\d{{3}}(?![ -]?\d)|\d{{6}}{gap}\d{{13}}(?!\d)" for gap in " -"
)
# In order of precedence where patterns overlap.
KINDS = (
    Kind("email", r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"),
    Kind("ip", r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"),
    Kind("iso_date", r"(?<!\d)\d{4}-\d{2}-\d{2}(?!\d)"),
    Kind("slash_date", r"(?<!\d)\d{2}/\d{2}/\d{4}(?!\d)"),
    Kind("ssn", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    Kind("phone", r"(?<![\d-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])"),
    # Digits in any other groups count as far as no usual card number begins.
    Kind("card", rf"(?<!\d)(?:{WIDE_CARD}|(?:{CARD})(?!\d)|\d(?:(?:[ -](?!(?:{CARD})(?!\d)))?\d){{12,18}}(?!\d))"),
)
ANY = "|".join(k.pattern for k in KINDS)


def feistel(value: Column, left: Column | int, right: Column | int, key: Column, back: bool = False) -> Column:
    """A keyed permutation of the whole numbers below ``left * right``.

    Each round adds a keyed digest of one half to the other, modulo that half's
    size; ``back`` undoes it."""
    a, b = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))

    def digest(half: Column, turn: Column) -> Column:
        text = F.sha2(F.concat_ws(":", key, turn.cast("string"), half.cast("string"), key), 256)
        return F.conv(F.substring(text, 1, 15), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        sign = F.lit(-1 if back else 1)
        on_left = i % 2 == 0
        return F.struct(
            F.when(on_left, F.pmod(state["l"] + sign * (digest(state["r"], i) % a), a)).otherwise(state["l"]).alias("l"),
            F.when(on_left, state["r"]).otherwise(F.pmod(state["r"] + sign * (digest(state["l"], i) % b), b)).alias("r"),
        )

    turns = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    start = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))
    return F.aggregate(turns, start, turn, lambda s: s["l"] * b + s["r"])


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` followed by it valid."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, (2 * c.cast("int")) % 10 + F.floor(c.cast("int") / 5).cast("int")).otherwise(c.cast("int")),
    )
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda s, x: s + x), F.lit(10)).cast("string")


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    runs = F.regexp_extract_all(shape, F.lit(r"\d|\D+"), F.lit(0))
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(state: Column, run: Column) -> Column:
        number = run.rlike(r"^\d$")
        text = F.when(number, F.substring(digits, state["at"], F.lit(1))).otherwise(run)
        return F.struct(F.concat(state["out"], text).alias("out"), (state["at"] + number.cast("int")).alias("at"))

    return F.aggregate(runs, start, put, lambda s: s["out"])


def _number(digits: Column, first: int, length: int) -> Column:
    return F.substring(digits, first, length).try_cast("long")


def _padded(number: Column, length: int) -> Column:
    return F.lpad(number.cast("string"), length, "0")


def _card(m: Column, key: Column, back: bool) -> Column:
    digits = F.regexp_replace(m, r"\D", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    low = F.floor(F.length(body) / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    moved = feistel(body.try_cast("long"), power(F.length(body) - low), power(low), key, back)
    moved = F.lpad(moved.cast("string"), F.length(body), F.lit("0"))
    valid = (F.length(digits) <= 19) & (F.right(digits, F.lit(1)) == luhn_digit(body))
    return F.when(valid, refill(m, F.concat(moved, luhn_digit(moved))))


def _card_within(m: Column, key: Column, back: bool) -> Column:
    """The match with the first valid card number of a usual form in it replaced;
    if there is none, the whole match is read as one number."""
    usual = F.regexp_extract_all(m, F.lit(rf"(?<!\d)(?=({CARD})(?!\d))"), F.lit(1))
    changed = F.transform(usual, lambda c: F.replace(m, c, _card(c, key, back)))
    return F.coalesce(F.get(F.filter(changed, lambda c: c.isNotNull()), F.lit(0)), _card(m, key, back))


def _phone(m: Column, key: Column, back: bool) -> Column:
    """Area and exchange codes start with 2 to 9: 800 * 800 * 10,000 numbers."""
    digits = F.regexp_replace(m, r"\D", "")
    ten = F.right(digits, F.lit(10))
    area, exchange, line = _number(ten, 1, 3) - 200, _number(ten, 4, 3) - 200, _number(ten, 7, 4)
    moved = feistel((area * 800 + exchange) * 10_000 + line, 80_000, 80_000, key, back)
    codes = F.floor(moved / 10_000).cast("long")
    new = F.concat((F.floor(codes / 800) + 200).cast("string"), (codes % 800 + 200).cast("string"), _padded(moved % 10_000, 4))
    country = F.substring(digits, F.lit(1), F.length(digits) - 10)
    return F.when((area >= 0) & (exchange >= 0), refill(m, F.concat(country, new)))


def _ssn(m: Column, key: Column, back: bool) -> Column:
    """Area 001 to 899, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = _number(m, 1, 3) - 1, _number(m, 5, 2) - 1, _number(m, 8, 4) - 1
    moved = feistel((area * 99 + group) * 9999 + serial, 899 * 99, 9999, key, back)
    codes = F.floor(moved / 9999).cast("long")
    new = F.concat_ws("-", _padded(F.floor(codes / 99) + 1, 3), _padded(codes % 99 + 1, 2), _padded(moved % 9999 + 1, 4))
    return F.when((area.between(0, 898)) & (group >= 0) & (serial >= 0), new)


def _ip(m: Column, key: Column, back: bool) -> Column:
    parts = F.transform(F.split(m, r"\."), lambda p: p.cast("long"))
    moved = feistel(F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p), 65_536, 65_536, key, back)
    new = F.concat_ws(".", *(F.shiftright(moved, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)))
    return F.when(F.forall(parts, lambda p: p <= 255), new)


def _date(m: Column, form: str, key: Column, back: bool) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), first)
    new = F.date_format(F.date_add(first, feistel(day.cast("long"), *DAYS, key, back).cast("int")), form)
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), new)


def _day_first(m: Column, key: Column, back: bool) -> Column:
    """As :func:`_date` for dates whose day stands first and is above 12."""
    first = F.lit(FIRST_DAY).cast("date")

    def month(date: Column) -> Column:
        return (F.year(date) - 1900) * 12 + F.month(date) - 1

    date = F.try_to_timestamp(m, F.lit("dd/MM/yyyy")).cast("date")
    number = F.datediff(date, first) - 12 * (month(date) + 1)
    new = feistel(number.cast("long"), *LATE_DAYS, key, back).cast("int")
    # A month has 18.44 such days on average, which is never off by more than one month.
    guess = F.floor(new / F.lit(18.4375)).cast("int")
    tries = [(i, F.date_add(first, new + 12 * (i + 1))) for i in (guess - 1, guess, guess + 1)]
    found = F.coalesce(*[F.when((month(date) == i) & (F.day(date) > 12), date) for i, date in tries])
    return F.when(number.between(0, LATE_DAYS[0] * LATE_DAYS[1] - 1) & (F.day(date) > 12), F.date_format(found, "dd/MM/yyyy"))


def _email(m: Column, key: Column) -> Column:
    """Addresses have no fixed range; they get a keyed name, the same each time."""
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws(":", key, F.lower(m), key), 256), 1, 16), F.lit("@example.invalid"))


def pseudonym(m: Column, key: Column, back: bool = False) -> Column:
    """The pseudonym of a match of ANY; the match itself if it isn't valid.
    With ``back``, the value behind a pseudonym, except for e-mail addresses."""
    whole = {k.name: m.rlike(f"^(?:{k.pattern})$") for k in KINDS}
    moved = (
        F.when(whole["email"], m if back else _email(m, key))
        .when(whole["ip"], _ip(m, key, back))
        .when(whole["iso_date"], _date(m, "yyyy-MM-dd", key, back))
        .when(whole["slash_date"], F.coalesce(_date(m, "MM/dd/yyyy", key, back), _day_first(m, key, back)))
        .when(whole["ssn"], _ssn(m, key, back))
        .when(whole["phone"], _phone(m, key, back))
        .otherwise(_card_within(m, key, back))
    )
    return F.coalesce(moved, m)


def pseudonymize(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with every valid e-mail address, IP address, date, social security,
    phone and card number in ``text`` replaced, and ``n_replaced``, their number.

    Numbers that fail validation (a card's check digit, a date's calendar, an
    area code) stay. A null text stays null with none replaced. ``key`` is a
    secret; ``back`` turns numbers and dates back into the originals, except for
    some cards whose groups of digits, with a neighbouring number, can be read as
    another valid card.
    """
    secret, pattern = F.lit(key), F.lit(ANY)
    found = docs.withColumn("_found", F.when(F.col("text").rlike(r"\d|@"), F.regexp_extract_all("text", pattern, F.lit(0))))
    changed = F.transform("_found", lambda m: pseudonym(m, secret, back))
    found = found.withColumn("_new", F.when(F.size("_found") > 0, changed))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.flatten(F.zip_with(between, "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    replaced = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return found.withColumns(
        {"text": F.when(F.col("_new").isNotNull(), text).otherwise(F.col("text")), "n_replaced": F.when(F.col("_new").isNotNull(), replaced).otherwise(0)}
    ).drop("_found", "_new")
