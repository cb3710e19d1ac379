"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value is checked first: cards by their check digit, IPv4 addresses and
dates by their ranges, social security numbers by their valid areas.  A keyed Feistel network then permutes the
values of its kind, so equal values get equal pseudonyms in all documents, also when
they are written differently, different values get different ones, and each result is valid too.
Without the key they can't be traced back.

All steps are SQL expressions on one row; there is no shuffle.  Null texts stay
null and empty ones empty; other columns pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
_YMD = r"(?<!\d)(?:19|20)\d\d[-/.](?:0[1-9]|1[0-2])[-/.](?:0[1-9]|[12]\d|3[01])(?!\d)"
_DMY = r"(?<!\d)(?:0[1-9]|[12]\d|3[01])[-/.](?:0[1-9]|1[0-2])[-/.](?:19|20)\d\d(?!\d)"
_MDY = r"(?<!\d)(?:0[1-9]|1[0-2])[-/.](?:1[3-9]|2\d|3[01])[-/.](?:19|20)\d\d(?!\d)"  # the day can't be a month
_SSN = r"(?<!\d)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!\d)"
_PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{11,13}(?!\d)"
#: Usual layouts of cards.  Three digits after four groups of four are the end of a long card or a security code.
_FOURS = r"\d{4}(?:[ -]\d{4}){3}"
_USUAL = rf"(?:{_FOURS}(?:[ -]\d{{1,3}}(?![\w@%+-]|\.\w|[ /]\d))?|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d{{6}}[ -]\d{{13}}|\d{{13,19}})(?!\d)"
#: Other layouts end before a usual one begins.
_CARD = rf"(?<!\d)(?:{_USUAL}|\d(?:(?![ -]{_USUAL})[ -]?\d){{12,18}}(?!\d))"
_ANY = "|".join((_EMAIL, _IPV4, _YMD, _DMY, _MDY, _SSN, _PHONE, _CARD))

_DAY_0 = "DATE '1900-01-01'"
_DAYS = (271, 270)  #: their product covers the days of 1900 to 2099


def _secret(key: str, tweak: Column, value: Column, size: int) -> Column:
    """A keyed hash of a value, as `size` hexadecimal digits."""
    return F.substring(F.sha2(F.concat_ws("|", F.lit(key), tweak.cast("string"), value.cast("string")), 256), 1, size)


def _permuted(left: Column, right: Column, a: Column, b: Column, kind: str, key: str) -> Column:
    """Feistel network on pairs of range(a) and range(b): a struct of the new left and right."""

    def step(state: Column, k: Column) -> Column:
        def moved(own: Column, other: Column, size: Column) -> Column:
            shift = F.conv(_secret(f"{key}|{kind}", k, other, 15), 16, 10).cast("long")
            return (own + shift % size) % size

        even = k % 2 == 0
        return F.struct(
            F.when(even, moved(state["l"], state["r"], a)).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(moved(state["r"], state["l"], b)).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits(value: Column, kind: str, key: str) -> Column:
    """Permute strings of digits of the same length."""
    n = F.length(value)
    h = F.floor(n / 2).cast("int")
    power = lambda x: F.rpad(F.lit("1"), x + 1, F.lit("0")).cast("long")
    out = _permuted(F.substr(value, F.lit(1), h), F.substr(value, h + 1), power(h), power(n - h), kind, key)
    text = lambda x, size: F.lpad(x.cast("string"), size, F.lit("0"))
    return F.transform(F.array(out), lambda x: F.concat(text(x["l"], h), text(x["r"], n - h)))[0]


def _check_sum(value: Column, double_last: bool) -> Column:
    """The sum of Luhn's rule over digits, the last one doubled or not."""
    numbers = F.transform(F.split(F.reverse(value), ""), lambda c, i: F.when(i % 2 == (0 if double_last else 1), c.cast("int") * 2).otherwise(c.cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x))


def _filled(layout: Column, digits: Column) -> Column:
    """The layout with its digits replaced in order."""
    step = lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substr(digits, s["k"], F.lit(1))).alias("out"), (s["k"] + 1).alias("k"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["k"].alias("k")))
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("k"))
    return F.aggregate(F.split(layout, ""), start, step, lambda s: s["out"])


def _email(value: Column, key: str) -> Column:
    """Letters and digits before the @ shift within their kind, each half by a hash of the other."""
    name = F.substring_index(value, "@", 1)
    h = F.floor(F.length(name) / 2).cast("int")

    def shifted(own: Column, other: Column, k: Column) -> Column:
        hashed = F.sha2(F.concat_ws("|", F.lit(f"{key}|email"), k.cast("string"), other), 256)

        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(hashed, i * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turn = lambda first, n: F.chr((F.ascii(c) - first + by) % n + first)
            return F.when(c.rlike("[a-z]"), turn(97, 26)).when(c.rlike("[A-Z]"), turn(65, 26)).when(c.rlike("[0-9]"), turn(48, 10)).otherwise(c)

        return F.when(own == "", own).otherwise(F.array_join(F.transform(F.split(own, ""), one), ""))

    def step(s: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(
            F.when(even, shifted(s["l"], s["r"], k)).otherwise(s["l"]).alias("l"),
            F.when(even, s["r"]).otherwise(shifted(s["r"], s["l"], k)).alias("r"),
        )

    start = F.struct(F.substr(name, F.lit(1), h).alias("l"), F.substr(name, h + 1).alias("r"))
    new = F.aggregate(F.sequence(F.lit(0), F.lit(3)), start, step, lambda s: F.concat(s["l"], s["r"]))
    return F.concat(new, F.substr(value, F.length(name) + 1))


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a matched value, or null if it isn't valid."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    part = lambda a, n: F.substring(digits, a, n).cast("long")

    octet = lambda k: F.get(F.split(value, r"\."), F.lit(k)).cast("long")
    wide = F.lit(1 << 16)
    address = F.transform(
        F.array(_permuted(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), wide, wide, "ipv4", key)),
        lambda x: F.concat_ws(".", *(F.floor(x[s] / d) % 256 for s in "lr" for d in (256, 1))),
    )[0]

    def date(ymd: Column, form: str) -> Column:
        day = F.datediff(ymd.try_cast("date"), F.expr(_DAY_0))
        new = _permuted(F.floor(day / _DAYS[1]), day % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]), "date", key)
        new = F.transform(F.array(new), lambda x: F.date_format(F.date_add(F.expr(_DAY_0), (x["l"] * _DAYS[1] + x["r"]).cast("int")), form))[0]
        return F.when(day.isNotNull(), _filled(value, new))

    join = lambda *parts: F.concat_ws("-", *(F.substring(digits, a, n) for a, n in parts))

    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)  # of 898 valid ones
    ssn = _permuted(area * 99 + part(4, 2) - 1, part(6, 4) - 1, F.lit(898 * 99), F.lit(9999), "ssn", key)

    def ssn_text(x: Column) -> Column:
        a = F.floor(x["l"] / 99)
        return F.format_string("%03d%02d%04d", a + F.when(a >= 665, 2).otherwise(1), x["l"] % 99 + 1, x["r"] + 1)

    own = F.length(digits) - 10
    phone = F.concat(F.substr(digits, F.lit(1), own), _digits(F.substr(digits, own + 1), "phone", key))

    def card(own: Column) -> Column:
        digits = F.regexp_replace(own, "[^0-9]", "")
        body = _digits(F.substr(digits, F.lit(1), F.length(digits) - 1), "card", key)
        new = F.transform(F.array(body), lambda x: F.concat(x, ((10 - _check_sum(x, True) % 10) % 10).cast("string")))[0]
        return F.replace(value, own, _filled(own, new))

    # Numbers beside a card may look like a part of it; the check digit tells.
    parts = F.array(F.regexp_extract(value, f"^{_FOURS}", 0), value, F.regexp_extract(value, r"(?<=^\d{6}[ -])\d{13}$", 0))
    cards = F.filter(parts, lambda x: (x != "") & (_check_sum(F.regexp_replace(x, "[^0-9]", ""), False) % 10 == 0))
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(_IPV4), address)
        .when(whole(_YMD), date(join((1, 4), (5, 2), (7, 2)), "yyyyMMdd"))
        .when(whole(_DMY), date(join((5, 4), (3, 2), (1, 2)), "ddMMyyyy"))
        .when(whole(_MDY), date(join((5, 4), (1, 2), (3, 2)), "MMddyyyy"))
        .when(whole(_SSN), _filled(value, F.transform(F.array(ssn), ssn_text)[0]))
        .when(whole(_PHONE), _filled(value, phone))
        .otherwise(F.get(F.transform(F.slice(cards, 1, 1), card), F.lit(0)))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """`docs` with personal values in `text` replaced, and their number in `count`. `key` is secret."""
    column = F.col(f"`{text}`")
    found = F.regexp_extract_all(column, F.lit(_ANY), F.lit(0))
    new = F.transform(found, lambda x: F.struct(x.alias("old"), _pseudonym(x, key).alias("new")))
    spare = "new" + "_" * max(map(len, docs.columns))  # no column of the documents has this name
    docs = docs.withColumn(spare, F.when(column.rlike("[0-9@]"), new))
    merged = F.zip_with(F.split(column, _ANY, -1), spare, lambda a, b: F.concat(a, F.coalesce(b["new"], b["old"], F.lit(""))))
    replaced = F.when(F.size(spare) > 0, F.array_join(merged, "")).otherwise(column)
    number = F.coalesce(F.size(F.filter(spare, lambda x: x["new"].isNotNull())), F.lit(0))
    return docs.withColumns({text: replaced, count: number.cast("long")}).drop(spare)
