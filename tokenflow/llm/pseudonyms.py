"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value that passes its validity check (checksum, number ranges, calendar) is
replaced by another valid value of the same format.  Numbers and dates are
permuted by a Feistel network whose rounds are keyed hashes: two halves of the
value take turns in being shifted by a hash of the other half.  The map is one to
one, so equal values stay equal in all documents and different ones stay
different, and nobody without the key can tell which value was meant.

Everything is DataFrame expressions.  A document without any sign of personal data
costs one quick search and is returned as it is.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
YEAR, MONTH, DAY = r"(?:19|20)[0-9]{2}", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12][0-9]|3[01])"

# What each kind of value looks like, in order of precedence.
PATTERNS = {
    "secret": r"(?<=\b(?i:token|secret|password|passwd|api_key|apikey)[ ]{0,2}[=:][ ]{0,2}[\"']?)[0-9A-Za-z_\-]{16,}+",
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)+",
    "ip": rf"(?<![0-9A-Za-z.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "date": rf"(?<![0-9A-Za-z.\-/]){YEAR}([\-/.]){MONTH}\1{DAY}(?:(?=[Tt][0-9])|(?![0-9A-Za-z\-/]))"
    rf"|(?<![0-9A-Za-z.\-/]){DAY}([\-/.]){MONTH}\2{YEAR}(?![0-9A-Za-z\-/])"
    rf"|(?<![0-9A-Za-z.\-/]){MONTH}([\-/.]){DAY}\3{YEAR}(?![0-9A-Za-z\-/])",
    "ssn": r"(?<![0-9A-Za-z\-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z\-])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .\-]?)?\([0-9]{3}\) ?[0-9]{3}[ .\-][0-9]{4}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z+])[2-9][0-9]{2}[ .\-][2-9][0-9]{2}[ .\-][0-9]{4}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z+])\+[1-9][0-9]{0,2}(?:[ .\-]?[0-9]){7,12}(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z\-])[1-9][0-9]{3}(?:[ \-]?[0-9]){8,14}[0-9](?![0-9A-Za-z\-])",
}
# One search for all kinds.  The date layouts refer back to their separator
# by number, so they come first.
ANY = "|".join([PATTERNS["date"], *(p for kind, p in PATTERNS.items() if kind != "date")])

# No value above lacks all of these: an at sign, seven digits or separators in a
# row, or an assigned word of sixteen characters.  Finding none is quick.
SIGN = r"@|[0-9(][0-9 .()\-/]{5,}[0-9]|[=:] {0,2}[\"']?[0-9A-Za-z_\-]{16}"

# 270 * 270 days from this date on, until August 2099, are permuted among themselves.
FIRST_DAY, DAY_SIDE = "1900-01-01", 270
# A date is permuted until its new day is above twelve exactly if the old one is.  Each
# time that fails for at most two dates in three, so so many times are always enough.
DATE_TURNS = 200


def _number(text: Column) -> Column:
    return F.when(text == "", F.lit(0)).otherwise(text).cast("long")


def random_key() -> str:
    """A key that nobody keeps: pseudonyms made with it cannot be undone."""
    return secrets.token_hex(32)


def feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: str) -> Column:
    """Permute the pairs ``(high, low)`` below the given sizes; returns ``struct<high, low>``."""

    def shifted(value: Column, other: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, size, other).cast("binary"), 256)
        return (value + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size) % size

    def turn(pair: Column, number: Column) -> Column:
        return F.when(
            number % 2 == 0,
            F.struct(shifted(pair["high"], pair["low"], number, high_size).alias("high"), pair["low"].alias("low")),
        ).otherwise(
            F.struct(pair["high"].alias("high"), shifted(pair["low"], pair["high"], number, low_size).alias("low"))
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute a string of 2 to 30 digits among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    tens = lambda n: F.pow(F.lit(10), n).cast("long")
    halves = feistel(
        _number(F.substr(digits, F.lit(1), half)),
        _number(F.substr(digits, half + 1, rest)),
        tens(half),
        tens(rest),
        key,
        kind,
    )
    return _joined(halves, half, rest)


def _joined(pair: Column, high_width: Column, low_width: Column) -> Column:
    """Both halves as digits; the pair is computed once."""
    texts = F.transform(
        F.array(pair),
        lambda p: F.concat(
            F.lpad(p["high"].cast("string"), high_width, F.lit("0")),
            F.lpad(p["low"].cast("string"), low_width, F.lit("0")),
        ),
    )
    return texts[0]


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number pass its checksum."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(payload)),
        F.lit(0),
        lambda total, place: total
        + F.when(
            place % 2 == 1,
            F.get(F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substr(payload, -place, F.lit(1)).cast("int")),
        ).otherwise(F.substr(payload, -place, F.lit(1)).cast("int")),
    )
    return ((10 - total % 10) % 10).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """The value with its digits, in order, replaced by the given ones."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(value)),
            lambda at: F.when(
                F.substr(value, at, F.lit(1)).between("0", "9"),
                F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), at))), F.lit(1)),
            ).otherwise(F.substr(value, at, F.lit(1))),
        ),
        "",
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _card(value: Column, key: str) -> Column:
    def replace(digits: Column) -> Column:
        size = F.length(digits)
        payload = F.substr(digits, F.lit(1), size - 1)
        valid = _check_digit(payload) == F.substr(digits, size, F.lit(1))
        changed = _let(
            F.concat(F.substr(digits, F.lit(1), F.lit(1)), _permute_digits(F.substr(digits, F.lit(2), size - 2), key, "card")),
            lambda new: _refill(value, F.concat(new, _check_digit(new))),
        )
        return F.when(valid, changed).otherwise(value)

    return _let(_digits(value), replace)


def _phone(value: Column, key: str) -> Column:
    """Ten-digit numbers keep valid area and exchange codes; others their first three digits."""
    ten = value.rlike(r"^(?:\+?1[ .\-]?)?\(?[2-9][0-9]{2}\)?[ .\-]?[2-9][0-9]{2}[ .\-]?[0-9]{4}$")

    def replace(digits: Column) -> Column:
        prefix = F.when(ten, F.length(digits) - 10).otherwise(F.lit(3))
        own = F.substr(digits, prefix + 1, F.length(digits) - prefix)
        area, line = F.substr(own, F.lit(1), F.lit(3)).cast("long"), F.substr(own, F.lit(4), F.lit(7)).cast("long")
        pair = feistel(area - 200, line - 2_000_000, F.lit(800), F.lit(8_000_000), key, "phone")
        valid = _let(pair, lambda p: ((p["high"] + 200) * 10_000_000 + p["low"] + 2_000_000).cast("string"))
        new = F.when(ten, valid).otherwise(_permute_digits(own, key, "phone"))
        return _refill(value, F.concat(F.substr(digits, F.lit(1), prefix), new))

    return _let(_digits(value), replace)


def _ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area = F.substr(value, F.lit(1), F.lit(3)).cast("long")
    group, serial = F.substr(value, F.lit(5), F.lit(2)).cast("long"), F.substr(value, F.lit(8), F.lit(4)).cast("long")
    pair = feistel(
        area - 1 - (area > 666).cast("long"),
        (group - 1) * 9_999 + serial - 1,
        F.lit(898),
        F.lit(99 * 9_999),
        key,
        "ssn",
    )
    return _let(
        pair,
        lambda p: F.format_string(
            "%03d-%02d-%04d",
            p["high"] + 1 + (p["high"] >= 665).cast("long"),
            F.floor(p["low"] / 9_999) + 1,
            p["low"] % 9_999 + 1,
        ),
    )


def _ip(value: Column, key: str) -> Column:
    def replace(part: Column) -> Column:
        pair = feistel(
            part[0].cast("long") * 256 + part[1].cast("long"),
            part[2].cast("long") * 256 + part[3].cast("long"),
            F.lit(65_536),
            F.lit(65_536),
            key,
            "ip",
        )
        return _let(
            pair,
            lambda p: F.concat_ws(
                ".", F.floor(p["high"] / 256), p["high"] % 256, F.floor(p["low"] / 256), p["low"] % 256
            ),
        )

    return _let(F.split(value, r"\."), replace)


def _date(value: Column, key: str) -> Column:
    """Dates from 1900 to mid 2099; days that no calendar has stay as they are.

    Year first, day first or, if only that gives a date, month first.  Days above
    twelve stay above twelve, so the new date reads in the same layout and equal
    dates stay equal in all layouts.
    """
    parts = F.split(value, r"[\-/.]")
    mark = F.regexp_extract(value, "[^0-9]", 0)
    year_first = F.length(parts[0]) == 4
    month_first = ~year_first & (parts[1].cast("int") > 12)
    padded = F.length(value) == 10
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    month = F.when(month_first, parts[0]).otherwise(parts[1])
    day = F.when(year_first, parts[2]).when(month_first, parts[1]).otherwise(parts[0])
    old = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")).try_cast("date")
    date_of = lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["high"] * DAY_SIDE + p["low"]).cast("int"))

    def replace(days: Column) -> Column:
        late = day.cast("int") > 12
        start = F.struct(F.floor(days / DAY_SIDE).alias("high"), (days % DAY_SIDE).cast("long").alias("low"))
        pair = F.aggregate(
            F.sequence(F.lit(1), F.lit(DATE_TURNS)),
            start,
            lambda p, turn: F.when(
                (turn == 1) | ((F.dayofmonth(date_of(p)) > 12) != late),
                feistel(p["high"], p["low"], F.lit(DAY_SIDE), F.lit(DAY_SIDE), key, "date"),
            ).otherwise(p),
        )

        def write(new: Column) -> Column:
            digits = lambda n: F.when(padded, F.lpad(n.cast("string"), 2, "0")).otherwise(n.cast("string"))
            y, m, d = F.year(new).cast("string"), digits(F.month(new)), digits(F.dayofmonth(new))
            return (
                F.when(year_first, F.concat(y, mark, m, mark, d))
                .when(month_first, F.concat(m, mark, d, mark, y))
                .otherwise(F.concat(d, mark, m, mark, y))
            )

        return F.when(days.between(0, DAY_SIDE * DAY_SIDE - 1), _let(date_of(pair), write)).otherwise(value)

    return _let(F.datediff(old, F.lit(FIRST_DAY).cast("date")), replace)


def _letters(value: Column, key: str, kind: str) -> Column:
    """Replace letters by letters and digits by digits, chosen by a keyed hash of the whole value.

    Used for text without a number range to permute; two values meet by chance only.
    Values made of hexadecimal digits stay so.
    """
    digest = F.concat(*(F.sha2(F.concat(F.lit(f"{key}:{kind}:{n}:"), value).cast("binary"), 512) for n in range(2)))
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def replace(stream: Column) -> Column:
        def change(at: Column) -> Column:
            old = F.substr(value, at, F.lit(1))
            code = F.conv(F.substr(stream, (at - 1) % 127 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            letter = F.char(97 + code % 26)
            return (
                F.when(hexadecimal, F.substr(stream, (at - 1) % 256 + 1, F.lit(1)))
                .when(old.between("0", "9"), (code % 10).cast("string"))
                .when(old.between("a", "z"), letter)
                .when(old.between("A", "Z"), F.upper(letter))
                .otherwise(old)
            )

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), change), "")

    return _let(digest, replace)


def _email(value: Column, key: str) -> Column:
    """All but the top-level domain changes."""
    name = F.regexp_extract(value, r"^(.*)(\.[^.]*)$", 1)
    return F.concat(_letters(name, key, "email"), F.regexp_extract(value, r"^(.*)(\.[^.]*)$", 2))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by the first kind whose whole pattern it fits."""
    fits = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(fits("ip"), _ip(value, key))
        .when(fits("date"), _date(value, key))
        .when(fits("ssn"), _ssn(value, key))
        .when(fits("phone"), _phone(value, key))
        .when(fits("card"), _card(value, key))
        .when(value.rlike("^[0-9A-Za-z_\\-]{16,}$"), _letters(value, key, "secret"))
        .otherwise(value)
    )


def pseudonymize(text: Column, key: str) -> Column:
    """The text with every personal value replaced; null stays null.

    Values that fail their check, such as a card number with a wrong checksum, are
    not personal data and stay.  The same value gets the same pseudonym wherever it
    occurs, also if it is written with other separators.
    """
    between = F.split(text, ANY, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, F.array_append(found, F.lit("")), lambda kept, new: F.concat(kept, new)), "")
    return F.when(text.rlike(SIGN), joined).otherwise(text)
