"""Column expressions against Python: hex to decimal, whole days, ISO instants,
credential stripping."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tokenflow.functions.columns import iso_instant, strip_credentials, whole_days_between
from tokenflow.functions.hexnum import hex_to_decimal


def test_hex_to_decimal_matches_python_int(spark):
    rng = random.Random(7)
    values = ["4e8", "0x" + "0" * 61 + "4e8", "0", "0x0", "0x", "xyz", "0X4e8", "-1", " 1", "", None]
    values += ["f" * 64, "0x" + "f" * 64, "1" + "0" * 80]
    for bits in (8, 59, 60, 61, 63, 64, 65, 127, 128, 200, 255, 256):
        for _ in range(4):
            n = rng.getrandbits(bits)
            values.append(rng.choice(["", "0x"]) + format(n, rng.choice(["x", "X", "064x"])))
    df = spark.createDataFrame([(v,) for v in values], "h string").select(
        "h", hex_to_decimal(F.col("h")).alias("d")
    )
    for row in df.collect():
        h = row["h"]
        valid = h is not None and h not in ("", "0x") and all(
            c in "0123456789abcdefABCDEF" for c in (h[2:] if h.startswith("0x") else h)
        )
        want = str(int(h[2:] if h.startswith("0x") else h, 16)) if valid else None
        assert row["d"] == want, h


def test_whole_days_truncate(spark):
    base = dt.datetime(2024, 1, 14, 23, tzinfo=dt.timezone.utc)
    pairs = [(base, base + dt.timedelta(hours=2)), (base, base + dt.timedelta(days=3, hours=23)),
             (base, base - dt.timedelta(days=1, hours=1)), (base, None)]
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()]
    assert got == [0, 3, -1, None]


def test_iso_instant(spark):
    texts = ["2024-01-02T03:04:05", "2024-01-02t03:04:05z", "2024-01-02T03:04:05Z", "2024-01-02T03:04:05.123456z",
             "2024-01-02", "2024-13-02T03:04:05", "2024-01-02T03:04:05+02:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_instant(F.col("t")).cast("string")).collect()]
    assert got == ["2024-01-02 03:04:05", "2024-01-02 03:04:05", "2024-01-02 03:04:05", "2024-01-02 03:04:05.123456",
                   None, None, None, None]


def test_strip_credentials(spark):
    # Made-up credentials for the test.
    urls = ["https://h/p?key=abc&page=2", "https://h/p?page=2&apikey=XYZ", "https://h/p?apikey=1",
            "https://h/p?page=1&KEY=s&x=y", "https://h/p?monkey=1"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(strip_credentials(F.col("u"))).collect()]
    assert got == ["https://h/p?page=2", "https://h/p?page=2", "https://h/p",
                   "https://h/p?page=1&x=y", "https://h/p?monkey=1"]


def test_long_hex_carries_are_exact(spark):
    """Limbs close to a multiple of the base, where a rounded quotient would carry one too many."""
    from tokenflow.functions.hexnum import hex_to_decimal

    base = 10**9
    numbers = [0xF8B0A10E46FFFF1234567, 2**256 - 1]
    numbers += [((k * base - 1) << 28 | 0x1234567) for k in (10**8 + 7, 2**40 + 3, 2**90 + 1, 2**200 + 5)]
    numbers += [m * base**n - 1 for n in range(2, 8) for m in (1, 268435455, 999999999)]
    frame = spark.createDataFrame([(f"{n:064x}",) for n in numbers], "h string")
    assert [r[0] for r in frame.select(hex_to_decimal(frame.h)).collect()] == [str(n) for n in numbers]


def test_json_objects_and_bare_credentials(spark):
    from pyspark.sql import functions as F

    from tokenflow.functions.columns import is_json_object, json_doc, strip_credentials

    frame = spark.createDataFrame([("\n\t {\"a\": 1}", "u?key&p=1"), ("[1]", "u?p=1&APIKEY"), ("{", "u?keys=2&key=3#x")], "j string, u string")
    rows = frame.select(is_json_object(F.col("j"), json_doc(F.col("j"))), strip_credentials(F.col("u"))).collect()
    assert [tuple(r) for r in rows] == [(True, "u?p=1"), (False, "u?p=1"), (False, "u?keys=2#x")]
