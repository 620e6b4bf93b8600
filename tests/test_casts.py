"""Lenient casts and CSV field splitting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.functions.casts import lenient_date, lenient_double, lenient_int, rescued_json
from tidecast.functions.csvtext import field_count, split_fields

INTS = [("3.7", 3), ("3.0", 3), ("-2.9", -2), (".5", 0), ("5.", 5), ("+6", 6), (" 4 ", 4), ("x", None), ("7d", None),
        ("1e2", None), ("NaN", None), ("3000000000", None), ("", None), (".", None), ("-", None)]
DATES = [("2020-1-5", dt.date(2020, 1, 5)), ("2020-01-05 10:00:00", dt.date(2020, 1, 5)), ("2020-02-30", None),
         ("05/01/2020", None), ("2020", None), ("2020/01/05", None), (" 2024-02-29 ", dt.date(2024, 2, 29))]
DOUBLES = [("1e2", 100.0), ("n/a", None), ("-10.50", -10.5), ("NaN", None), ("7d", None), (" 2.5 ", 2.5), ("Infinity", None)]


@pytest.mark.parametrize("text,want", INTS)
def test_lenient_int(spark, text, want):
    assert spark.range(1).select(lenient_int(F.lit(text))).first()[0] == want


@pytest.mark.parametrize("text,want", DATES)
def test_lenient_date(spark, text, want):
    assert spark.range(1).select(lenient_date(F.lit(text))).first()[0] == want


@pytest.mark.parametrize("text,want", DOUBLES)
def test_lenient_double(spark, text, want):
    assert spark.range(1).select(lenient_double(F.lit(text))).first()[0] == want


def test_split_respects_quotes(spark):
    line = 'a,"b, with comma",,d'
    row = spark.range(1).select(split_fields(F.lit(line)).alias("f"), field_count(F.lit(line)).alias("n")).first()
    assert row.f == ["a", "b, with comma", "", "d"]
    assert row.n == 4


def test_rescued_json_keys_in_order(spark):
    out = spark.range(1).select(
        rescued_json(F.lit("20x1"), F.lit("2024-02-30"), F.lit("raw,line"), F.lit(True))
    ).first()[0]
    assert out == '{"year":"20x1","date":"2024-02-30","_corrupt_record":"raw,line"}'
    clean = spark.range(1).select(rescued_json(F.lit("2024"), F.lit(None).cast("string"), F.lit("x"), F.lit(False))).first()[0]
    assert clean is None


def test_casts_agree_with_plain_python_on_random_text(spark):
    import math
    import random
    import re

    rng = random.Random(17)
    alphabet = "0123456789+-. eEx:/"
    texts = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)})
    texts += [f"{rng.randint(1990, 2030)}-{rng.randint(0, 13)}-{rng.randint(0, 32)}" for _ in range(300)]
    int_re = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$")
    dec_re = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    date_re = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$")

    def want_int(t):
        s = t.strip(" ")
        if not int_re.match(s):
            return None
        v = math.trunc(float(s))
        return v if -(2**31) <= v < 2**31 else None

    def want_double(t):
        s = t.strip(" ")
        if not dec_re.match(s):
            return None
        v = float(s)
        return v if math.isfinite(v) else None

    def want_date(t):
        m = date_re.match(t.strip(" "))
        if not m:
            return None
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", lenient_int("t").alias("i"), lenient_double("t").alias("d"), lenient_date("t").alias("dt")).collect()
    for r in got:
        assert r.i == want_int(r.t), r.t
        wd = want_double(r.t)
        assert (r.d is None and wd is None) or (r.d is not None and wd is not None and r.d == pytest.approx(wd)), r.t
        assert r.dt == want_date(r.t), r.t


@pytest.mark.parametrize("line,want", [
    ("", [""]), (",", ["", ""]), (",a,,", ["", "a", "", ""]), ('"x, y",z,""', ["x, y", "z", ""]), ('a,"b,c', ["a", "b,c"]), ("ä,\"名, 前\"", ["ä", "名, 前"]),
])
def test_fields_of_a_line(spark, line, want):
    assert spark.range(1).select(split_fields(F.lit(line))).first()[0] == want


def test_long_fields(spark):
    line = "x" * 200_000 + ',"' + "y," * 100_000 + '"'
    assert spark.range(1).select(F.transform(split_fields(F.lit(line)), F.length)).first()[0] == [200_000, 200_000]
