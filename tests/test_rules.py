"""Column rules on hand-built rows, including the worked examples of each rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from carefold.functions import rules

DEC = "decimal(18,4)"


def test_approval_and_full_approval(spark):
    rows = [(D("0.3"), D("0.1"), D("0.2")), (D("10"), D("0"), D("10")), (D("10"), D("5"), None), (D("1"), None, D("1"))]
    df = spark.createDataFrame(rows, f"net {DEC}, pay {DEC}, share {DEC}")
    out = df.select(rules.approval_status("pay").alias("s"), rules.fully_approved("net", "pay", "share").alias("f")).collect()
    assert [(r.s, r.f) for r in out] == [("Approved", "Yes"), ("Rejected", "Yes"), ("Approved", "No"), ("Rejected", "No")]


def test_fully_approved_needs_exact_decimals(spark):
    """0.1 + 0.2 = 0.3 holds in decimals; doubles would say No."""
    df = spark.createDataFrame([(D("0.3"), D("0.1"), D("0.2"))], f"net {DEC}, pay {DEC}, share {DEC}")
    assert df.select(rules.fully_approved("net", "pay", "share")).first()[0] == "Yes"
    as_double = df.select(*[F.col(c).cast("double").alias(c) for c in df.columns])
    assert as_double.select(rules.fully_approved("net", "pay", "share")).first()[0] == "No"


def test_units_and_value_by_regulator(spark):
    rows = [
        ("DHA", D("25"), D("10"), D("4")), ("HAAD", D("25"), D("10"), D("4")), ("DOH", D("25"), D("10"), D("4")),
        ("DHA", None, D("10"), D("4")), ("HAAD", None, D("10"), D("4")), (None, None, D("10"), D("4")),
    ]
    df = spark.createDataFrame(rows, f"reg string, q {DEC}, pack {DEC}, price {DEC}")
    out = df.select(
        rules.dispensed_units("reg", "q", "pack").alias("u"), rules.dispensed_value("reg", "q", "pack", "price").alias("v")
    ).collect()
    assert [(r.u, r.v) for r in out] == [(2.5, 12.0), (25.0, 100.0), (25.0, 100.0), (0.1, 4.0), (1.0, 4.0), (None, 4.0)]


def test_zero_pack_and_missing_price(spark):
    rows = [("DHA", D("3"), D("0"), D("4")), ("DHA", D("3"), None, None), ("HAAD", D("2.5"), None, D("2"))]
    df = spark.createDataFrame(rows, f"reg string, q {DEC}, pack {DEC}, price {DEC}")
    out = df.select(
        rules.dispensed_units("reg", "q", "pack").alias("u"), rules.dispensed_value("reg", "q", "pack", "price").alias("v")
    ).collect()
    assert [(r.u, r.v) for r in out] == [(None, None), (3.0, None), (2.5, 6.0)]


def test_pack_ceiling_is_exact_for_tiny_quotients(spark):
    """1.0001 / 10000000 is far below a millionth yet still rounds up to one pack."""
    df = spark.createDataFrame([("DHA", D("1.0001"), D("10000000"), D("1")), ("DHA", D("20"), D("10"), D("1"))],
                               f"reg string, q {DEC}, pack {DEC}, price {DEC}")
    assert [r[0] for r in df.select(rules.dispensed_value("reg", "q", "pack", "price")).collect()] == [1.0, 2.0]


def test_format_timestamp_drops_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 4, 5, 6, 7, 999000),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(rules.format_timestamp("t")).collect()] == ["2020/03/04 05:06:07", None]


def test_format_timestamp_keeps_a_time_that_the_session_zone_skips(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30),)], "t timestamp_ntz")
    assert df.select(rules.format_timestamp("t")).first()[0] == "2021/03/14 02:30:00"


def test_value_keeps_all_decimals(spark):
    df = spark.createDataFrame([("MOH", D("0.0123"), D("1"), D("0.0123"))], f"reg string, q {DEC}, pack {DEC}, price {DEC}")
    assert abs(df.select(rules.dispensed_value("reg", "q", "pack", "price")).first()[0] - 0.00015129) < 1e-12


def test_to_double_and_defaults(spark):
    df = spark.createDataFrame([(D("1.2500"), None), (None, "x")], f"a {DEC}, b string")
    out = df.select(rules.to_double("a").alias("a"), rules.or_default("b", "fallback").alias("b")).collect()
    assert [(r.a, r.b) for r in out] == [(1.25, "fallback"), (None, "x")]
