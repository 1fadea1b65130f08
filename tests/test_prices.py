"""Price bands on hand-built rows and against exact ranks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carefold.plans import prices as p
from carefold.sources.tables import read_table

T = dt.datetime(2020, 3, 31, 23, 59)
CLAIMS = "ClaimActivityId long, ActivityCode string, ProviderId string, Quantity decimal(18,4), Net decimal(18,4), TransactionDate timestamp_ntz"


def test_prices_of_odd_claims(spark):
    rows = [
        (1, "d", "p", Decimal(4), Decimal(10), T),
        (1, "d", "p", Decimal(4), Decimal(10), T),  # resent
        (2, "d", "p", None, Decimal(3), T + dt.timedelta(minutes=1)),
        (3, "d", "p", Decimal(0), Decimal(3), T),
        (4, "d", "p", Decimal(-1), Decimal(3), T),
        (5, "d", "p", Decimal(1), None, T),
        (6, "d", None, Decimal(1), Decimal(7), T),
        (7, "d", "unknown", Decimal(1), Decimal(0), T),
    ]
    facilities = spark.createDataFrame([("p", 2, "late"), ("p", 1, "first"), ("q", 1, None)], "ProviderID string, Pkey long, LicenseSource string")
    prices = p.claim_prices(spark.createDataFrame(rows, CLAIMS), facilities)
    found = sorted((r.ClaimActivityId, r.LicenseSource, r.Day.isoformat(), r.Price) for r in prices.collect())
    assert found == [(1, "first", "2020-03-31", 2.5), (2, "first", "2020-04-01", 3.0), (6, None, "2020-03-31", 7.0), (7, None, "2020-03-31", 0.0)]
    bands = p.price_bands(p.daily_summaries(prices), F.lit("all"))
    assert {(r.LicenseSource, r.Activities, r.LowPrice, r.HighPrice) for r in bands.collect()} == {("first", 2, 2.5, 3.0), (None, 2, 0.0, 7.0)}
    assert p.price_bands(p.daily_summaries(prices.limit(0)), F.lit("all")).count() == 0


def test_merged_days_keep_ranks_and_name_unusual_prices(spark):
    days = spark.range(60_000).select(
        F.col("id").alias("ClaimActivityId"), F.lit("d").alias("ActivityCode"), F.lit(None).cast("string").alias("LicenseSource"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("Day"), (F.col("id") * 7919 % 60_000).cast("double").alias("Price"),
    )
    summaries = p.daily_summaries(days)
    bands = p.price_bands(summaries, F.lit("all"))
    band = bands.first()
    assert band.Activities == 60_000
    for price, share in ((band.LowPrice, 0.05), (band.MedianPrice, 0.5), (band.HighPrice, 0.95)):
        assert abs(price / 60_000 - share) < 0.01
    ten_days = p.price_bands(summaries.where("Day < '2020-01-11'"), F.lit("ten days")).first()
    assert ten_days.Activities == 2000
    unusual = p.unusual_prices(days, spark.createDataFrame([band], bands.schema))
    assert unusual.count() == band.LowPrice + 59_999 - band.HighPrice


def test_stored_bands_agree_with_exact_ranks(spark, sf001, scratch):
    bands = p.store_drug_prices(spark, sf001, scratch)
    prices = p.claim_prices(read_table(spark, sf001, "claim_activities"), read_table(spark, sf001, "facility_master"))
    everything = bands.where("Period = 'all'").withColumnsRenamed({"ActivityCode": "c", "LicenseSource": "s"})
    ranked = prices.join(everything, (F.col("ActivityCode") == F.col("c")) & F.col("LicenseSource").eqNullSafe(F.col("s"))).groupBy("c", "s", "Activities")
    shares = [("LowPrice", 0.05), ("MedianPrice", 0.5), ("HighPrice", 0.95)]
    counts = [F.count_if(F.col("Price") < F.col(n)).alias(f"below_{n}") for n, _ in shares] + [F.count_if(F.col("Price") <= F.col(n)).alias(f"upto_{n}") for n, _ in shares]
    rows = ranked.agg(F.count(F.lit(1)).alias("n"), *counts).collect()
    assert len(rows) == everything.count() > 0
    for r in rows:
        assert r.n == r.Activities
        for name, share in shares:
            assert r[f"below_{name}"] <= (share + 0.01) * r.n and r[f"upto_{name}"] >= (share - 0.01) * r.n
    quarters = bands.where("Period != 'all'")
    assert quarters.agg(F.sum("Activities")).first()[0] == prices.count() and quarters.where("Period NOT RLIKE '^[0-9]{4}-Q[1-4]$'").isEmpty()
    assert spark.read.parquet(f"{scratch}/unusual_prices").where("Price >= LowPrice AND Price <= HighPrice").isEmpty()
