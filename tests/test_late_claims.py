"""Late claims: borders of the allowed delay, and the same result in one run or several."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carefold.sources.tables import read_table
from carefold.streaming import late_claims
from tests.oracle import compare

T = dt.datetime(2021, 3, 20, 12)


def test_status_at_the_borders(spark, monkeypatch):
    monkeypatch.setattr(late_claims, "BLOCK", 3)
    days = dt.timedelta(days=1)
    times = [T, T, T - 14 * days, T - 14 * days - dt.timedelta(microseconds=1), None, T - days, T + days, T]
    rows = [(10 * i, t, "x") for i, t in enumerate(times)]
    claims = spark.createDataFrame([*rows, rows[2]], "ClaimActivityId long, TransactionDate timestamp_ntz, Net string")
    found = {r.ClaimActivityId // 10: (r.Mark, r.Status) for r in late_claims.with_lateness(claims).collect()}
    assert found == {
        0: (None, "on time"), 1: (T, "on time"), 2: (T, "late"), 3: (T, "expired"), 4: (T, "on time"), 5: (T, "late"), 6: (T, "on time"),
        7: (T + days, "late"),
    }
    assert late_claims.with_lateness(claims.limit(0)).count() == 0
    later = late_claims.with_lateness(claims.where("ClaimActivityId = 0"), mark=str(T + 20 * days)).first()
    assert (later.Mark, later.Status) == (T + 20 * days, "expired")


def test_feed_equals_sql(spark, sf001):
    assert compare(late_claims.late_claims_feed(spark, sf001), sf001, late_claims.LATE_CLAIMS_SQL) is None


def test_runs_and_replays_change_nothing(spark, sf0001, scratch):
    claims = read_table(spark, sf0001, "claim_activities")
    expected = late_claims.with_lateness(claims)
    first, second = claims.approxQuantile("ClaimActivityId", [0.3, 0.7], 0)
    for bound in (first, second, second, 1e18):
        late_claims.feed_claims(spark, claims.where(F.col("ClaimActivityId") <= bound), scratch)
    late_claims.lateness_batches(spark, scratch)(claims, 2)  # handled before: nothing is written again
    found = late_claims.claims_with_status(spark, claims, scratch)
    assert found.columns == [*claims.columns, "Mark", "Status"]
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert spark.read.parquet(f"{scratch}/accepted").where("Status = 'expired'").isEmpty()
