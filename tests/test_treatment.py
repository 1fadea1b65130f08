"""Claims over time on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carefold.plans.treatment import episodes, latest_request_before

DAY = dt.timedelta(days=1)
T = dt.datetime(2021, 3, 1, 12)


def test_claims_take_the_latest_earlier_request(spark):
    requests = spark.createDataFrame(
        [
            (1, "eRx", 10, T - 400 * DAY, "old", "d1"),
            (1, "PriorRequest", 11, T - DAY, "tie", "d1"),
            (1, "eRx", 5, T - DAY, None, "d1"),
            (1, "eRx", 4, T - DAY, "smaller id", "d1"),
            (1, "eRx", 12, T, "same time", "d1"),
            (1, "eRx", 13, T + DAY, "later", "d1"),
            (1, "eRx", 14, None, "no time", "d1"),
            (None, "eRx", 15, T - DAY, "no client", "d1"),
        ],
        "ClientId long, Source string, RequestId long, RequestedOn timestamp_ntz, RequestAuthorizationID string, ActivityCode string",
    )
    claims = spark.createDataFrame(
        [
            (100, 1, "d1", T),
            (101, 1, "d1", T - 30 * DAY),  # its request lies many months back
            (102, 1, "d1", T - 400 * DAY),
            (103, 1, "d2", T),
            (104, None, "d1", T),
            (105, 1, "d1", None),
            (106, 1, "d1", T + 300 * DAY),
            (107, 1, "D1", T),
        ],
        "ClaimActivityId long, ClientId long, ActivityCode string, TransactionDate timestamp_ntz",
    )
    found = {r.ClaimActivityId: (r.Source, r.RequestId, r.RequestAuthorizationID) for r in latest_request_before(claims, requests).collect()}
    none = (None, None, None)
    assert found == {
        100: ("eRx", 5, None), 101: ("eRx", 10, "old"), 102: none, 103: none, 104: none, 105: none, 106: ("eRx", 13, "later"), 107: none,
    }
    assert latest_request_before(claims.limit(0), requests).count() == 0
    assert latest_request_before(claims, requests.limit(0)).where("RequestId IS NULL").count() == 8


def test_an_episode_ends_where_no_claim_follows_within_the_gap(spark):
    times = [T, T, T + 60 * DAY, T + 120 * DAY + dt.timedelta(microseconds=1), T + 121 * DAY]
    rows = [(1, "d1", q, t) for q, t in zip((Decimal("0.5"), None, Decimal(2), Decimal(3), Decimal(4)), times)]
    rows += [(1, "d2", Decimal(1), T), (2, "d1", Decimal(1), T), (2, "d1", Decimal(1), None)]
    claims = spark.createDataFrame(rows, "ClientId long, ActivityCode string, Quantity decimal(18,4), TransactionDate timestamp_ntz")
    found = {(r.ClientId, r.DrugCode, r.EpisodeStart, r.EpisodeEnd, r.Activities, float(r.Quantity)) for r in episodes(claims.repartition(3)).collect()}
    assert found == {
        (1, "d1", times[0], times[2], 3, 3.5), (1, "d1", times[3], times[4], 2, 7.0), (1, "d2", T, T, 1, 1.0), (2, "d1", T, T, 1, 1.0),
    }
    assert episodes(claims.where("ClientId = 1 AND ActivityCode = 'd1'"), longest_gap_days=61).count() == 1
