"""Claims over time: the request behind a claim, and courses of treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.sources.tables import read_table

MATCH = ["Source", "RequestId", "RequestedOn", "RequestAuthorizationID"]


def drug_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every drug or service asked for in an e-prescription or prior request, with its client and time."""
    erx = read_table(spark, root, "erx_requests").select(
        "ClientId", F.lit("eRx").alias("Source"), F.col("RXId").alias("RequestId"), F.col("TransactionDate").alias("RequestedOn"),
        F.col("ID").alias("RequestAuthorizationID"),
    )
    prior = read_table(spark, root, "prior_requests").select(
        "ClientId", F.lit("PriorRequest").alias("Source"), F.col("PriorRequestId").alias("RequestId"), F.col("CreatedOn").alias("RequestedOn"),
        F.col("AuthorizationID").alias("RequestAuthorizationID"),
    )
    erx_lines = read_table(spark, root, "erx_activities").select(F.col("ErxId").alias("RequestId"), "ActivityCode").distinct()
    prior_lines = read_table(spark, root, "prior_request_activities").select(F.col("PriorRequestId").alias("RequestId"), "ActivityCode").distinct()
    return erx.join(erx_lines, "RequestId").unionByName(prior.join(prior_lines, "RequestId"))


def latest_request_before(claims: DataFrame, requests: DataFrame) -> DataFrame:
    """Each claim with the latest request of the same client and code strictly before it.

    Claims and requests of a client and code are put in one order of time, in which every
    claim takes the last request passed, so no claim meets all requests.  Months are
    ordered on their own, each beginning with the last request of the months before, so
    a client or code with very many rows is dealt over tasks.  Of requests at one
    time e-prescriptions count as later, then larger ids.  Claims without a match,
    a client or a time keep NULLs.
    """
    key = ["ClientId", "ActivityCode"]
    request = F.struct("RequestedOn", (F.col("Source") == "eRx").alias("_erx"), "RequestId", "Source", "RequestAuthorizationID")
    asked = requests.where("ClientId IS NOT NULL AND RequestedOn IS NOT NULL").select(*key, F.col("RequestedOn").alias("_at"), request.alias("_request"))
    can_match = F.col("ClientId").isNotNull() & F.col("TransactionDate").isNotNull()
    claimed = claims.where(can_match).select(*key, F.col("TransactionDate").alias("_at"), "ClaimActivityId")
    events = asked.unionByName(claimed, allowMissingColumns=True).withColumn("_month", F.date_trunc("month", "_at").cast("date"))

    months = events.groupBy(*key, "_month").agg(F.max("_request").alias("_last"))
    before = Window.partitionBy(*key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(*key, "_month", F.last("_last", ignorenulls=True).over(before).alias("_request")).where("_request IS NOT NULL")
    carried = carried.withColumn("_at", F.col("_request.RequestedOn"))

    # At one time claims come first, so that a request counts for later claims only.
    order = [F.col("_at"), F.col("_request").isNotNull(), F.col("_request")]
    passed = Window.partitionBy(*key, "_month").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = events.unionByName(carried, allowMissingColumns=True).withColumn("_request", F.last("_request", ignorenulls=True).over(passed))
    found = matched.where("ClaimActivityId IS NOT NULL").select("ClaimActivityId", *[F.col(f"_request.{c}").alias(c) for c in MATCH])
    return found.unionByName(claims.where(~can_match).select("ClaimActivityId"), allowMissingColumns=True)


def match_unauthorized_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim activities without an authorization id, each with the request it may stem from; resent copies count once."""
    claims = read_table(spark, root, "claim_activities").where("AuthorizationID IS NULL")
    return latest_request_before(
        claims.select("ClaimActivityId", "ClientId", "ActivityCode", "TransactionDate").distinct(), drug_requests(spark, root)
    )


MATCH_UNAUTHORIZED_CLAIMS_SQL = """
WITH requests AS (
  SELECT DISTINCT r.ClientId, a.ActivityCode, r.TransactionDate AS t, 1 AS erx, r.RXId AS id, r.ID AS auth
  FROM erx_requests r JOIN erx_activities a ON a.ErxId = r.RXId
  UNION ALL
  SELECT DISTINCT p.ClientId, l.ActivityCode, p.CreatedOn, 0, p.PriorRequestId, p.AuthorizationID
  FROM prior_requests p JOIN prior_request_activities l USING (PriorRequestId)),
claims AS (
  SELECT DISTINCT ClaimActivityId, ClientId, ActivityCode, TransactionDate FROM claim_activities WHERE AuthorizationID IS NULL)
SELECT c.ClaimActivityId, CASE r.erx WHEN 1 THEN 'eRx' WHEN 0 THEN 'PriorRequest' END AS Source,
       r.id AS RequestId, r.t AS RequestedOn, r.auth AS RequestAuthorizationID
FROM claims c LEFT JOIN requests r ON r.ClientId = c.ClientId AND r.ActivityCode = c.ActivityCode AND r.t < c.TransactionDate
QUALIFY row_number() OVER (PARTITION BY c.ClaimActivityId ORDER BY r.t DESC NULLS LAST, r.erx DESC, r.id DESC) = 1
"""


def episodes(claims: DataFrame, longest_gap_days: int = 60) -> DataFrame:
    """Courses of treatment: a client's claims for a drug, parted where none follows within the gap.

    Claims of one day are summed first (a day never has a gap in it), so a client or
    drug with very many claims is no more than a row per day when its days are put in order.
    """
    key = ["ClientId", "ActivityCode"]
    days = claims.where("TransactionDate IS NOT NULL").groupBy(*key, F.to_date("TransactionDate").alias("_day")).agg(
        F.min("TransactionDate").alias("_from"), F.max("TransactionDate").alias("_to"),
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("Quantity", F.lit(1).cast("decimal(18,4)"))).alias("_quantity"),
    )
    in_order = Window.partitionBy(*key).orderBy("_day")
    lapsed = F.col("_from") > F.lag("_to").over(in_order) + F.expr(f"INTERVAL '{int(longest_gap_days)}' DAY")
    begun = days.withColumn("_new", F.coalesce(lapsed, F.lit(True)).cast("int"))
    numbered = begun.withColumn("_episode", F.sum("_new").over(in_order))
    return numbered.groupBy(*key, "_episode").agg(
        F.min("_from").alias("EpisodeStart"), F.max("_to").alias("EpisodeEnd"), F.sum("_n").alias("Activities"),
        F.sum("_quantity").cast("decimal(28,4)").alias("Quantity"),
    ).select("ClientId", F.col("ActivityCode").alias("DrugCode"), "EpisodeStart", "EpisodeEnd", "Activities", "Quantity")


def treatment_episodes(spark: SparkSession, root: str) -> DataFrame:
    """The episodes of all clients with the drugs of the drug list; resent claim activities count once."""
    drugs = read_table(spark, root, "drug_master").select(F.col("DrugCode").alias("ActivityCode"))
    claims = read_table(spark, root, "claim_activities").where("ClientId IS NOT NULL")
    columns = ["ClaimActivityId", "ClientId", "ActivityCode", "Quantity", "TransactionDate"]
    return episodes(claims.select(*columns).join(drugs, "ActivityCode", "left_semi").distinct())


TREATMENT_EPISODES_SQL = """
WITH c AS (
  SELECT DISTINCT ClaimActivityId, ClientId, ActivityCode, Quantity, TransactionDate AS t FROM claim_activities
  WHERE ClientId IS NOT NULL AND ActivityCode IN (SELECT DrugCode FROM drug_master)),
begun AS (
  SELECT *, t > lag(t) OVER (PARTITION BY ClientId, ActivityCode ORDER BY t, ClaimActivityId) + INTERVAL 60 DAY AS lapsed FROM c),
numbered AS (
  SELECT *, sum(CAST(coalesce(lapsed, false) AS INT)) OVER (PARTITION BY ClientId, ActivityCode ORDER BY t, ClaimActivityId) AS e FROM begun)
SELECT ClientId, ActivityCode AS DrugCode, min(t) AS EpisodeStart, max(t) AS EpisodeEnd, count(*) AS Activities,
       CAST(sum(coalesce(Quantity, 1)) AS DECIMAL(28,4)) AS Quantity
FROM numbered GROUP BY ClientId, ActivityCode, e
"""
