"""Reviews of authorizations: what was claimed against them, and what payers refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.functions.rules import approval_status, or_default
from carefold.operators.relational import sized_broadcast
from carefold.plans.erx import authorized
from carefold.sources.tables import lookup, read_table

QUANTITY = "decimal(28,4)"


def compare_quantities(claims: DataFrame, activities: DataFrame) -> DataFrame:
    """Per authorization and drug, the quantity authorized and the quantity claimed.

    Only authorizations given to an e-prescription are reviewed.  Both sides are
    stacked and summed together, so their rows never multiply each other.  A resent
    claim activity counts once and a NULL quantity as 1.
    """
    key = ["AuthorizationID", "ActivityCode"]
    quantity = or_default("Quantity", F.lit(1).cast("decimal(18,4)"))
    none = F.lit(0).cast("decimal(18,4)")
    given = authorized(activities).where(F.col("AuthorizationID").isNotNull())
    claimed = claims.select("ClaimActivityId", *key, "Quantity").distinct()
    reviewed = claimed.join(given.select("AuthorizationID").distinct(), "AuthorizationID", "left_semi")
    sides = given.select(*key, quantity.alias("given"), none.alias("claimed")).unionByName(
        reviewed.select(*key, none.alias("given"), quantity.alias("claimed"))
    )
    return sides.groupBy(*key).agg(
        F.sum("given").cast(QUANTITY).alias("AuthorizedQuantity"), F.sum("claimed").cast(QUANTITY).alias("ClaimedQuantity")
    )


def claimed_against_authorized(spark: SparkSession, root: str) -> DataFrame:
    """Claimed and authorized quantities of the stored claims and e-prescriptions."""
    return compare_quantities(read_table(spark, root, "claim_activities"), read_table(spark, root, "erx_activities"))


CLAIMED_AGAINST_AUTHORIZED_SQL = """
WITH given AS (
  SELECT AuthorizationID, ActivityCode, sum(coalesce(Quantity, 1)) AS q FROM erx_activities
  WHERE eRxAuthorizationActivityId IS NOT NULL AND AuthorizationID IS NOT NULL GROUP BY ALL),
claimed AS (
  SELECT AuthorizationID, ActivityCode, sum(coalesce(Quantity, 1)) AS q
  FROM (SELECT DISTINCT ClaimActivityId, AuthorizationID, ActivityCode, Quantity FROM claim_activities)
  WHERE AuthorizationID IN (SELECT AuthorizationID FROM given) GROUP BY ALL)
SELECT AuthorizationID, ActivityCode, CAST(coalesce(g.q, 0) AS DECIMAL(28,4)) AS AuthorizedQuantity,
       CAST(coalesce(c.q, 0) AS DECIMAL(28,4)) AS ClaimedQuantity
FROM given g FULL JOIN claimed c USING (AuthorizationID, ActivityCode)
"""


def names_by_code(codes: DataFrame, code: str, name: str) -> DataFrame:
    """One name per code: that of the smallest key."""
    named = codes.where(F.col("Code").isNotNull()).groupBy(F.col("Code").alias(code))
    return sized_broadcast(named.agg(F.min_by("Name", "Pkey").alias(name)))


def summarize_denials(decisions: DataFrame, payers: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per payer and denial code, the refused activities, their amount and their share of the payer's decisions.

    Decisions are counted by payer and code first; the payer's total comes from those counts.
    """
    denied = approval_status("ActivityPaymentAmt") == "Rejected"
    counts = decisions.groupBy("SenderId", "DenialCode").agg(
        F.count(F.lit(1)).alias("decided"),
        F.count_if(denied).alias("DeniedActivities"),
        F.sum(F.when(denied, F.col("ActivityNetAmt"))).cast(QUANTITY).alias("DeniedAmount"),
    )
    of_payer = F.sum("decided").over(Window.partitionBy("SenderId"))
    return (
        counts.withColumn("DeniedShare", F.col("DeniedActivities") / of_payer)
        .where(F.col("DeniedActivities") > 0)
        .join(names_by_code(payers, "SenderId", "PayerName"), "SenderId", "left")
        .join(names_by_code(reasons, "DenialCode", "DenialReasonDescription"), "DenialCode", "left")
        .select(
            "SenderId", "DenialCode", "PayerName", "DenialReasonDescription", "DeniedActivities", "DeniedAmount", "DeniedShare"
        )
    )


def payer_denial_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each payer refuses in the stored prior authorizations."""
    decisions = read_table(spark, root, "prior_authorization_activities")
    return summarize_denials(decisions, lookup(spark, root, "payer"), lookup(spark, root, "denial_reason"))


PAYER_DENIAL_SUMMARY_SQL = """
WITH totals AS (SELECT SenderId, count(*) AS n FROM prior_authorization_activities GROUP BY SenderId),
denied AS (
  SELECT SenderId, DenialCode, count(*) AS n, sum(ActivityNetAmt) AS amount FROM prior_authorization_activities
  WHERE coalesce(ActivityPaymentAmt, 0) <= 0 GROUP BY SenderId, DenialCode)
SELECT d.SenderId, d.DenialCode,
       (SELECT arg_min(Name, Pkey) FROM lookup_codes l WHERE l.Lookup = 'payer' AND l.Code = d.SenderId) AS PayerName,
       (SELECT arg_min(Name, Pkey) FROM lookup_codes l WHERE l.Lookup = 'denial_reason' AND l.Code = d.DenialCode)
         AS DenialReasonDescription,
       d.n AS DeniedActivities, CAST(d.amount AS DECIMAL(28,4)) AS DeniedAmount, d.n / t.n AS DeniedShare
FROM denied d JOIN totals t USING (SenderId)
"""
