"""Usual prices of drugs per regulator, kept as daily summaries that add up to any period.

A day's prices of a drug are stored as a quantile sketch of at most a few kilobytes.  The
bands of a quarter, or of any other days, are merged from these, so claims are read
once, however many periods are asked for later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.operators.relational import sized_broadcast
from carefold.sources.parquet import overwrite_parquet
from carefold.sources.tables import read_table
from carefold.sources.workspace import run_folder

DRUG = ["ActivityCode", "LicenseSource"]
LOW, HIGH = 0.05, 0.95

# Values per level of a sketch: ranks are right to about 0.3 percent of the prices, also after merging.
SKETCH_SIZE = 1000


def claim_prices(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """The unit ``Price`` of every claim activity that has one, with its day and regulator.

    A missing quantity is 1; without an amount, or with a quantity of 0 or less, there is
    no price.  Resent copies count once.  The regulator is that of the provider's first
    facility, NULL for an unknown provider.
    """
    regulators = facilities.groupBy(F.col("ProviderID").alias("ProviderId")).agg(F.min_by("LicenseSource", "Pkey").alias("LicenseSource"))
    quantity = F.coalesce("Quantity", F.lit(1)).cast("double")
    priced = claims.where("Net IS NOT NULL AND coalesce(Quantity, 1) > 0").select(
        "ClaimActivityId", "ActivityCode", "ProviderId", F.to_date("TransactionDate").alias("Day"), (F.col("Net").cast("double") / quantity).alias("Price")
    )
    return priced.distinct().join(sized_broadcast(regulators), "ProviderId", "left").select("ClaimActivityId", *DRUG, "Day", "Price")


def daily_summaries(prices: DataFrame) -> DataFrame:
    """One quantile sketch per day, drug and regulator, combined in each task before the shuffle."""
    return prices.groupBy("Day", *DRUG).agg(F.kll_sketch_agg_double("Price", F.lit(SKETCH_SIZE)).alias("Prices"))


def price_bands(summaries: DataFrame, period: Column) -> DataFrame:
    """The low, middle and high price per ``period`` (of ``Day``), drug and regulator, from stored summaries.

    Each is a price that was charged.  For other days than whole periods filter ``summaries`` first.
    Sketches choose at random what they keep, so write the bands before using them twice.
    """
    merged = summaries.groupBy(period.alias("Period"), *DRUG).agg(F.kll_merge_agg_double("Prices", F.lit(SKETCH_SIZE)).alias("_prices"))
    at = {"LowPrice": LOW, "MedianPrice": 0.5, "HighPrice": HIGH}
    return merged.select(
        "Period", *DRUG, F.kll_sketch_get_n_double("_prices").alias("Activities"),
        *[F.kll_sketch_get_quantile_double("_prices", F.lit(share)).alias(name) for name, share in at.items()],
    )


def unusual_prices(prices: DataFrame, bands: DataFrame) -> DataFrame:
    """The ``prices`` below the low or above the high price of their drug and regulator in ``bands`` (one period)."""
    band = sized_broadcast(bands.select(F.col("ActivityCode").alias("_code"), F.col("LicenseSource").alias("_source"), "LowPrice", "HighPrice"))
    same_drug = (F.col("ActivityCode") == F.col("_code")) & F.col("LicenseSource").eqNullSafe(F.col("_source"))
    return prices.join(band, same_drug).where("Price < LowPrice OR Price > HighPrice").drop("_code", "_source")


def store_drug_prices(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the daily summaries and the unusually priced claims to ``folder``; return the bands per quarter and of all time."""
    prices = claim_prices(read_table(spark, root, "claim_activities"), read_table(spark, root, "facility_master"))
    overwrite_parquet(daily_summaries(prices), f"{folder}/daily_prices")
    summaries = spark.read.parquet(f"{folder}/daily_prices")
    quarter = F.concat(F.date_format("Day", "yyyy"), F.lit("-Q"), F.quarter("Day"))
    overwrite_parquet(price_bands(summaries, quarter).unionByName(price_bands(summaries, F.lit("all"))), f"{folder}/price_bands")
    bands = spark.read.parquet(f"{folder}/price_bands")
    overwrite_parquet(unusual_prices(prices, bands.where("Period = 'all'")), f"{folder}/unusual_prices")
    return bands


def drug_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Price bands of all drugs, from summaries stored in a new folder."""
    return store_drug_prices(spark, root, run_folder(spark, "drug_prices"))
