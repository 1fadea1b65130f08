"""Master-data profiles: one nested row per clinician, payer and provider.

The master tables here are the shared star-schema tables standing in for
the master lists:

* clinicians are suppliers, with their nation as speciality; a line item
  links a supplier to a provider (its part) and a language (its order);
* payers are nations, typed by their region, with their suppliers as
  benefits;
* providers are suppliers with their part types as specialities, counted
  only when the supplier belongs to a group (a known nation);
* policies are orders, with the customer's nation as currency and line
  items (with their parts) as covered benefits.

Profiles are rebuilt in full on each run (``full_refresh``); the policy
detail rows are synced incrementally by order key and merged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.operators.incremental import (
    SyncJob,
    SyncResult,
    full_refresh,
    read_target,
    run_independent,
    summary_frame,
    sync_table,
    tracking_type,
)
from carefold.operators.nesting import distinct_set, struct_of
from carefold.operators.relational import sized_broadcast
from carefold.sources.tables import read_table
from carefold.sources.workspace import run_folder


def build_clinician_profiles(supplier: DataFrame, nation: DataFrame, lineitem: DataFrame, part: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per clinician with its distinct providers and languages (all joins inner)."""
    clinicians = supplier.select("s_suppkey", "s_name", "s_nationkey", "s_acctbal").join(
        sized_broadcast(nation.select(F.col("n_nationkey").alias("s_nationkey"), "n_name")), "s_nationkey", "inner"
    )
    links = (
        lineitem.select("l_suppkey", "l_partkey", "l_orderkey")
        .join(part.select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_brand", "p_type"), "l_partkey", "inner")
        .join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderpriority", "o_orderstatus"), "l_orderkey", "inner")
    )
    return (
        links.join(clinicians, F.col("l_suppkey") == F.col("s_suppkey"), "inner")
        .groupBy("s_suppkey", "s_name", "s_nationkey", "s_acctbal", "n_name")
        .agg(
            distinct_set(struct_of(["p_name", "p_brand", "p_type"])).alias("ProviderDetails"),
            distinct_set(struct_of(["o_orderpriority", "o_orderstatus"])).alias("LanguageDetails"),
        )
    )


CLINICIAN_PROFILES_SQL = """
SELECT s.s_suppkey, s.s_name, s.s_nationkey, s.s_acctbal, n.n_name,
       list(DISTINCT {'p_name': p.p_name, 'p_brand': p.p_brand, 'p_type': p.p_type}) AS ProviderDetails,
       list(DISTINCT {'o_orderpriority': o.o_orderpriority, 'o_orderstatus': o.o_orderstatus}) AS LanguageDetails
FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey
JOIN lineitem l ON l.l_suppkey = s.s_suppkey
JOIN part p ON p.p_partkey = l.l_partkey
JOIN orders o ON o.o_orderkey = l.l_orderkey
GROUP BY s.s_suppkey, s.s_name, s.s_nationkey, s.s_acctbal, n.n_name
"""


def build_payer_profiles(nation: DataFrame, region: DataFrame, supplier: DataFrame) -> DataFrame:
    """One row per payer with its type and distinct benefits (all joins inner)."""
    payers = nation.select("n_nationkey", "n_name", "n_regionkey").join(
        sized_broadcast(region.select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("PayerType"))),
        "n_regionkey",
        "inner",
    )
    benefits = supplier.select(
        F.col("s_nationkey").alias("n_nationkey"), F.col("s_suppkey").alias("PkeyBenefit"), F.col("s_name").alias("BenefitCode")
    )
    return (
        payers.join(benefits, "n_nationkey", "inner")
        .groupBy("n_nationkey", "n_name", "PayerType")
        .agg(distinct_set(struct_of(["PkeyBenefit", "BenefitCode"])).alias("BenefitName"))
    )


PAYER_PROFILES_SQL = """
SELECT n.n_nationkey, n.n_name, r.r_name AS PayerType,
       list(DISTINCT {'PkeyBenefit': s.s_suppkey, 'BenefitCode': s.s_name}) AS BenefitName
FROM nation n JOIN region r ON r.r_regionkey = n.n_regionkey
JOIN supplier s ON s.s_nationkey = n.n_nationkey
GROUP BY n.n_nationkey, n.n_name, r.r_name
"""


def build_provider_profiles(supplier: DataFrame, lineitem: DataFrame, part: DataFrame, nation: DataFrame) -> DataFrame:
    """One row per provider in a group with its distinct specialities.

    Group membership only filters (a semi-join): it never multiplies rows
    or adds columns.
    """
    providers = supplier.select("s_suppkey", "s_name", "s_nationkey", "s_acctbal").join(
        nation.select(F.col("n_nationkey").alias("s_nationkey")), "s_nationkey", "left_semi"
    )
    specialities = lineitem.select("l_suppkey", "l_partkey").join(
        part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_type").alias("SpecialityName"), F.col("p_brand").alias("SpecialityCategory")),
        "l_partkey",
        "inner",
    )
    return (
        specialities.join(providers, F.col("l_suppkey") == F.col("s_suppkey"), "inner")
        .groupBy("s_suppkey", "s_name", "s_nationkey", "s_acctbal")
        .agg(distinct_set(struct_of(["SpecialityName", "SpecialityCategory"])).alias("Specialities"))
    )


PROVIDER_PROFILES_SQL = """
SELECT s.s_suppkey, s.s_name, s.s_nationkey, s.s_acctbal,
       list(DISTINCT {'SpecialityName': p.p_type, 'SpecialityCategory': p.p_brand}) AS Specialities
FROM supplier s
JOIN lineitem l ON l.l_suppkey = s.s_suppkey
JOIN part p ON p.p_partkey = l.l_partkey
WHERE EXISTS (SELECT 1 FROM nation n WHERE n.n_nationkey = s.s_nationkey)
GROUP BY s.s_suppkey, s.s_name, s.s_nationkey, s.s_acctbal
"""


def build_policy_details(orders: DataFrame, customer: DataFrame, nation: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One flat row per policy benefit: policy, currency and benefit (all inner)."""
    currency = customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("_nation")).join(
        sized_broadcast(nation.select(F.col("n_nationkey").alias("_nation"), F.col("n_name").alias("CurrencyName"), F.col("n_nationkey").alias("CurrencyNumber"))),
        "_nation",
        "inner",
    )
    benefits = lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_linenumber", F.col("l_partkey").alias("BenefitKey")).join(
        part.select(F.col("p_partkey").alias("BenefitKey"), F.col("p_name").alias("BenefitName"), F.col("p_brand").alias("BenefitCode")),
        "BenefitKey",
        "inner",
    )
    return (
        orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
        .join(currency, "o_custkey", "inner")
        .join(benefits, "o_orderkey", "inner")
        .select(
            "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "CurrencyName", "CurrencyNumber", "l_linenumber",
            "BenefitKey", "BenefitName", "BenefitCode",
        )
    )


POLICY_DETAILS_SQL = """
SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_totalprice, n.n_name AS CurrencyName,
       n.n_nationkey AS CurrencyNumber, l.l_linenumber, l.l_partkey AS BenefitKey, p.p_name AS BenefitName,
       p.p_brand AS BenefitCode
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN lineitem l ON l.l_orderkey = o.o_orderkey
JOIN part p ON p.p_partkey = l.l_partkey
"""


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def clinician_profile_source(spark: SparkSession, root: str) -> DataFrame:
    return build_clinician_profiles(*_tables(spark, root, "supplier", "nation", "lineitem", "part", "orders"))


def payer_profile_source(spark: SparkSession, root: str) -> DataFrame:
    return build_payer_profiles(*_tables(spark, root, "nation", "region", "supplier"))


def provider_profile_source(spark: SparkSession, root: str) -> DataFrame:
    return build_provider_profiles(*_tables(spark, root, "supplier", "lineitem", "part", "nation"))


def policy_details_source(spark: SparkSession, root: str) -> DataFrame:
    return build_policy_details(*_tables(spark, root, "orders", "customer", "nation", "lineitem", "part"))


def refresh_profile(spark: SparkSession, frame: DataFrame, name: str, tracking: str, folder: str) -> tuple:
    """Rebuild one profile into ``folder`` and return (result, job)."""
    job = SyncJob(name=name, tracking=tracking, target=f"{folder}/profiles/{name}", offsets=f"{folder}/offsets/{name}", mode="replace")
    return full_refresh(spark, frame, job), job


def _refreshed_profile(spark: SparkSession, root: str, label: str, build, tracking: str) -> DataFrame:
    folder = run_folder(spark, label)
    frame = build(spark, root)
    tracking_type(frame.schema, tracking)
    _, job = refresh_profile(spark, frame, label, tracking, folder)
    return read_target(spark, job, frame.schema)


def clinician_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the clinician profiles in full and return the stored copy."""
    return _refreshed_profile(spark, root, "clinician_profile", clinician_profile_source, "s_suppkey")


def payer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the payer profiles in full (tracked by the nation key) and return the copy."""
    return _refreshed_profile(spark, root, "payer_profile", payer_profile_source, "n_nationkey")


def provider_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the provider profiles in full; the tracking column is checked before the read."""
    return _refreshed_profile(spark, root, "provider_profile", provider_profile_source, "s_suppkey")


def policy_details(spark: SparkSession, root: str) -> DataFrame:
    """First sync of the policy benefit rows by order key, merged into the stored copy."""
    folder = run_folder(spark, "policy_details")
    frame = policy_details_source(spark, root)
    job = SyncJob(
        name="policy_details", tracking="o_orderkey", target=f"{folder}/profiles/policy_details",
        offsets=f"{folder}/offsets/policy_details", mode="merge", key=("o_orderkey",),
    )
    sync_table(spark, frame, job)
    return read_target(spark, job, frame.schema)


# Master tables copied by their first column, as a key offset.
MASTER_COPIES = ("region", "nation", "customer", "supplier", "part")
# Nested profiles rebuilt in full, with the key their mark records.
MASTER_PROFILES = (
    ("clinician_profile", clinician_profile_source, "s_suppkey"),
    ("payer_profile", payer_profile_source, "n_nationkey"),
    ("provider_profile", provider_profile_source, "s_suppkey"),
)


def run_master_data_sync(spark: SparkSession, root: str, folder: str, parallelism: int = 4) -> DataFrame:
    """One daily pass of the master jobs; one summary row (job, rows, mark_key) each.

    Copies and the policy rows are synced by key (merged); the profiles are
    rebuilt in full.  The jobs are independent and run several at once;
    each commits its own offset after its data, and a failing job is
    reported with NULL figures without stopping the others.
    """

    def copy(name: str) -> SyncResult:
        source = read_table(spark, root, name)
        key = source.columns[0]
        job = SyncJob(name=name, tracking=key, target=f"{folder}/profiles/{name}", offsets=f"{folder}/offsets/{name}",
                      mode="merge", key=(key,), dedupe=True)
        return sync_table(spark, source, job)

    def profile(name: str, build, tracking: str) -> SyncResult:
        return refresh_profile(spark, build(spark, root), name, tracking, folder)[0]

    def policies() -> SyncResult:
        job = SyncJob(name="policy_details", tracking="o_orderkey", target=f"{folder}/profiles/policy_details",
                      offsets=f"{folder}/offsets/policy_details", mode="merge", key=("o_orderkey",))
        return sync_table(spark, policy_details_source(spark, root), job)

    tasks = [(name, None, partial(copy, name)) for name in MASTER_COPIES]
    tasks += [(name, tracking, partial(profile, name, build, tracking)) for name, build, tracking in MASTER_PROFILES]
    tasks.append(("policy_details", "o_orderkey", policies))
    return summary_frame(spark, run_independent(spark, tasks, parallelism)).select("job", "rows", "mark_key")


def master_data_sync(spark: SparkSession, root: str) -> DataFrame:
    """A first daily master-data run from empty state."""
    return run_master_data_sync(spark, root, run_folder(spark, "master_data_sync"))


MASTER_DATA_SYNC_SQL = (
    """
SELECT 'region' AS job, count(r_regionkey) AS rows, max(r_regionkey) AS mark_key FROM region
UNION ALL SELECT 'nation', count(n_nationkey), max(n_nationkey) FROM nation
UNION ALL SELECT 'customer', count(c_custkey), max(c_custkey) FROM customer
UNION ALL SELECT 'supplier', count(s_suppkey), max(s_suppkey) FROM supplier
UNION ALL SELECT 'part', count(p_partkey), max(p_partkey) FROM part
UNION ALL SELECT 'clinician_profile', count(*), max(s_suppkey) FROM ("""
    + CLINICIAN_PROFILES_SQL
    + """)
UNION ALL SELECT 'payer_profile', count(*), max(n_nationkey) FROM ("""
    + PAYER_PROFILES_SQL
    + """)
UNION ALL SELECT 'provider_profile', count(*), max(s_suppkey) FROM ("""
    + PROVIDER_PROFILES_SQL
    + """)
UNION ALL SELECT 'policy_details', count(*), max(o_orderkey) FROM ("""
    + POLICY_DETAILS_SQL
    + """)
"""
)
