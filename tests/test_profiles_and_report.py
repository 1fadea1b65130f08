"""Profiles and the report on hand-built rows (worked edge cases)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from carefold.plans import profiles

SUPPLIER = "s_suppkey long, s_name string, s_nationkey int, s_acctbal double"
NATION = "n_nationkey int, n_name string, n_regionkey int"
LINEITEM = "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int"
PART = "p_partkey long, p_name string, p_brand string, p_type string"
ORDERS = "o_orderkey long, o_orderpriority string, o_orderstatus string"


def test_clinician_with_two_languages_and_three_providers(spark):
    supplier = spark.createDataFrame([(1, "s1", 0, 1.0), (2, "s2", 0, 2.0)], SUPPLIER)
    nation = spark.createDataFrame([(0, "N0", 0)], NATION)
    part = spark.createDataFrame([(10, "p10", "B1", "T1"), (11, "p11", "B1", "T1"), (12, "p12", "B2", "T2")], PART)
    orders = spark.createDataFrame([(100, "1-URGENT", "F"), (101, "2-HIGH", "O")], ORDERS)
    # supplier 2 has a line item whose part is unknown: no provider, so no profile
    lineitem = spark.createDataFrame([(100, 10, 1, 1), (100, 11, 1, 2), (101, 12, 1, 1), (101, 12, 1, 1), (100, 99, 2, 3)], LINEITEM)
    out = profiles.build_clinician_profiles(supplier, nation, lineitem, part, orders).collect()
    assert len(out) == 1 and out[0].s_suppkey == 1
    assert len(out[0].ProviderDetails) == 3 and len(out[0].LanguageDetails) == 2


def test_provider_group_membership_filters_without_multiplying(spark):
    supplier = spark.createDataFrame([(1, "s1", 0, 1.0), (2, "s2", 7, 2.0)], SUPPLIER)
    nation = spark.createDataFrame([(0, "N0", 0), (0, "N0 again", 1)], NATION)  # one provider in two groups
    part = spark.createDataFrame([(10, "p10", "B1", "T1")], PART)
    lineitem = spark.createDataFrame([(100, 10, 1, 1), (100, 10, 2, 2)], LINEITEM)
    out = profiles.build_provider_profiles(supplier, lineitem, part, nation).collect()
    assert [(r.s_suppkey, len(r.Specialities)) for r in out] == [(1, 1)]


def test_payer_profile_needs_region_and_benefit(spark):
    nation = spark.createDataFrame([(0, "N0", 0), (1, "N1", 9), (2, "N2", 0)], NATION)
    region = spark.createDataFrame([(0, "AFRICA")], "r_regionkey int, r_name string")
    supplier = spark.createDataFrame([(1, "s1", 0, 1.0), (2, "s2", 0, 1.0), (3, "s3", 1, 1.0)], SUPPLIER)
    out = profiles.build_payer_profiles(nation, region, supplier).collect()
    assert [(r.n_nationkey, r.PayerType, sorted(b.PkeyBenefit for b in r.BenefitName)) for r in out] == [(0, "AFRICA", [1, 2])]


# --------------------------------------------------------------------------- #
# Report
# --------------------------------------------------------------------------- #

VIEW = ("Source string, Date timestamp_ntz, AuthorizationID string, SenderId string, ReceiverId string, ClientId long, "
        "ProviderId string, Clinician string, DiagnosisCode string, DrugCode string, Quantity decimal(18,4)")
DEC = "decimal(18,4)"


def report_inputs(spark, tables):
    drugs = spark.createDataFrame([(1, "D1", "Trade", "Tablet", D("10"), D("4"), None)],
                                  f"DrugKey long, DrugCode string, TradeName string, Form string, GranularUnit {DEC}, UnitPrice {DEC}, LastEditedDatetime timestamp_ntz")
    lookups = spark.createDataFrame(
        [(1, "drug_class", "A1", "Zeta", "g1", 1, None), (2, "drug_class", "B2", "Alpha", "g2", 1, None)],
        "Pkey long, Lookup string, Code string, Name string, Detail string, RefKey long, UpdatedAt timestamp_ntz",
    )
    facilities = spark.read.parquet(f"{tables}/facility_master.parquet").limit(0)
    clinicians = spark.read.parquet(f"{tables}/clinician_master.parquet").limit(0)
    return drugs, lookups, facilities, clinicians
