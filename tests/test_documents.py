"""Documents on hand-built rows: prior-request and e-prescription rules, sinks."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from carefold.operators import incremental as inc
from carefold.plans import documents
from carefold.sources import documents as sink
from carefold.sources.workspace import run_folder

T0 = dt.datetime(2021, 5, 1, 10, 0, 0)
DEC = "decimal(18,4)"

REQ = "PriorRequestId long, FileId long, ClientId long, AuthorizationID string, SenderId string, ReceiverId string, CreatedOn timestamp_ntz"
LINE = f"PriorRequestId long, ActivityCode string, ActivityReference string, ActivityType string, ActivityNetAmt {DEC}, Quantity {DEC}, Clinician string"
DIAG = "RequestId long, Source string, DiagnosisCode string, DiagnosisType string"
CLIENT = "ClientId long, ClientName string, ClientTypeName string"
DECISION = (f"PriorAuthorizationId long, AuthorizationID string, FileId long, SenderId string, ReceiverId string, EndDate timestamp_ntz, "
            f"ActivityCode string, ActivityReference string, ActivityNetAmt {DEC}, ActivityListAmt {DEC}, ActivityPaymentAmt {DEC}, "
            f"ActivityPatientShareAmt {DEC}, DenialCode string")


# --------------------------------------------------------------------------- #
# e-prescriptions
# --------------------------------------------------------------------------- #

ERX_REQ = "RXId long, ID string, SenderId string, ReceiverId string, DispositionFlag string, Type string, PayerID string, Clinician string, ClientId long, TransactionDate timestamp_ntz"
ERX_ACT = (f"ErxId long, ActivityId long, ActivityCode string, ActivityReference string, eRxAuthorizationId long, AuthorizationID string, "
           f"StartDate timestamp_ntz, AuthDenialCode string, Result string, eRxAuthorizationActivityId long, Quantity {DEC}, Net {DEC}, "
           f"List {DEC}, PatientShare {DEC}, PaymentAmount {DEC}, DenialCode string")
CLIN = ("ClinicianID string, CliniD string, CliniName string, CliniGender string, CliniFacilityName string, CliniFacilityID string, "
        "CliniFacilityLocation string, CliniStatus string, CliniActiveFrom timestamp_ntz, CliniActiveTo timestamp_ntz, CliniMajorDept string, "
        "CliniMajorCat string, CliniMajorSpecial string, CliniCountry string, CliniLang string, CliniLicenseTypeKey int, "
        "CreatedDateTime timestamp_ntz, LastEditDateTime timestamp_ntz")
FAC = ("Pkey long, ProviderID string, FacilityName string, FacilityLicenseTypeKey int, FacilityID string, FacilityPhone string, "
       "FacilityEmail string, FacilityCategory string, FacilitySpecialization string, FacilityRegion string, FacilityAddress string, "
       "ProviderName string, LicenseSource string, CityName string, AreaName string, CreatedDateTime timestamp_ntz, LastEditDateTime timestamp_ntz")
DRUG = f"DrugKey long, DrugCode string, TradeName string, Form string, GranularUnit {DEC}, UnitPrice {DEC}, LastEditedDatetime timestamp_ntz"
RANGES = "Pkey long, RangeStart string, RangeEnd string, ICDCodeRange string, ICDMajorSubCategory string, DocSpeciality1 string, DocSpeciality2 string, DocSpeciality3 string"
LOOKUP = "Pkey long, Lookup string, Code string, Name string, Detail string, RefKey long, UpdatedAt timestamp_ntz"


def activity(erx_id, act_id, key, denial="MNEC", code="D1"):
    return (erx_id, act_id, code, f"ref{act_id}", 1, "AUTH", T0, denial, "Approved", key, D("2"), D("8"), D("9"), D("1"), D("7"), None)


# --------------------------------------------------------------------------- #
# Sinks
# --------------------------------------------------------------------------- #


def test_append_index_duplicates_replays(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    index = f"{run_folder(spark, 'append-test')}/index"
    assert sink.append_documents(df, index) == 2
    sink.append_documents(df, index)
    out = sink.read_append_index(spark, index, df.schema).collect()
    assert len(out) == 4 and len({r.doc_id for r in out}) == 4


def test_upsert_index_latest_wins_and_replay_is_harmless(spark):
    schema = "rx long, id string, v string"
    index = f"{run_folder(spark, 'upsert-test')}/index"
    b1 = spark.createDataFrame([(1, "X", "a"), (2, "X", "b"), (3, None, "c")], schema)
    b2 = spark.createDataFrame([(4, "X", "d"), (5, "Y", "e")], schema)
    for batch_id, batch in ((1, b1), (2, b2), (1, b1)):
        sink.upsert_documents(batch, index, "id", "rx", batch_id)
    out = sorted(tuple(r) for r in sink.read_upsert_index(spark, index, b1.schema, "id").collect())
    assert out == [(4, "X", "d"), (5, "Y", "e")]


def test_json_export_keeps_nulls_and_microseconds(spark):
    df = spark.createDataFrame(
        [(1, None, dt.datetime(2021, 1, 2, 3, 4, 5, 123456), [(1, None)])],
        "RXId long, name string, at timestamp_ntz, kids array<struct<a:int,b:string>>",
    )
    path = f"{run_folder(spark, 'json-test')}/out"
    sink.export_json_lines(df, path)
    (row,) = sink.read_json_lines(spark, path, "RXId").collect()
    doc = json.loads(row.json)
    assert row.RXId == 1 and doc["name"] is None and doc["at"] == "2021-01-02T03:04:05.123456"
    assert doc["kids"] == [{"a": 1, "b": None}]


def test_offsets_of_document_feeds_commit_after_writes(spark, sf0001):
    folder = run_folder(spark, "feed-test")
    result, written = documents.prior_request_document_feed(spark, sf0001, folder)
    again, none = documents.prior_request_document_feed(spark, sf0001, folder)
    assert result.rows > 0 and written > 0 and (again.rows, none) == (0, 0)
    assert inc.read_offset(spark, documents.prior_request_document_job(folder).offsets).mark == result.mark


def test_append_index_returns_the_rows_written(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/erx_requests.parquet")
    index = f"{run_folder(spark, 'append-round-trip')}/index"
    sink.append_documents(rows, index)
    back = sink.read_append_index(spark, index, rows.schema).drop("doc_id")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_compacted_index_reads_the_same_and_ignores_replays(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "id string, rx long, v string")
    batches = [rows(("a", 1, "old"), ("b", 2, "b")), rows(("a", 3, "new")), rows(("c", 4, None))]
    for number, batch in enumerate(batches, 1):
        sink.upsert_documents(batch, scratch, "id", "rx", number)
    read = lambda: sorted(map(tuple, sink.read_upsert_index(spark, scratch, batches[0].schema, "id").collect()))
    before = read()
    assert before == [("a", 3, "new"), ("b", 2, "b"), ("c", 4, None)]
    assert sink.compact_index(spark, scratch, batches[0].schema, "id") == 3 and read() == before
    assert sink.compact_index(spark, scratch, batches[0].schema, "id") is None
    assert sink.upsert_documents(batches[0], scratch, "id", "rx", 1) == 0 and read() == before
    sink.upsert_documents(rows(("a", 5, "newest")), scratch, "id", "rx", 4)
    assert read()[0] == ("a", 5, "newest") and len(read()) == 3
