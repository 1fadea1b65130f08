"""Comparing and repairing synced copies, on hand-built rows."""

from __future__ import annotations

from carefold.operators import incremental as inc
from carefold.operators.reconcile import differences, reconcile

COLUMNS = "id long, part string, a string, b string"


def test_each_kind_of_difference(spark):
    source = [(1, "x", "a", "b"), (2, "x", None, "a"), (3, "x", None, None), (4, "x", "A", "b"), (None, "x", "no", "key"), (1, "y", "new", "")]
    copy = [(1, "x", "a", "b"), (2, "x", "a", None), (3, "x", None, None), (4, "x", "a", "b"), (5, "x", "gone", None), (None, "x", "other", "key")]
    source, copy = (spark.createDataFrame(rows, COLUMNS) for rows in (source, copy))
    found = {(r.id, r.part): r.Difference for r in differences(source, copy.select("b", "a", "part", "id"), ["id", "part"]).collect()}
    assert found == {(2, "x"): "changed", (4, "x"): "changed", (5, "x"): "deleted", (1, "y"): "missing"}
    assert differences(source, source, ["id", "part"]).count() == 0
    assert {r.Difference for r in differences(source.limit(0), copy, ["id", "part"]).collect()} == {"deleted"}


def test_repaired_copy_equals_its_source_and_syncs_on(spark, scratch):
    job = inc.SyncJob("t", "id", f"{scratch}/copy", f"{scratch}/offsets", key=("id",))
    rows = lambda ids, text="v": spark.createDataFrame([(i, "x", text, None) for i in ids], COLUMNS)
    read = lambda: sorted(map(tuple, inc.read_target(spark, job, rows([]).schema).collect()))
    assert reconcile(spark, rows([1]), job).count() == 1 and read() == []  # never synced: nothing to repair
    inc.sync_table(spark, rows([1, 2, 5]), job)
    inc.sync_table(spark, rows([1, 2, 5, 6]), job)
    source = rows([2, 3, 6]).unionByName(rows([5], "new"))
    assert {r.id: r.Difference for r in reconcile(spark, source, job).collect()} == {1: "deleted", 3: "missing", 5: "changed"}
    assert read() == sorted(map(tuple, source.collect()))
    assert reconcile(spark, source, job).isEmpty() and inc.read_offset(spark, job.offsets).mark == "6"
    inc.sync_table(spark, source.unionByName(rows([7])), job)
    assert [r[0] for r in read()] == [2, 3, 5, 6, 7]
