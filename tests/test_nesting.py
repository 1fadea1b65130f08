"""Nesting children into arrays and picking one row's fields per group."""

from __future__ import annotations

from carefold.operators.nesting import first_struct, nest_by_type, nest_distinct


def test_nest_by_exact_type(spark):
    rows = [(1, "Principal", "A00"), (1, "Admitting", "B00"), (1, "principal", "C00"), (1, "Secondary ", "D00"),
            (1, None, "E00"), (2, "Secondary", "F00"), (2, "Secondary", "F00")]
    df = spark.createDataFrame(rows, "id int, type string, code string")
    out = {r.id: r for r in nest_by_type(df, ["id"], "type", ["type", "code"], {"Principal": "P", "Secondary": "S"}).collect()}
    assert [tuple(x) for x in out[1].P] == [("Principal", "A00")] and out[1].S == []
    assert out[2].P == [] and [tuple(x) for x in out[2].S] == [("Secondary", "F00")]


def test_nest_distinct_keeps_null_fields(spark):
    rows = [(1, "a", None), (1, "a", None), (1, "a", "x"), (2, None, None)]
    df = spark.createDataFrame(rows, "id int, c string, r string")
    out = {r.id: [tuple(x) for x in r.kids] for r in nest_distinct(df, ["id"], ["c", "r"], "kids").collect()}
    assert out == {1: [("a", None), ("a", "x")], 2: [(None, None)]}


def test_first_struct_takes_one_whole_row(spark):
    rows = [(1, 20, "s2", None), (1, 10, None, "r1"), (1, 10, None, "r1"), (2, 5, "s5", "r5")]
    df = spark.createDataFrame(rows, "claim int, act int, sender string, receiver string")
    out = {r.claim: tuple(r.Header) for r in first_struct(df, ["claim"], ["act"], ["act", "sender", "receiver"], "Header").collect()}
    assert out == {1: (10, None, "r1"), 2: (5, "s5", "r5")}
