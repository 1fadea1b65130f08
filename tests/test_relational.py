"""Joins and set operations on hand-built rows, checked against brute force."""

from __future__ import annotations

from itertools import product

from carefold.operators.relational import anti_join_keep_nulls, keep_codes, priority_union, range_join, union_distinct


def test_range_join_text_bounds(spark):
    ranges = spark.createDataFrame([(1, "A00", "A09")], "Pkey long, RangeStart string, RangeEnd string")
    codes = spark.createDataFrame([("A00",), ("A09",), ("A09.1",), (None,), ("a05",), (" A05",)], "code string")
    got = sorted(r.code for r in range_join(codes, "code", ranges).collect())
    assert got == ["A00", "A09"]


def test_range_join_equals_brute_force(spark):
    """Overlapping, multi-letter and odd ranges against odd codes, every pair checked."""
    ranges = [
        (1, "A00", "A09"), (2, "A00", "B99"), (3, "B20", "B20"), (4, "C00", "Z99"), (5, "", "A"),
        (6, "Z", "é"), (7, "M10", "M05"),
    ]
    codes = ["A00", "A5", "B20", "B20.1", "C", "Z99", "Z999", "é1", "", " A00", "a00", None, "A00", "M07", "م"]
    rdf = spark.createDataFrame(ranges, "Pkey long, RangeStart string, RangeEnd string")
    cdf = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "id int, code string")
    got = sorted((r.id, r.Pkey) for r in range_join(cdf, "code", rdf).collect())
    expected = sorted(
        (i, p)
        for (i, c), (p, s, e) in product(enumerate(codes), ranges)
        if c is not None and s.encode() <= c.encode() <= e.encode()
    )
    assert got == expected


def test_anti_join_keeps_null_keys_and_repeats(spark):
    df = spark.createDataFrame([(1, "X"), (2, "Y"), (3, None), (3, None), (4, "Z"), (4, "Z")], "id int, auth string")
    other = spark.createDataFrame([("X",), (None,), ("X",)], "auth string")
    got = sorted((r.id, r.auth) for r in anti_join_keep_nulls(df, other, "auth").collect())
    assert got == [(2, "Y"), (3, None), (3, None), (4, "Z"), (4, "Z")]


def test_priority_union_prefers_best_source(spark):
    cols = "src string, auth string, v int"
    erx = spark.createDataFrame([("eRx", "X", 1)], cols)
    prior = spark.createDataFrame([("PR", "X", 2), ("PR", "Y", 3)], cols)
    claims = spark.createDataFrame([("CL", "X", 4), ("CL", "Y", 5), ("CL", None, 6), ("CL", None, 6), ("CL", "W", 7)], cols)
    got = sorted((tuple(r) for r in priority_union([erx, prior, claims], "auth").collect()), key=repr)
    assert got == sorted([("CL", None, 6), ("CL", "W", 7), ("PR", "Y", 3), ("eRx", "X", 1)], key=repr)


def test_union_distinct_by_position(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    b = spark.createDataFrame([("x", 1)], "b string, a int").select("a", "b")
    c = spark.createDataFrame([(2, None), (2, None)], "p int, q string")
    assert sorted(tuple(r) for r in union_distinct([a, b, c]).collect()) == [(1, "x"), (2, None)]


def test_keep_codes_list_or_frame(spark):
    df = spark.createDataFrame([("A",), ("A ",), ("a",), (None,), ("B",), ("A",)], "code string")
    codes = spark.createDataFrame([("A",), ("A",), (None,)], "c string")
    assert sorted(r.code for r in keep_codes(df, "code", codes).collect()) == ["A", "A"]
    assert sorted(r.code for r in keep_codes(df, "code", ["B", "A", "B"]).collect()) == ["A", "A", "B"]


def test_left_join_skipping_nulls_equals_left_join(spark):
    from carefold.operators.relational import left_join_skipping_nulls

    left = spark.createDataFrame(
        [(1, "a", "x"), (2, None, "x"), (3, "a", None), (4, None, None), (5, "b", "y"), (5, "b", "y")], "id int, k1 string, k2 string"
    )
    right = spark.createDataFrame([("a", "x", 10), ("a", "x", 11), (None, None, 12), ("b", "y", None)], "k1 string, k2 string, v int")
    got = sorted((tuple(r) for r in left_join_skipping_nulls(left, right, ["k1", "k2"]).select("id", "k1", "k2", "v").collect()), key=repr)
    plain = sorted((tuple(r) for r in left.join(right, ["k1", "k2"], "left").select("id", "k1", "k2", "v").collect()), key=repr)
    assert got == plain


def test_null_keys_are_dealt_over_all_partitions_in_one_scan(spark):
    from pyspark.sql import functions as F

    from carefold.operators.relational import left_join_skipping_nulls

    rows = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id")).alias("k"))
    other = spark.range(0, 4000, 8).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    keep = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {c: spark.conf.get(c) for c in keep}
    try:
        spark.conf.set(keep[0], "-1")
        spark.conf.set(keep[1], "false")
        for joined, n in ((left_join_skipping_nulls(rows, other, ["k"]), 4000), (anti_join_keep_nulls(rows, other, "k"), 3500)):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
            assert plan.count("Range (") == 2 and "Union" not in plan
            assert sum(sizes) == n and max(sizes) < 2 * n / int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)


def test_broadcasts_are_bounded_by_bytes(spark):
    """A few wide rows count for more than many narrow ones."""
    from carefold.operators.relational import sized_broadcast

    wide = spark.range(4).selectExpr("id", "repeat('x', 100000) AS text", "array(repeat('y', 100000)) AS texts")
    assert sized_broadcast(wide, 700_000) is wide and sized_broadcast(wide, 900_000) is not wide
    assert sized_broadcast(spark.range(10_000), 700_000)._jdf.queryExecution().toString().count("broadcast") > 0


def test_precedence_from_keys_alone(spark):
    """The keys may come from elsewhere; the views are then read for their rows only."""
    rows = lambda *r: spark.createDataFrame(list(r), "auth string, v int")
    frames = [rows(("a", 1), (None, 1)), rows(("a", 2), ("b", 2), (None, 2)), rows(("a", 3), ("b", 3), ("c", 3), (None, 3))]
    keys = [rows(("a", 0), ("a", 0)).select("auth"), rows(("b", 0), ("a", 0), (None, 0)).select("auth")]
    expected = sorted([("a", 1), (None, 1), ("b", 2), (None, 2), ("c", 3), (None, 3)], key=repr)
    for given in (None, keys):
        assert sorted(map(tuple, priority_union(frames, "auth", keys=given).collect()), key=repr) == expected
