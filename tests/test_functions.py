"""Column expressions on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from chairside.functions import columns as C


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_full_name_keeps_text_and_propagates_null(spark):
    rows = [("Ana ", "Lee"), ("ANA", None), (None, "x")]
    assert one(spark, C.full_name("a", "b"), rows, "a string, b string") == ["Ana  Lee", None, None]


def test_strip_spaces_only_removes_spaces(spark):
    rows = [("08 12 3",), ("+62 812-3",), ("08\t1",), (None,)]
    assert one(spark, C.strip_spaces("p"), rows, "p string") == ["08123", "+62812-3", "08\t1", None]


def test_payment_spellings(spark):
    rows = [(" Transfer",), ("CASH",), ("qr ",), ("Qris",), (None,), ("debit",)]
    assert one(spark, C.canonical_payment("p"), rows, "p string") == ["Transfer", "Cash", "QR", "Other", "Unknown", "Debit"]


def test_district_and_postal_code(spark):
    # Addresses are made up for the test.
    rows = [
        ("Jl. A No. 1, Kec.  Batu Ampar , Kota X, Prov 28123",),
        ("Jl. B No. 123456, Kec. Sawah, Kota 12, Prov 281234 and 55555",),
        ("No district here 12345",),
        ("Kec. Only",),
        (None,),
    ]
    schema = "a string"
    assert one(spark, C.district("a"), rows, schema) == ["Batu Ampar", "Sawah", None, "Only", None]
    assert one(spark, C.postal_code("a"), rows, schema) == ["28123", "55555", None, None, None]


def test_roster_covers(spark):
    monday, friday, sunday = dt.date(2025, 3, 3), dt.date(2025, 3, 7), dt.date(2025, 3, 9)
    rows = [("Mon - Thu", monday), ("Mon - Thu", friday), ("Fri - Sun", sunday), ("Fri - Mon", monday), ("mon - thu", monday), (None, monday)]
    assert one(spark, C.roster_covers("w", "d"), rows, "w string, d date") == [True, False, True, True, None, None]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        got = df.select(C.utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2025, 3, 31)


def test_completed_years_and_bands(spark):
    rows = [(dt.date(2000, 3, 15), dt.date(2018, 3, 14)), (dt.date(2000, 3, 15), dt.date(2018, 3, 15)), (None, dt.date(2020, 1, 1))]
    age = C.completed_years("b", "d")
    assert one(spark, age, rows, "b date, d date") == [17, 18, None]
    assert one(spark, C.age_band(age), rows, "b date, d date") == ["<18", "18-29", "unknown"]


def test_null_safe_and_sql_comparisons(spark):
    rows = [("a", "a"), ("a", None), (None, None), ("a", "b")]
    l, r = [F.col("x")], [F.col("y")]
    assert one(spark, C.same_values(l, r), rows, "x string, y string") == [True, False, True, False]
    assert one(spark, C.strictly_equal(l, r), rows, "x string, y string") == [True, False, False, False]
    assert one(spark, C.conflicting(l, r), rows, "x string, y string") == [False, False, False, True]
