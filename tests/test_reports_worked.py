"""Small hand-worked cases of reports and checks; all rows are made up for the tests."""

import datetime as dt

from chairside.plans import quality, reports


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_episodes_end_after_more_than_thirty_days(spark):
    visits = [(1, 7, day(0)), (2, 7, day(30)), (3, 7, day(30)), (4, 7, day(61)), (5, 8, day(5)), (6, None, day(1))]
    got = reports.episodes(spark.createDataFrame(visits, "visit_id long, patient_id long, visit_date date")).collect()
    assert {tuple(r) for r in got} == {
        (1, 7, 1, day(0), 3), (2, 7, 1, day(0), 3), (3, 7, 1, day(0), 3), (4, 7, 2, day(61), 1),
        (5, 8, 1, day(5), 1), (6, None, 1, day(1), 1),
    }


def test_each_broken_rule_of_a_dimension_is_found(spark):
    versions = [
        (1, day(0), day(3), 0), (1, day(3), None, 1),  # sound
        (2, day(0), None, 1), (2, day(2), None, 1),  # two open versions, the first runs into the second
        (3, day(0), day(5), 0), (3, day(3), day(5), 0), (3, day(5), None, 1),  # the first ends too late
        (4, day(0), day(2), 0), (4, day(3), None, 1),  # a day without a version
        (5, day(0), None, 0),  # open but not active
        (6, day(4), day(4), 0),  # closed, and nothing follows
    ]
    dim = spark.createDataFrame(versions, "patient_id long, load_date date, end_date date, is_active int")
    found = {(r["id"], r["rule"]) for r in quality.dimension_violations(dim, "patient_id", "dim_patients").collect()}
    assert found == {(2, "many_open"), (2, "overlap"), (3, "overlap"), (4, "gap"), (5, "bad_flag"), (6, "gap")}
