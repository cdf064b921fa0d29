"""Type-2 history: worked cases in both comparison modes, one-pass equals day by day."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chairside.operators.history import history_from_snapshots, history_from_snapshots_sql_nulls, scd2_apply

L1, L2, L3 = dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 4)
SNAP = "patient_id BIGINT, complaint STRING, fullname STRING, load_date DATE"
DIM = "patient_id BIGINT, complaint STRING, fullname STRING, load_date DATE, end_date DATE, is_active INT"
TRACKED = ["complaint", "fullname"]

# Complaint per key on L1, L2, L3 (None = NULL value, "-" = key absent that day).
CASES = {
    1: ("A", "A", "A"),
    2: ("A", "B", "A"),
    3: ("-", "A", "A"),
    4: ("A", "-", "-"),
    5: (None, None, None),
    6: ("A", None, "B"),
}
EXPECTED_NULL_SAFE = {
    (1, "A", L1, None, 1),
    (2, "A", L1, L2, 0), (2, "B", L2, L3, 0), (2, "A", L3, None, 1),
    (3, "A", L2, None, 1),
    (4, "A", L1, None, 1),
    (5, None, L1, None, 1),
    (6, "A", L1, L2, 0), (6, None, L2, L3, 0), (6, "B", L3, None, 1),
}
EXPECTED_SQL_NULLS = {
    (1, "A", L1, None, 1),
    (2, "A", L1, L2, 0), (2, "B", L2, L3, 0), (2, "A", L3, None, 1),
    (3, "A", L2, None, 1),
    (4, "A", L1, None, 1),
    (5, None, L1, None, 1), (5, None, L2, None, 1), (5, None, L3, None, 1),
    (6, "A", L1, L3, 0), (6, None, L2, None, 1), (6, "B", L3, None, 1),
}


def snapshot_rows(cases):
    rows = []
    for key, values in cases.items():
        for day, v in zip((L1, L2, L3), values):
            if v != "-":
                rows.append((key, v, "Same Name", day))
    return rows


def as_set(df):
    return {(r.patient_id, r.complaint, r.load_date, r.end_date, r.is_active) for r in df.collect()}


def day_by_day(spark, rows, null_safe, days=(L1, L2, L3)):
    dim = spark.createDataFrame([], DIM)
    snaps = spark.createDataFrame(rows, SNAP)
    for d in days:
        dim = scd2_apply(dim, snaps.where(snaps.load_date == d), "patient_id", TRACKED, d, null_safe=null_safe)
        dim = spark.createDataFrame(dim.collect(), DIM)
    return dim


def test_worked_cases_null_safe(spark):
    rows = snapshot_rows(CASES)
    assert as_set(day_by_day(spark, rows, True)) == EXPECTED_NULL_SAFE
    one_pass = history_from_snapshots(spark.createDataFrame(rows, SNAP), "patient_id", TRACKED)
    assert as_set(one_pass) == EXPECTED_NULL_SAFE


def test_worked_cases_sql_nulls(spark):
    rows = snapshot_rows(CASES)
    assert as_set(day_by_day(spark, rows, False)) == EXPECTED_SQL_NULLS
    replay = history_from_snapshots_sql_nulls(spark.createDataFrame(rows, SNAP), "patient_id", TRACKED)
    assert as_set(replay) == EXPECTED_SQL_NULLS


def test_rerun_of_a_day_changes_nothing(spark):
    rows = snapshot_rows(CASES)
    dim = day_by_day(spark, rows, True)
    snaps = spark.createDataFrame(rows, SNAP)
    again = scd2_apply(dim, snaps.where(snaps.load_date == L3), "patient_id", TRACKED, L3)
    assert as_set(again) == EXPECTED_NULL_SAFE


def test_older_load_date_is_rejected(spark):
    rows = snapshot_rows(CASES)
    dim = day_by_day(spark, rows, True)
    snaps = spark.createDataFrame(rows, SNAP)
    with pytest.raises(Exception, match="older than the newest version"):
        scd2_apply(dim, snaps.where(snaps.load_date == L1), "patient_id", TRACKED, L1).collect()


def test_duplicate_key_in_snapshot_is_rejected(spark):
    snaps = spark.createDataFrame([(1, "A", "N", L1), (1, "B", "N", L1)], SNAP)
    with pytest.raises(Exception, match="duplicate"):
        scd2_apply(spark.createDataFrame([], DIM), snaps, "patient_id", TRACKED, L1).collect()
    with pytest.raises(Exception, match="duplicate"):
        history_from_snapshots(snaps, "patient_id", TRACKED).collect()


def test_continuing_stored_history(spark):
    rows = snapshot_rows(CASES)
    first_two = [r for r in rows if r[3] <= L2]
    stored = day_by_day(spark, first_two, True, days=(L1, L2))
    rest = spark.createDataFrame([r for r in rows if r[3] == L3], SNAP)
    assert as_set(history_from_snapshots(rest, "patient_id", TRACKED, current=stored)) == EXPECTED_NULL_SAFE


values = st.sampled_from(["A", "B", None, "-"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(1, 6), st.tuples(values, values, values), min_size=1, max_size=6))
def test_one_pass_equals_day_by_day(spark, cases):
    rows = snapshot_rows(cases)
    if not rows:
        return
    snaps = spark.createDataFrame(rows, SNAP)
    assert as_set(history_from_snapshots(snaps, "patient_id", TRACKED)) == as_set(day_by_day(spark, rows, True))
    assert as_set(history_from_snapshots_sql_nulls(snaps, "patient_id", TRACKED)) == as_set(day_by_day(spark, rows, False))
