"""Audits and work on stored warehouses: against reference SQL, and small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairside import daily_load
from chairside.plans import audit, identity, loads, stored
from chairside.sources.extracts import ClinicSource
from chairside.sources.warehouse import Warehouse
from chairside.testing import compare_with_sql

CASES = {
    "compact_visit_copies": (audit.compact_visit_copies, audit.COMPACT_VISIT_COPIES_SQL),
    "revenue_restatement": (audit.revenue_restatement, audit.REVENUE_RESTATEMENT_SQL),
    "fact_visits_corrections": (audit.fact_visits_corrections, audit.FACT_VISITS_CORRECTIONS_SQL),
    "detail_as_of": (audit.detail_as_of, audit.DETAIL_AS_OF_SQL),
    "dentist_roster_history": (audit.dentist_roster_history, audit.DENTIST_ROSTER_HISTORY_SQL),
    "merge_patients": (identity.merge_patients, identity.MERGE_PATIENTS_SQL),
    "open_warehouse": (stored.open_warehouse, stored.OPEN_WAREHOUSE_SQL),
    "create_warehouse_tables": (stored.create_warehouse_tables, stored.CREATE_WAREHOUSE_TABLES_SQL),
    "daily_load_command": (stored.daily_load_command, stored.DAILY_LOAD_COMMAND_SQL),
    "erase_patients": (stored.erase_patients, stored.ERASE_PATIENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    ok, msg = compare_with_sql(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)
    assert ok, msg


def march(day):
    return dt.date(2025, 3, day)


def test_returning_visit_starts_a_new_run_and_a_moved_one_is_restated(spark):
    def copy(day, cost, visited=1):
        return (1, 5, 2, cost, "Cash", "Saturday", march(visited), march(day))

    columns = "visit_id long, patient_id long, dentist_id int, cost int, payment_method string, visit_day string, visit_date date, extracted_on date"
    copies = spark.createDataFrame([copy(2, 10), copy(2, 10), copy(3, 10), copy(5, 10), copy(6, None), copy(7, None, 4)], columns)
    states = audit.visit_states(copies, march(7))
    runs = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.cost) for r in states.collect())
    assert runs == [(2, 4, 10), (5, 6, 10), (6, 7, None), (7, None, None)]
    audit.assert_same_copies(audit.rebuilt_copies(states, march(7)), copies.distinct())
    with pytest.raises(ValueError, match="rebuilt copies differ"):
        audit.assert_same_copies(audit.rebuilt_copies(states.where("valid_from < '2025-03-06'"), march(7)), copies.distinct())
    moves = {(r.extracted_on.day, r.visit_date.day): tuple(r)[2:] for r in audit.restated_revenue(copies).collect()}
    assert moves[4, 1] == (10, 0, -10, 0, 0) and moves[5, 1] == (0, 10, 0, 0, 10) and moves[6, 1] == (10, 0, 0, -10, 0)
    assert moves[7, 4] == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("dates", [["--load_date", "2025-03-31"], ["--load_date", "2025-02-30", "--data_date", "2025-02-01"], ["--load_date", "20250331", "--data_date", "2025-03-10"]])
def test_command_refuses_bad_dates_before_writing(small_dir, tmp_path, dates):
    with pytest.raises(SystemExit):
        daily_load.main(["--source", small_dir, "--warehouse", str(tmp_path / "wh"), *dates])
    assert not (tmp_path / "wh").exists()


def test_erased_people_are_in_no_stored_file(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    loads.backfill(ClinicSource(spark, small_dir), wh, "2025-03-10", "2025-03-12")
    leaver = loads.staged(wh, "patients").orderBy("patient_id").first()
    gone, address = spark.createDataFrame([(leaver.patient_id,)], "patient_id long"), leaver.address
    before = loads.raw(wh, "patients").count()
    for _ in range(2):
        assert stored.erase_personal_data(wh, gone) == []
        files = [str(p) for p in tmp_path.rglob("*.parquet") if "patients" in str(p)]
        assert all(spark.read.parquet(f).where(F.col("address") == address).isEmpty() for f in files)
        assert loads.raw(wh, "patients").count() == before
    later = Warehouse(spark, str(tmp_path))
    loads.run_daily(ClinicSource(spark, small_dir), later, "2025-03-13")
    assert stored.erase_personal_data(later, gone)  # folders of the earlier run are named, not removed
