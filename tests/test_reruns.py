"""Loads that are repeated, interrupted or fed odd copies leave the stored tables right."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairside.plans import feeds, loads, models
from chairside.sources.extracts import ClinicSource
from chairside.sources.warehouse import Warehouse


class Stop(Exception):
    pass


def rows(wh):
    return {t: sorted(map(str, loads.dwh(wh, t).collect())) for t in loads.WAREHOUSE_TABLES}


def test_second_business_day_on_one_load_day_keeps_the_first(spark, small_dir, scratch):
    src, wh = ClinicSource(spark, small_dir), Warehouse(spark, scratch)
    loads.run_daily(src, wh, "2025-03-10")
    before = set(rows(wh)["fact_visits"])
    loads.run_daily(src, wh, "2025-03-10", data_date="2025-02-20")
    after = rows(wh)["fact_visits"]
    assert before < set(after) and len(after) == len(set(after))


def test_empty_copy_empties_its_day(spark, scratch):
    wh, days = Warehouse(spark, scratch), [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    frame = spark.createDataFrame([(1, d) for d in days], "id long, load_date date")
    wh.replace_days({("raw", "visits"): frame}, days)
    wh.replace_days({("raw", "visits"): frame.limit(0)}, days[:1])
    assert [r.load_date for r in wh.by_day("raw", "visits", "id long, load_date date").collect()] == days[1:]


@pytest.mark.parametrize("last_event", ["dwh.dim_patients", "dwh.fact_visits"])
def test_stopped_backfill_ends_like_a_clean_one(spark, small_dir, tmp_path, last_event):
    src, span = ClinicSource(spark, small_dir), ("2025-03-10", "2025-03-12")

    def stop(event):
        if event == last_event:
            raise Stop

    clean, broken = (Warehouse(spark, str(tmp_path / n)) for n in ("clean", "broken"))
    loads.backfill(src, clean, *span)
    broken.listener = stop
    with pytest.raises(Stop):
        loads.backfill(src, broken, *span)
    again = Warehouse(spark, str(tmp_path / "broken"))
    loads.backfill(src, again, *span)
    assert rows(again) == rows(clean)


def test_two_patient_batches_get_different_ids(spark, small_dir, scratch):
    src = ClinicSource(spark, small_dir)
    store, initial = feeds.SourceStore(Warehouse(spark, scratch)), src.current("patients").select(*feeds.PATIENT_COLUMNS)
    changes = src.changes().distinct()
    for part in (0, 1, 1):
        table = feeds.apply_patient_batch(store, initial, changes.where(F.col("change_id") % 2 == part), feeds.highest_patient_id(src))
    assert table.count() == table.select("patient_id").distinct().count() > initial.count()


def test_old_visits_count_in_the_forecast(spark):
    day = dt.date(2025, 3, 30)
    visits = spark.createDataFrame([(1, day, 100), (1, day - dt.timedelta(weeks=12), 100)], "dentist_id int, visit_date date, cost int")
    both = models.daily_revenue_forecast(visits, day).agg(F.max("basis_visits"), F.max("revenue_forecast")).first()
    assert both[0] == 2 and 0 < both[1] < 100
