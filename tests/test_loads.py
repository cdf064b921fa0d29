"""Daily load, backfill, restart after a stop, and refusals."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from chairside.plans import clinic, loads
from chairside.sources.extracts import ClinicSource
from chairside.sources.warehouse import Warehouse

def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


DAYS = [dt.date(2025, 3, 2) + dt.timedelta(days=i) for i in range(30)]


def tables(wh):
    return {t: sorted(repr(tuple(r)) for r in loads.dwh(wh, t).collect()) for t in clinic.WAREHOUSE_TABLES}


def test_daily_then_backfill_equals_whole_span(spark, small_dir, scratch):
    src = ClinicSource(spark, small_dir)
    wh = Warehouse(spark, scratch)
    for d in DAYS[:2]:
        loads.run_daily(src, wh, d)
    loads.backfill(src, wh, DAYS[0], DAYS[-1])
    expected = clinic.warehouse_after_loads(src)
    for t in clinic.WAREHOUSE_TABLES:
        got = loads.dwh(wh, t)
        want = expected[t].select(got.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, t
    before = tables(wh)
    stats = {r.table_name: r for r in loads.run_daily(src, wh, DAYS[-1]).collect()}
    assert tables(wh) == before
    assert stats["fact_visits"].rows_total == len(before["fact_visits"])
    again = loads.backfill(src, wh, DAYS[0], DAYS[-1])
    assert again.count() == 4 * len(DAYS)
    assert tables(wh) == before


@pytest.mark.parametrize("stop_after", [2, 9, 11])
def test_restart_after_stop_equals_uninterrupted(spark, small_dir, stop_after, scratch):
    src = ClinicSource(spark, small_dir)
    clean = Warehouse(spark, f"{scratch}/clean")
    loads.backfill(src, clean, DAYS[0], DAYS[3])
    loads.run_daily(src, clean, DAYS[4])
    stopped = Warehouse(spark, f"{scratch}/stopped")
    loads.backfill(src, stopped, DAYS[0], DAYS[3])
    loads.resume_after_stop(src, stopped, DAYS[4], stop_after)
    assert tables(stopped) == tables(clean)
    for name in clinic.SOURCE_NAMES:
        a = sorted(repr(tuple(r)) for r in loads.raw(stopped, name).collect())
        b = sorted(repr(tuple(r)) for r in loads.raw(clean, name).collect())
        assert a == b, name


def test_malformed_date_refused_before_any_write(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError):
        loads.run_daily(ClinicSource(spark, small_dir), wh, "2025-02-30")
    with pytest.raises(ValueError):
        loads.run_daily(ClinicSource(spark, small_dir), wh, "2025-03-05", data_date="yesterday")
    assert wh.loaded_days() == set()
    assert not wh.has("staging", "visits")


def test_backfill_refuses_range_before_newest_load(spark, small_dir, scratch):
    src = ClinicSource(spark, small_dir)
    wh = Warehouse(spark, scratch)
    loads.backfill(src, wh, DAYS[3], DAYS[5])
    with pytest.raises(ValueError, match="before the newest load"):
        loads.backfill(src, wh, DAYS[0], DAYS[8])
    with pytest.raises(ValueError, match="older than the newest load"):
        loads.run_daily(src, wh, DAYS[1])


def test_daily_fact_read_prunes_partitions(spark, small_dir, scratch):
    src = ClinicSource(spark, small_dir)
    wh = Warehouse(spark, scratch)
    loads.backfill(src, wh, DAYS[0], DAYS[2])
    plan = plan_text(loads.raw(wh, "visits").where(F.col("load_date") == F.lit(DAYS[2])))
    assert "PartitionFilters: [isnotnull(load_date" in plan
