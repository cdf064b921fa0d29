"""The stored warehouse tables: written by day, read where they lie, and unchanged by a second run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairside.operators.incremental import append_unseen, append_unseen_per_key
from chairside.plans import clinic, feeds, loads, serving, stored, synthetic
from chairside.sources.extracts import ClinicSource
from chairside.sources.warehouse import Warehouse
from chairside.testing import compare_with_sql

RUNS = {
    "dim_dentists": lambda src, wh: loads.publish_dimension(src, wh, "dim_dentists"),
    "dim_patients": lambda src, wh: loads.publish_dimension(src, wh, "dim_patients"),
    "fact_visits": loads.publish_facts,
    "fact_visits_lookback": lambda src, wh: loads.publish_facts(src, wh, 3),
    "dim_visit_details": loads.publish_details,
    "fed_visits": feeds.store_visit_feed,
    "master_dentists": feeds.store_master_dentists,
}


@pytest.mark.parametrize("name", sorted(RUNS))
def test_second_run_on_one_warehouse_changes_nothing(spark, small_dir, scratch, name):
    src, wh = ClinicSource(spark, small_dir), Warehouse(spark, scratch)
    first = sorted(map(str, RUNS[name](src, wh).collect()))
    assert first and sorted(map(str, RUNS[name](src, Warehouse(spark, scratch)).collect())) == first


def test_daily_load_writes_no_old_versions_and_moves_no_stored_details(spark, small_dir, scratch):
    src, wh = ClinicSource(spark, small_dir), Warehouse(spark, scratch)
    loads.backfill(src, wh, "2025-03-02", "2025-03-30")
    before = set(wh.live_days("dwh", "dim_patients"))
    loads.run_daily(src, wh, "2025-03-31")
    new, = set(wh.live_days("dwh", "dim_patients")) - before
    written = spark.read.parquet(new)
    assert {r[0] for r in written.select(loads.CLOSED_ON).distinct().collect()} <= {dt.date(2025, 3, 31), loads.OPEN}
    assert written.count() < loads.dwh(wh, "dim_patients").count()

    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
    try:
        plan = loads.new_details(wh, dt.date(2025, 3, 31))._jdf.queryExecution().sparkPlan().toString()
        executed = loads.new_details(wh, dt.date(2025, 3, 31))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert plan.count("Scan parquet") == 3
    assert executed.count("Exchange") == 1 and executed.count("Bucketed: true") == 2


def test_unseen_per_key_agrees_with_the_plain_join(spark):
    schema = "id long, a string, b int"
    stored = spark.createDataFrame([(1, "x", 1), (1, None, 1), (2, None, None), (3, "z", 0)], schema)
    batch = spark.createDataFrame([(1, "x", 1), (1, "x", None), (1, None, 1), (2, None, None), (2, "y", None), (4, "x", 1)], schema)
    plain = append_unseen(batch, stored, ["id", "a", "b"])
    assert sorted(map(str, append_unseen_per_key(batch, stored, "id", ["id", "a", "b"]).collect())) == sorted(map(str, plain.collect()))
    assert plain.count() == 3


def test_tables_with_other_buckets_are_still_read(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(20).select("id", F.lit(dt.date(2025, 3, 2)).alias("load_date"))
    wh.append("dwh", "t", rows, "id")
    wh.append("dwh", "t", rows)
    assert wh.in_buckets("dwh", "t", "id long, load_date date", "id").count() == 40


def test_tables_are_created_once(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    assert len(stored.create_tables(wh)) == 8 and stored.create_tables(wh) == []
    session = spark.newSession()
    stored.open_tables(session, wh.root)
    described = stored.describe_columns(session).collect()
    assert len(described) == 58 and {(r["row_count"], r["null_count"]) for r in described} == {(0, 0)}
    loads.run_daily(ClinicSource(spark, small_dir), wh, "2025-03-10")
    before = {t: loads.dwh(wh, t).count() for t in loads.WAREHOUSE_TABLES}
    assert stored.create_tables(wh) == [] and {t: loads.dwh(wh, t).count() for t in before} == before and before["dim_patients"]


def test_one_read_of_the_log_finds_every_table(spark, small_dir, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    assert wh.live_tables() == {} and len(stored.create_tables(wh)) == 8
    for day in ("2025-03-10", "2025-03-11", "2025-03-11"):
        loads.run_daily(ClinicSource(spark, small_dir), wh, day)
    live = wh.live_tables()
    assert len(live) == 12 and live == {key: wh.live_days(*key) for key in live}

    reads, read_log = [], Warehouse._read_log
    monkeypatch.setattr(Warehouse, "_read_log", lambda self: reads.append(self) or read_log(self))
    assert stored.create_tables(wh) == [] and len(reads) == 1
    session = spark.newSession()
    stored.open_tables(session, scratch)
    assert len(reads) == 3, "once for the tables stored by day, once for those written whole"
    assert session.table("raw.visits").count() == loads.raw(wh, "visits").count() > 0


def test_seeding_keeps_stored_dentists(spark, small_dir, scratch):
    src, wh = ClinicSource(spark, small_dir), Warehouse(spark, scratch)
    master = feeds.store_master_dentists(src, wh)
    changed = master.withColumn("shift", F.lit("Night")).where("dentist_id < 5")
    wh.publish("source", "dentists", changed)
    again = feeds.store_master_dentists(src, wh)
    assert again.count() == master.count() and again.where("shift = 'Night'").count() == again.where("dentist_id < 5").count() > 0


def test_made_up_details_fit_visits_without_any(spark, small_dir):
    made, again = (synthetic.synth_details(spark, small_dir).collect() for _ in range(2))
    assert made and sorted(map(str, made)) == sorted(map(str, again))
    ids = [r["visit_id"] for r in made]
    src = ClinicSource(spark, small_dir)
    known = {r[0] for r in src.current("visit_details").select("visit_id").collect()}
    assert len(ids) == len(set(ids)) and not known & set(ids)
    assert {r["follow_up_required"] for r in made} <= {0, 1}
    pairs = {tuple(r) for r in src.current("visit_details").select("diagnose", "treatment").distinct().collect()}
    assert {(r["diagnose"], r["treatment"]) for r in made} <= pairs


def test_analyst_sql_reads_every_layer_with_bound_values(spark, small_dir):
    text = """SELECT f.dentist_id, count(*) AS visits, (SELECT count(*) FROM staging_dentists) AS dentists
              FROM fact_visits f JOIN raw_visits r ON r.visit_id = f.visit_id AND r.load_date = f.load_date
              WHERE f.load_date >= :since GROUP BY f.dentist_id"""
    found = serving.warehouse_sql(spark, small_dir, text, {"since": dt.date(2025, 3, 10)})
    ok, msg = compare_with_sql(found, small_dir, f"""
        SELECT dentist_id, count(*) AS visits,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM dentist_extracts WHERE extracted_on = DATE '2025-03-31')) AS dentists
        FROM ({clinic.FACT_VISITS_SQL}) WHERE load_date >= DATE '2025-03-10' GROUP BY dentist_id""")
    assert ok, msg
