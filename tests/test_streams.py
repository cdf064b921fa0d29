"""Streaming ingest: batching and restarts do not change the final tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from chairside.plans.feeds import APPLY_PATIENT_FEED_SQL, PATIENT_COLUMNS, highest_patient_id
from chairside.sources.extracts import ClinicSource
from chairside.sources.warehouse import Warehouse
from chairside.streaming import feed as S
from chairside.testing import compare_with_sql


class Crash(RuntimeError):
    pass


def test_feed_fact_survives_a_crash_inside_a_batch(spark, small_dir, scratch):
    feed = ClinicSource(spark, small_dir).feed()
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    S.land_feed_by_hour(feed, landing)
    sink = S.EpochSink(table)
    calls = {"n": 0}

    def crashing(batch, epoch_id):
        sink(batch, epoch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            raise Crash("stop after writing this batch, before it is committed")

    stream = S.feed_fact_stream(S.read_stream(spark, landing, "visit_feed", files_per_batch=5))
    q = stream.writeStream.outputMode("update").foreachBatch(crashing).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        q.awaitTermination()
    S.ingest_feed_fact(spark, landing, table, checkpoint, files_per_batch=5)
    ok, msg = compare_with_sql(S.feed_fact_table(spark, table), small_dir, S.FEED_FACT_SQL)
    assert ok, msg


def test_restart_job_matches_single_run(spark, small_dir):
    ok, msg = compare_with_sql(S.stream_feed_restart(spark, small_dir), small_dir, S.FEED_FACT_SQL)
    assert ok, msg


def test_feed_fact_folds_repeats_of_several_batches_without_state(spark, scratch):
    landing, table, checkpoint = f"{scratch}/visit_feed", f"{scratch}/table", f"{scratch}/c"
    # Deliveries made up for this test: (hour, visit, cost, day); the second batch repeats visits earlier, later and changed.
    batches = [
        [(5, 1, 50, 3), (5, 1, 50, 3), (5, 2, None, None), (5, None, 7, 4), (5, 3, 8, 4)],
        [(2, 1, 50, 3), (9, 2, None, None), (2, None, 7, 4), (9, 3, 9, 4), (9, 4, 1, 4)],
    ]
    for batch in batches:
        spark.createDataFrame(batch, "hour INT, visit_id BIGINT, cost INT, day INT").selectExpr(
            "make_timestamp(2025, 3, 10, hour, 0, 0) AS arrived_at", "visit_id", "2L AS patient_id", "CAST(NULL AS INT) AS dentist_id", "cost",
            "'Cash' AS payment_method", "'x' AS visit_day", "make_date(2025, 3, day) AS visit_date",
        ).write.mode("append").parquet(landing)
        S.ingest_feed_fact(spark, landing, table, checkpoint)
        found = S.feed_fact_table(spark, table).selectExpr("visit_id", "cost", "visit_date", "unix_micros(arrived_at) AS at")
        assert rows(found, found.columns) == expected(f"SELECT visit_id, cost, visit_date, epoch_us(arrived_at) FROM ({S.FEED_FACT_SQL})", landing)
    assert Path(f"{checkpoint}/commits").exists() and not Path(f"{checkpoint}/state").exists()


def test_sketch_estimate_within_five_percent(spark, mid_dir):
    est = {r.visit_date: (r.visits, r.patients_est) for r in S.approx_feed_patients_per_day(spark, mid_dir).collect()}
    feed = ClinicSource(spark, mid_dir).feed()
    exact = feed.groupBy("visit_date").agg(F.countDistinct("visit_id").alias("v"), F.countDistinct("patient_id").alias("p")).collect()
    assert len(exact) == len(est)
    for r in exact:
        visits, patients = est[r.visit_date]
        assert visits == r.v
        assert abs(patients - r.p) <= 0.05 * r.p


def parts_of(table, folder, column):
    """Drops ``table`` into ``folder`` in two deliveries, split at the middle of ``column``; yields after each."""
    middle = table.agg(F.expr(f"percentile_approx(unix_micros({column}), 0.5)")).first()[0]
    for early in (True, False):
        table.where((F.unix_micros(column) <= middle) == early).write.mode("append").parquet(folder)
        yield


def expected(sql, folder, **tables):
    """``sql`` over what was delivered to ``folder`` so far."""
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name, path in {**tables, Path(folder).name: f"{folder}/*.parquet"}.items():
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted(map(repr, db.execute(sql).fetchall()))


def rows(df, sql_columns):
    return sorted(repr(tuple(r)) for r in df.select(*sql_columns).collect())


def test_revenue_and_late_visits_are_right_between_deliveries(spark, small_dir, scratch):
    landing = f"{scratch}/visit_feed"
    revenue, late = S.RevenueTable(spark, f"{scratch}/revenue"), f"{scratch}/late"
    late_sql = f"SELECT visit_id, visit_date, days_late FROM ({S.STREAM_LATE_VISITS_SQL})"
    for _ in parts_of(ClinicSource(spark, small_dir).feed(), landing, "arrived_at"):
        feed = S.read_stream(spark, landing, "visit_feed", files_per_batch=1)
        S.run_to_end(S.latest_visit_stream(feed), revenue, f"{scratch}/c1")
        S.run_to_end(S.first_arrival_stream(feed), S.late_visit_sink(late), f"{scratch}/c2")
        assert rows(revenue.read(), ["visit_date", "dentist_id", "visits", "revenue"]) == expected(S.STREAM_DAILY_REVENUE_SQL, landing)
        assert rows(S.late_visits(spark, late), ["visit_id", "visit_date", "days_late"]) == expected(late_sql, landing)
    assert list(Path(f"{scratch}/c1/state").rglob("*.zip")), "state is kept by RocksDB"


def test_a_visit_that_moves_leaves_its_old_day(spark, scratch):
    schema = "arrived_at TIMESTAMP, visit_id BIGINT, patient_id BIGINT, dentist_id INT, cost INT, payment_method STRING, visit_day STRING, visit_date DATE"
    table = S.RevenueTable(spark, f"{scratch}/revenue")
    found = []
    # Deliveries made up for this test: the visit moves to the next day, then an older delivery comes late.
    for hour, day, cost in ((9, "2025-03-03", 50), (11, "2025-03-04", 70), (10, None, 60)):
        row = spark.sql(f"SELECT timestamp'2025-03-04 {hour}:00:00' arrived_at, 1L visit_id, 2L patient_id, 3 dentist_id, {cost} cost, 'Cash' payment_method, 'x' visit_day, CAST({repr(day) if day else 'NULL'} AS DATE) visit_date")
        row.select(*[c.split(" ")[0] for c in schema.split(", ")]).write.mode("append").parquet(f"{scratch}/in")
        S.run_to_end(S.latest_visit_stream(S.read_stream(spark, f"{scratch}/in", "visit_feed")), table, f"{scratch}/c")
        found.append([(str(r.visit_date), r.visits, r.revenue) for r in table.read().collect()])
    assert found == [[("2025-03-03", 1, 50)], [("2025-03-04", 1, 70)], [("2025-03-04", 1, 70)]]


def test_a_batch_stores_the_visits_of_a_day_in_one_file(spark, small_dir, scratch):
    table = S.RevenueTable(spark, f"{scratch}/revenue")
    S.run_to_end(S.latest_visit_stream(S.delivered_stream(spark, small_dir, "visit_feed")), table, f"{scratch}/c")
    days = list(Path(table.visits).glob("_epoch=0/day=*"))
    assert len(days) > 1 and [len(list(day.glob("*.parquet"))) for day in days] == [1] * len(days)


def test_revenue_of_empty_repeated_and_missing_values(spark, scratch):
    landing, table = f"{scratch}/visit_feed", S.RevenueTable(spark, f"{scratch}/revenue")
    # Deliveries made up for this test: (hour, visit, dentist, cost, day); the second batch moves visits between days and to no day.
    batches = [
        [],
        [(1, 1, 7, 50, 3), (1, 1, 7, 50, 3), (1, 2, None, None, 3), (1, 3, None, 20, None), (1, None, 7, 5, 4), (1, 4, 7, 30, 5)],
        [(2, 1, 7, 60, None), (2, 3, None, None, 3), (2, None, None, 6, None), (2, 4, 8, 30, 6), (0, 2, 9, 9, 9)],
    ]
    for batch in batches:
        made = spark.createDataFrame(batch, "hour INT, visit_id BIGINT, dentist_id INT, cost INT, day INT")
        made.selectExpr(
            "make_timestamp(2025, 3, 10, hour, 0, 0) AS arrived_at", "visit_id", "2L AS patient_id", "dentist_id", "cost",
            "'Cash' AS payment_method", "'x' AS visit_day", "make_date(2025, 3, day) AS visit_date",
        ).coalesce(1).write.mode("append").parquet(landing)
        S.run_to_end(S.latest_visit_stream(S.read_stream(spark, landing, "visit_feed")), table, f"{scratch}/c")
        assert rows(table.read(), ["visit_date", "dentist_id", "visits", "revenue"]) == expected(S.STREAM_DAILY_REVENUE_SQL, landing)


def test_patients_are_right_between_deliveries_and_after_a_repeated_batch(spark, small_dir, scratch):
    src, landing = ClinicSource(spark, small_dir), f"{scratch}/patient_changes"
    table = S.PatientTable(Warehouse(spark, f"{scratch}/tables"), src.current("patients").select(*PATIENT_COLUMNS), highest_patient_id(src))
    for _ in parts_of(src.changes(), landing, "changed_at"):
        S.run_to_end(S.read_stream(spark, landing, "patient_changes"), table, f"{scratch}/c", "append")
        wanted = expected(APPLY_PATIENT_FEED_SQL, landing, patient_extracts=f"{small_dir}/patient_extracts.parquet")
        assert rows(table.read(), PATIENT_COLUMNS) == wanted
    again = spark.read.parquet(table.log.path).where("_epoch = 1").drop("_epoch").checkpoint()
    table(again, 1)
    assert rows(table.read(), PATIENT_COLUMNS) == wanted


@pytest.fixture(scope="module")
def tables_in_parts(spark, small_dir, tmp_path_factory):
    """The delivered tables, each stored as a folder of several files."""
    folder = tmp_path_factory.mktemp("delivered")
    for name in ("visit_feed", "patient_changes", "patient_extracts"):
        ClinicSource(spark, small_dir).table(name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_patients_per_day_of_a_feed_in_several_files(spark, small_dir, tables_in_parts):
    columns = ["visit_date", "visits", "patients_est"]
    whole = rows(S.approx_feed_patients_per_day(spark, small_dir), columns)
    assert whole and rows(S.approx_feed_patients_per_day(spark, tables_in_parts), columns) == whole


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (S.stream_patient_upserts, APPLY_PATIENT_FEED_SQL),
        (S.stream_arrival_counts_5min, S.STREAM_ARRIVAL_COUNTS_5MIN_SQL),
        (S.stream_daily_revenue, S.STREAM_DAILY_REVENUE_SQL),
        (S.stream_feed_to_fact, S.FEED_FACT_SQL),
        (S.stream_late_visits, S.STREAM_LATE_VISITS_SQL),
    ],
)
def test_tables_in_several_files_are_streamed_whole(spark, small_dir, tables_in_parts, job, sql):
    ok, msg = compare_with_sql(job(spark, tables_in_parts), small_dir, sql)
    assert ok, msg
