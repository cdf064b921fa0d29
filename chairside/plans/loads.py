"""The daily load and the backfill.

One daily load for load day L (business day D = L - 1 by default) does, in order:

1. stage: copy each source table's copy of L, exact repeats removed, into staging;
2. snapshot: conform each staged table and replace partition ``load_date = L`` in raw;
3. dimensions: apply L's dentist and patient snapshots as type-2 history;
4. fact: append L's visits of business day D (and ``lookback_days`` before) not stored yet;
5. details: append L's details of visits now in the fact, when their values are new;
6. record L as loaded.

Every step reads only the state left before L (or the same run's earlier steps) and
replaces its own output whole, so a load stopped after any write can simply be started
again, and a finished load run again changes nothing.

The backfill produces the tables that daily loads of a whole range leave, in one pass per
table over the stored snapshots (see ``chairside.operators.history`` and
``chairside.operators.incremental``), instead of one pass per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.history import history_from_snapshots, scd2_apply
from chairside.operators.incremental import append_unseen, append_unseen_per_key, first_sightings, with_parent
from chairside.plans.clinic import (
    DETAIL_COMPARED,
    DIMENSIONS,
    DWH_SCHEMAS,
    HISTORY_TABLES,
    RAW_SCHEMAS,
    SOURCE_NAMES,
    VISIT_COMPARED,
    WAREHOUSE_TABLES,
    conform,
    fact_candidates,
    snapshots,
)
from chairside.plans.quality import assert_dimension_valid
from chairside.session import new_workspace
from chairside.sources.extracts import (
    FIRST_EXTRACT_DAY,
    LAST_EXTRACT_DAY,
    SCHEMAS,
    SOURCE_TABLES,
    ClinicSource,
    as_date,
    day_range,
)
from chairside.sources.warehouse import Warehouse

STAGING_SCHEMAS = {
    name: SCHEMAS[extract].replace(", extracted_on DATE", "") for name, (extract, _key) in SOURCE_TABLES.items()
}
STATS_SCHEMA = "table_name STRING, rows_added BIGINT, rows_closed BIGINT, rows_total BIGINT"


# -- single steps ------------------------------------------------------------------------

def stage_sources(src: ClinicSource, wh: Warehouse, day: dt.date) -> None:
    """Replace the four staging tables with the source copies of ``day``."""
    wh.publish_many({("staging", name): src.copy(name, day) for name in SOURCE_NAMES}, day)


def staged(wh: Warehouse, name: str) -> DataFrame:
    return wh.read("staging", name, STAGING_SCHEMAS[name])


def snapshot_day(wh: Warehouse, day: dt.date) -> None:
    """Replace snapshot partition ``day`` of every table with its conformed staging copy."""
    wh.replace_days(
        {("raw", n): conform(n, staged(wh, n)).withColumn("load_date", F.lit(day).cast("date")) for n in SOURCE_NAMES}, [day]
    )


def raw(wh: Warehouse, name: str) -> DataFrame:
    return wh.by_day("raw", name, RAW_SCHEMAS[name])


#: Day column of the stored dimensions: the day that closed a version, or ``OPEN``.
CLOSED_ON, OPEN = "closed_on", dt.date(9999, 12, 31)


def dwh(wh: Warehouse, table: str) -> DataFrame:
    return wh.by_day("dwh", table, DWH_SCHEMAS[table], CLOSED_ON if table in HISTORY_TABLES else "load_date")


def versions_since(wh: Warehouse, table: str, day: dt.date) -> DataFrame:
    """The dimension's open versions and those closed on ``day`` or later; older ones are not read."""
    schema = f"{DWH_SCHEMAS[table]}, {CLOSED_ON} DATE"
    return wh.by_day("dwh", table, schema, CLOSED_ON).where(F.col(CLOSED_ON) >= F.lit(day)).drop(CLOSED_ON)


def write_versions(
    wh: Warehouse, versions: dict[str, DataFrame], days: list[dt.date], check: Callable[[str, DataFrame], object] | None = None,
) -> None:
    """Store dimensions: all open versions, and all that ``days`` closed. Versions closed on other days stay as they are."""
    tables = {}
    for table, rows in versions.items():
        columns = [c.split(" ")[0] for c in DWH_SCHEMAS[table].split(", ")]
        tables["dwh", table] = rows.select(*columns, F.coalesce("end_date", F.lit(OPEN)).alias(CLOSED_ON))
    wh.replace_days(tables, [*days, OPEN], CLOSED_ON, check)


def next_dimension(wh: Warehouse, table: str, day: dt.date, null_safe: bool = True) -> DataFrame:
    """The open versions after the load of ``day``, and those it closes."""
    source, key, tracked = DIMENSIONS[table]
    snap = raw(wh, source).where(F.col("load_date") == F.lit(day))
    newer = F.col("load_date") > F.lit(day)
    stored = versions_since(wh, table, day).where(
        F.when(newer, F.raise_error(F.lit(f"load date {day} is older than the newest version"))).otherwise(True)
    )
    return scd2_apply(as_before(stored, day), snap, key, tracked, day, null_safe=null_safe)


def load_dimensions(wh: Warehouse, day: dt.date, null_safe: bool = True, validate: bool = False) -> None:
    """Apply day's snapshots to both history dimensions and publish them in one commit.

    The day is applied to the versions as they stood before it, so running it again gives the same rows.
    With ``validate`` a dimension that breaks its rules is refused before readers can see it.
    """
    tables = {t: next_dimension(wh, t, day, null_safe) for t in HISTORY_TABLES}
    write_versions(wh, tables, [day], check_dimension if validate else None)


def check_dimension(table: str, written: DataFrame) -> None:
    assert_dimension_valid(written, DIMENSIONS[table][1], table)


def as_before(dimension: DataFrame, day: dt.date) -> DataFrame:
    """The dimension as it stood before ``day`` was loaded: later versions gone, versions closed since open again."""
    reopened = F.col("end_date") >= F.lit(day)
    return dimension.where(F.col("load_date") < F.lit(day)).withColumn(
        "is_active", F.when(reopened, 1).otherwise(F.col("is_active")).cast(dimension.schema["is_active"].dataType)
    ).withColumn("end_date", F.when(~reopened, F.col("end_date")))


def load_fact(wh: Warehouse, day: dt.date, data_date: dt.date, lookback_days: int = 0) -> None:
    oldest = data_date - dt.timedelta(days=lookback_days)
    in_window = F.col("visit_date").between(F.lit(oldest), F.lit(data_date))
    cands = raw(wh, "visits").where((F.col("load_date") == F.lit(day)) & in_window)
    # A visit is never loaded before its date, so older load days cannot hold a candidate.
    stored = dwh(wh, "fact_visits").where((F.col("load_date") >= F.lit(oldest)) & in_window)
    wh.append("dwh", "fact_visits", append_unseen(cands, stored, VISIT_COMPARED), "visit_id")


def by_visit(wh: Warehouse, table: str) -> DataFrame:
    """The fact or detail table in the buckets it is stored in."""
    return wh.in_buckets("dwh", table, DWH_SCHEMAS[table], "visit_id")


def new_details(wh: Warehouse, day: dt.date) -> DataFrame:
    """The day's details of visits in the fact whose values are not stored yet; only the day's copy is shuffled."""
    fact = by_visit(wh, "fact_visits").where(F.col("load_date") <= F.lit(day))
    cands = with_parent(raw(wh, "visit_details").where(F.col("load_date") == F.lit(day)), fact, "visit_id")
    return append_unseen_per_key(cands, by_visit(wh, "dim_visit_details"), "visit_id", DETAIL_COMPARED)


def load_details(wh: Warehouse, day: dt.date) -> None:
    wh.append("dwh", "dim_visit_details", new_details(wh, day), "visit_id")


# -- the daily load ------------------------------------------------------------------------

def run_daily(
    src: ClinicSource,
    wh: Warehouse,
    load_date,
    data_date=None,
    lookback_days: int = 0,
    null_safe: bool = True,
    validate: bool = True,
) -> DataFrame:
    """One whole daily load; returns per warehouse table the rows added, closed and held.

    With ``validate`` the new dimensions are checked before they are published (one open version per key,
    versions abut, flags match end dates) and the load fails, unrecorded, on a violation.
    The check is skipped in the NULL-unsafe mode, which keeps several open versions by design.
    """
    day = as_date(load_date)
    business_day = as_date(data_date) if data_date is not None else day - dt.timedelta(days=1)
    if business_day > day:
        raise ValueError(f"data_date {business_day} is after load_date {day}")
    loaded = wh.loaded_days()
    if loaded and day < max(loaded):
        raise ValueError(f"load date {day} is older than the newest load {max(loaded)}")

    stage_sources(src, wh, day)
    snapshot_day(wh, day)
    load_dimensions(wh, day, null_safe=null_safe, validate=validate and null_safe)
    load_fact(wh, day, business_day, lookback_days)
    load_details(wh, day)
    wh.record_loads([day])
    return load_stats(wh, day)


def load_stats(wh: Warehouse, day: dt.date) -> DataFrame:
    """Per warehouse table: rows with load_date = day, rows with end_date = day, all rows."""
    parts = []
    for table in WAREHOUSE_TABLES:
        df = dwh(wh, table)
        closed = F.col("end_date") == F.lit(day) if table in HISTORY_TABLES else F.lit(False)
        parts.append(
            df.agg(
                F.count_if(F.col("load_date") == F.lit(day)).alias("rows_added"),
                F.count_if(closed).alias("rows_closed"),
                F.count(F.lit(1)).alias("rows_total"),
            ).select(F.lit(table).alias("table_name"), "rows_added", "rows_closed", "rows_total")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- backfill -----------------------------------------------------------------------------

def backfill(src: ClinicSource, wh: Warehouse, first=FIRST_EXTRACT_DAY, last=LAST_EXTRACT_DAY, lookback_days: int = 0) -> DataFrame:
    """Bring the warehouse to the state daily loads of ``first`` ... ``last`` in order leave.

    Days already loaded are skipped, so running the same backfill again changes nothing.
    A range with an unloaded day before the newest loaded day is refused, since history
    cannot be inserted before versions that already exist. Returns, per warehouse table
    and day of the range, the rows added and closed on that day.
    """
    first, last = as_date(first), as_date(last)
    if last < first:
        raise ValueError(f"empty range {first} .. {last}")
    days = day_range(first, last)
    loaded = wh.loaded_days()
    todo = [d for d in days if d not in loaded]
    if todo:
        if loaded and todo[0] < max(loaded):
            raise ValueError(f"backfill from {todo[0]} starts before the newest load {max(loaded)}")
        _backfill_days(src, wh, todo[0], todo[-1], lookback_days)
    return backfill_stats(wh, days)


def _backfill_days(src: ClinicSource, wh: Warehouse, first: dt.date, last: dt.date, lookback_days: int) -> None:
    wh.replace_days({("raw", n): snapshots(src, n, first, last) for n in SOURCE_NAMES}, day_range(first, last))
    stage_sources(src, wh, last)

    def in_range(df: DataFrame) -> DataFrame:
        return df.where(F.col("load_date").between(F.lit(first), F.lit(last)))

    store_dimensions(wh, {t: in_range(raw(wh, DIMENSIONS[t][0])) for t in HISTORY_TABLES}, day_range(first, last))
    store_facts(wh, in_range(raw(wh, "visits")), lookback_days)
    store_details(wh, in_range(raw(wh, "visit_details")))
    wh.record_loads(day_range(first, last))


def store_dimensions(wh: Warehouse, snaps: dict[str, DataFrame], days: list[dt.date]) -> None:
    """Apply the snapshots of ``days`` to dimensions, in one pass per table.

    Versions are continued as they stood before the first day, so days that were applied before leave the same rows.
    """
    dims, rewritten = {}, set(days)
    for table, rows in snaps.items():
        _, key, tracked = DIMENSIONS[table]
        dims[table] = history_from_snapshots(rows, key, tracked, current=as_before(versions_since(wh, table, days[0]), days[0]))
        rewritten |= {d for d in wh.stored_days("dwh", table) if days[0] <= d < OPEN}
    write_versions(wh, dims, sorted(rewritten), check_dimension)


def store_facts(wh: Warehouse, snaps: DataFrame, lookback_days: int = 0) -> None:
    """Append the visits that the load days of ``snaps`` offer and that are not stored yet."""
    cands = append_unseen(fact_candidates(snaps, lookback_days), dwh(wh, "fact_visits"), VISIT_COMPARED)
    wh.append("dwh", "fact_visits", first_sightings(cands, VISIT_COMPARED), "visit_id")


def store_details(wh: Warehouse, snaps: DataFrame) -> None:
    """Append the details of stored visits whose values are not stored yet, each from the day its visit was."""
    loaded_from = by_visit(wh, "fact_visits").groupBy("visit_id").agg(F.min("load_date").alias("_fact_from"))
    details = snaps.join(loaded_from, "visit_id").where(F.col("load_date") >= F.col("_fact_from")).drop("_fact_from")
    details = append_unseen_per_key(details, by_visit(wh, "dim_visit_details"), "visit_id", DETAIL_COMPARED)
    added = first_sightings(details, DETAIL_COMPARED, carry=("note",))
    wh.append("dwh", "dim_visit_details", added.select("visit_id", "diagnose", "treatment", "follow_up_required", "note", "load_date"), "visit_id")


def backfill_stats(wh: Warehouse, days: list[dt.date]) -> DataFrame:
    spark = wh.spark
    grid = spark.createDataFrame([(t, d) for t in WAREHOUSE_TABLES for d in days], "table_name STRING, load_date DATE")
    counts = []
    for table in WAREHOUSE_TABLES:
        df = dwh(wh, table)
        added = df.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_added"))
        if table in HISTORY_TABLES:
            closed = df.where(F.col("end_date").isNotNull()).groupBy(F.col("end_date").alias("load_date")).agg(
                F.count(F.lit(1)).alias("rows_closed")
            )
            both = added.join(closed, "load_date", "full_outer")
        else:
            both = added.withColumn("rows_closed", F.lit(0).cast("bigint"))
        counts.append(both.withColumn("table_name", F.lit(table)))
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    out = grid.join(allc, ["table_name", "load_date"], "left")
    return out.select(
        "table_name", "load_date",
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce("rows_closed", F.lit(0)).cast("bigint").alias("rows_closed"),
    )


# -- restarting a stopped load ---------------------------------------------------------------

class LoadStopped(RuntimeError):
    """Raised by ``StopAfterWrites`` to stop a load part-way."""


class StopAfterWrites:
    """Write listener that stops a load after its n-th write (for recovery drills)."""

    def __init__(self, n: int):
        self.n = n
        self.seen: list[str] = []

    def __call__(self, event: str) -> None:
        self.seen.append(event)
        if len(self.seen) == self.n:
            raise LoadStopped(f"stopped after write {self.n} ({event})")


def resume_after_stop(src: ClinicSource, wh: Warehouse, load_date, stop_after: int) -> DataFrame:
    """Run a daily load, stop it after write ``stop_after``, then run it again to the end."""
    listener, wh.listener = wh.listener, StopAfterWrites(stop_after)
    try:
        run_daily(src, wh, load_date)
    except LoadStopped:
        pass
    finally:
        wh.listener = listener
    return run_daily(src, wh, load_date)


# -- jobs over a folder of delivered tables ---------------------------------------------------

def _fresh(spark: SparkSession, purpose: str, listener: Callable[[str], None] | None = None) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, purpose), listener=listener)


def stage_sources_job(spark: SparkSession, source_dir: str, day=LAST_EXTRACT_DAY) -> DataFrame:
    """Stage one day's copies into a new warehouse; row count per staging table."""
    src, wh = ClinicSource(spark, source_dir), _fresh(spark, "stage")
    day = as_date(day)
    stage_sources(src, wh, day)
    parts = [staged(wh, n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in SOURCE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_layer_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write every day's snapshot of one table (one partition per day) and read them back."""
    src, wh = ClinicSource(spark, source_dir), _fresh(spark, f"raw-{name}")
    wh.replace_days({("raw", name): snapshots(src, name)}, day_range(FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY))
    return raw(wh, name)


def whole_span(src: ClinicSource, source: str) -> DataFrame:
    return snapshots(src, source, FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY)


def publish_dimension(src: ClinicSource, wh: Warehouse, table: str) -> DataFrame:
    """Store a history dimension over all days of the span in ``wh``, and read it back."""
    store_dimensions(wh, {table: whole_span(src, DIMENSIONS[table][0])}, day_range(FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY))
    return dwh(wh, table)


def publish_facts(src: ClinicSource, wh: Warehouse, lookback_days: int = 0) -> DataFrame:
    """Append the visits of all business days of the span to ``wh``; the stored fact."""
    store_facts(wh, whole_span(src, "visits"), lookback_days)
    return dwh(wh, "fact_visits")


def publish_details(src: ClinicSource, wh: Warehouse) -> DataFrame:
    """Append the visits of the span and then their details to ``wh``; the stored details."""
    publish_facts(src, wh)
    store_details(wh, whole_span(src, "visit_details"))
    return dwh(wh, "dim_visit_details")


def dim_dentists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored dentist dimension after every daily load of the span."""
    return publish_dimension(ClinicSource(spark, source_dir), _fresh(spark, "dentists"), "dim_dentists")


def dim_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored patient dimension after every daily load of the span."""
    return publish_dimension(ClinicSource(spark, source_dir), _fresh(spark, "patients"), "dim_patients")


def fact_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored visit fact after every daily load of the span."""
    return publish_facts(ClinicSource(spark, source_dir), _fresh(spark, "facts"))


def fact_visits_lookback(spark: SparkSession, source_dir: str, lookback_days: int = 3) -> DataFrame:
    """The stored visit fact if each load also looks ``lookback_days`` back, so that visits entered late still load."""
    return publish_facts(ClinicSource(spark, source_dir), _fresh(spark, "facts"), lookback_days)


def dim_visit_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored detail table after every daily load of the span."""
    return publish_details(ClinicSource(spark, source_dir), _fresh(spark, "details"))


def raw_dentists(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_layer_job(spark, source_dir, "dentists")


def raw_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_layer_job(spark, source_dir, "patients")


def raw_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_layer_job(spark, source_dir, "visits")


def raw_visit_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_layer_job(spark, source_dir, "visit_details")


def run_daily_job(spark: SparkSession, source_dir: str, load_date=LAST_EXTRACT_DAY) -> DataFrame:
    """Load every earlier day by backfill, then run the daily load for ``load_date``."""
    src, wh = ClinicSource(spark, source_dir), _fresh(spark, "daily")
    day = as_date(load_date)
    if day > FIRST_EXTRACT_DAY:
        backfill(src, wh, FIRST_EXTRACT_DAY, day - dt.timedelta(days=1))
    return run_daily(src, wh, day)


def backfill_job(spark: SparkSession, source_dir: str, first=FIRST_EXTRACT_DAY, last=LAST_EXTRACT_DAY) -> DataFrame:
    src, wh = ClinicSource(spark, source_dir), _fresh(spark, "backfill")
    return backfill(src, wh, first, last)


def resume_daily_load_job(spark: SparkSession, source_dir: str, load_date=LAST_EXTRACT_DAY, stop_after: int = 9) -> DataFrame:
    """Load earlier days, stop the load of ``load_date`` after a write, restart it to the end."""
    src, wh = ClinicSource(spark, source_dir), _fresh(spark, "resume")
    day = as_date(load_date)
    backfill(src, wh, FIRST_EXTRACT_DAY, day - dt.timedelta(days=1))
    return resume_after_stop(src, wh, day, stop_after)


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------
# Written independently of the Spark plans above, as a check of what they compute.

STAGE_SOURCES_SQL = """
SELECT 'dentists' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM dentist_extracts WHERE extracted_on = DATE '2025-03-31')
UNION ALL SELECT 'patients', count(*) FROM (SELECT DISTINCT * FROM patient_extracts WHERE extracted_on = DATE '2025-03-31')
UNION ALL SELECT 'visits', count(*) FROM (SELECT DISTINCT * FROM visit_extracts WHERE extracted_on = DATE '2025-03-31')
UNION ALL SELECT 'visit_details', count(*) FROM (SELECT DISTINCT * FROM detail_extracts WHERE extracted_on = DATE '2025-03-31')
"""


def _warehouse_stats_sql(per_day: bool) -> str:
    from chairside.plans.clinic import DIM_DENTISTS_SQL, DIM_PATIENTS_SQL, DIM_VISIT_DETAILS_SQL, FACT_VISITS_SQL

    tables = (
        ("dim_dentists", DIM_DENTISTS_SQL, True),
        ("dim_patients", DIM_PATIENTS_SQL, True),
        ("fact_visits", FACT_VISITS_SQL, False),
        ("dim_visit_details", DIM_VISIT_DETAILS_SQL, False),
    )
    parts = []
    for name, sql, history in tables:
        if per_day:
            closed = f"(SELECT count(*) FROM ({sql}) t WHERE t.end_date = d.day)" if history else "0"
            parts.append(
                f"""SELECT '{name}' AS table_name, d.day AS load_date,
                    (SELECT count(*) FROM ({sql}) t WHERE t.load_date = d.day) AS rows_added,
                    CAST({closed} AS BIGINT) AS rows_closed
                    FROM (SELECT CAST(x AS DATE) AS day
                          FROM generate_series(DATE '2025-03-02', DATE '2025-03-31', INTERVAL 1 DAY) g(x)) d"""
            )
        else:
            end_ = "count(*) FILTER (WHERE end_date = DATE '2025-03-31')" if history else "0"
            parts.append(
                f"""SELECT '{name}' AS table_name, count(*) FILTER (WHERE load_date = DATE '2025-03-31') AS rows_added,
                    CAST({end_} AS BIGINT) AS rows_closed, count(*) AS rows_total FROM ({sql}) t"""
            )
    return " UNION ALL ".join(parts)


BACKFILL_SQL = _warehouse_stats_sql(per_day=True)
RUN_DAILY_SQL = _warehouse_stats_sql(per_day=False)
