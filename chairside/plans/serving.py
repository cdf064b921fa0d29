"""Serving: star joins over the warehouse, point-in-time views and analyst SQL.

A fact row meets exactly one version of each dimension: the open one (current view) or
the one valid at the fact's load date (point-in-time view). Validity is
``load_date <= T < end_date``; the join is an equi-join on the natural key with that
range as a filter, so each fact row meets at most the versions of its own key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.plans.clinic import WAREHOUSE_TABLES, dimension_history, warehouse_after_loads
from chairside.sources.extracts import LAST_EXTRACT_DAY, ClinicSource, as_date


def valid_on(day_col: F.Column, load_col: F.Column, end_col: F.Column) -> F.Column:
    return (load_col <= day_col) & (end_col.isNull() | (day_col < end_col))


def latest_details(details: DataFrame) -> DataFrame:
    """One detail row per visit: the one stored last."""
    return details.groupBy("visit_id").agg(
        F.max_by(F.struct("treatment", "follow_up_required", "diagnose"), "load_date").alias("_d")
    ).select("visit_id", "_d.treatment", "_d.follow_up_required", "_d.diagnose")


def star_current(fact: DataFrame, patients: DataFrame, dentists: DataFrame, details: DataFrame) -> DataFrame:
    p = patients.where(F.col("is_active") == 1).select("patient_id", "fullname", "complaint")
    d = dentists.where(F.col("is_active") == 1).select("dentist_id", F.col("full_name").alias("dentist_name"), "shift")
    out = fact.join(p, "patient_id", "left").join(d, "dentist_id", "left").join(
        latest_details(details).drop("diagnose"), "visit_id", "left"
    )
    return out.select(
        "visit_id", "load_date", "patient_id", "dentist_id", "cost", "payment_method", "visit_date",
        "fullname", "complaint", "dentist_name", "shift", "treatment", "follow_up_required",
    )


def star_as_of_load(fact: DataFrame, patients: DataFrame, dentists: DataFrame) -> DataFrame:
    f = fact.alias("f")
    p = patients.select(
        F.col("patient_id").alias("_pid"), "fullname", "complaint",
        F.col("load_date").alias("patient_version_date"), F.col("end_date").alias("_pend"),
    )
    d = dentists.select(
        F.col("dentist_id").alias("_did"), F.col("full_name").alias("dentist_name"), "shift",
        F.col("load_date").alias("_dload"), F.col("end_date").alias("_dend"),
    )
    j = f.join(
        p,
        (F.col("f.patient_id") == F.col("_pid")) & valid_on(F.col("f.load_date"), F.col("patient_version_date"), F.col("_pend")),
        "left",
    ).join(
        d,
        (F.col("f.dentist_id") == F.col("_did")) & valid_on(F.col("f.load_date"), F.col("_dload"), F.col("_dend")),
        "left",
    )
    return j.select(
        "visit_id", "load_date", "patient_id", "dentist_id", "cost", "fullname", "complaint",
        "patient_version_date", "dentist_name", "shift",
    )


def as_of(dim: DataFrame, day: dt.date) -> DataFrame:
    """The versions valid on ``day``: at most one per key."""
    d = F.lit(day).cast("date")
    return dim.where(valid_on(d, F.col("load_date"), F.col("end_date"))).drop("is_active")


def complaint_changes(patients: DataFrame) -> DataFrame:
    w = Window.partitionBy("patient_id").orderBy("load_date")
    pairs = patients.select("patient_id", F.lag("complaint").over(w).alias("from_complaint"), F.col("complaint").alias("to_complaint"), F.row_number().over(w).alias("_n"))
    moves = pairs.where((F.col("_n") > 1) & ~F.col("from_complaint").eqNullSafe(F.col("to_complaint")))
    return moves.groupBy("from_complaint", "to_complaint").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("patient_id").alias("patients")
    )


def open_but_gone(patients: DataFrame, current_source: DataFrame, copies: DataFrame) -> DataFrame:
    gone = patients.where(F.col("is_active") == 1).select("patient_id").distinct().join(
        current_source.select("patient_id"), "patient_id", "left_anti"
    )
    last_seen = copies.groupBy("patient_id").agg(F.max("extracted_on").alias("last_seen"))
    return gone.join(last_seen, "patient_id", "left")


def complaint_vs_treatment(star_as_of: DataFrame, details: DataFrame) -> DataFrame:
    j = star_as_of.join(latest_details(details), "visit_id")
    return j.groupBy("complaint", "treatment").agg(F.count(F.lit(1)).alias("visits"))


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables to SQL as temporary views under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


# Default analyst query: revenue and visits per dentist on or after a day, with the
# dentist's current name; ``since`` is a bound parameter, never pasted into the text.
DEFAULT_ANALYST_SQL = """
SELECT f.dentist_id, d.full_name AS dentist_name, count(*) AS visits, sum(f.cost) AS revenue
FROM fact_visits f
LEFT JOIN dim_dentists d ON d.dentist_id = f.dentist_id AND d.is_active = 1
WHERE f.visit_date >= :since
GROUP BY f.dentist_id, d.full_name
"""


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL with bound (named) parameters over the registered views."""
    return spark.sql(text, args=args or {})


# -- jobs ---------------------------------------------------------------------------------------

def star_view_current(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_after_loads(ClinicSource(spark, source_dir))
    return star_current(w["fact_visits"], w["dim_patients"], w["dim_dentists"], w["dim_visit_details"])


def star_view_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_after_loads(ClinicSource(spark, source_dir))
    return star_as_of_load(w["fact_visits"], w["dim_patients"], w["dim_dentists"])


def complaint_to_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_after_loads(ClinicSource(spark, source_dir))
    star = star_as_of_load(w["fact_visits"], w["dim_patients"], w["dim_dentists"])
    return complaint_vs_treatment(star, w["dim_visit_details"])


def patient_as_of(spark: SparkSession, source_dir: str, day="2025-03-15") -> DataFrame:
    return as_of(dimension_history(ClinicSource(spark, source_dir), "dim_patients"), as_date(day))


def complaint_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaint_changes(dimension_history(ClinicSource(spark, source_dir), "dim_patients"))


def deleted_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    return open_but_gone(dimension_history(src, "dim_patients"), src.current("patients", LAST_EXTRACT_DAY), src.extracts("patients"))


def warehouse_sql(spark: SparkSession, source_dir: str, text: str = DEFAULT_ANALYST_SQL, args: dict | None = None) -> DataFrame:
    """Load the warehouse (backfill into a new folder), expose every layer to SQL, run ``text``."""
    from chairside.plans.loads import STAGING_SCHEMAS, _fresh, backfill, dwh, raw, staged

    src = ClinicSource(spark, source_dir)
    wh = _fresh(spark, "sql")
    backfill(src, wh)
    views = {f"staging_{n}": staged(wh, n) for n in STAGING_SCHEMAS}
    views.update({f"raw_{n}": raw(wh, n) for n in STAGING_SCHEMAS})
    views.update({t: dwh(wh, t) for t in WAREHOUSE_TABLES})
    register_views(views)
    return run_sql(spark, text, args if args is not None else {"since": dt.date(2025, 3, 1)})


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------
# Written independently of the Spark plans above, as a check of what they compute.

def _with_warehouse(body: str) -> str:
    from chairside.plans.clinic import DIM_DENTISTS_SQL, DIM_PATIENTS_SQL, DIM_VISIT_DETAILS_SQL, FACT_VISITS_SQL

    return (
        f"WITH fact AS ({FACT_VISITS_SQL}), dp AS ({DIM_PATIENTS_SQL}), dd AS ({DIM_DENTISTS_SQL}), "
        f"det AS ({DIM_VISIT_DETAILS_SQL}) {body}"
    )


STAR_VIEW_CURRENT_SQL = _with_warehouse("""
, ld AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY load_date DESC) AS r FROM det) WHERE r = 1)
SELECT f.visit_id, f.load_date, f.patient_id, f.dentist_id, f.cost, f.payment_method, f.visit_date,
       p.fullname, p.complaint, d.full_name AS dentist_name, d.shift, ld.treatment, ld.follow_up_required
FROM fact f
LEFT JOIN dp p ON p.patient_id = f.patient_id AND p.is_active = 1
LEFT JOIN dd d ON d.dentist_id = f.dentist_id AND d.is_active = 1
LEFT JOIN ld ON ld.visit_id = f.visit_id
""")

STAR_VIEW_AS_OF_SQL = _with_warehouse("""
SELECT f.visit_id, f.load_date, f.patient_id, f.dentist_id, f.cost, p.fullname, p.complaint,
       p.load_date AS patient_version_date, d.full_name AS dentist_name, d.shift
FROM fact f
LEFT JOIN dp p ON p.patient_id = f.patient_id AND p.load_date <= f.load_date AND (p.end_date IS NULL OR f.load_date < p.end_date)
LEFT JOIN dd d ON d.dentist_id = f.dentist_id AND d.load_date <= f.load_date AND (d.end_date IS NULL OR f.load_date < d.end_date)
""")

COMPLAINT_TO_TREATMENT_SQL = _with_warehouse("""
, ld AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY load_date DESC) AS r FROM det) WHERE r = 1)
SELECT p.complaint, ld.treatment, count(*) AS visits
FROM fact f
LEFT JOIN dp p ON p.patient_id = f.patient_id AND p.load_date <= f.load_date AND (p.end_date IS NULL OR f.load_date < p.end_date)
JOIN ld ON ld.visit_id = f.visit_id
GROUP BY ALL
""")

PATIENT_AS_OF_SQL = _with_warehouse("""
SELECT patient_id, complaint, fullname, date_of_birth, address, phone, load_date, end_date FROM dp
WHERE load_date <= DATE '2025-03-15' AND (end_date IS NULL OR DATE '2025-03-15' < end_date)
""")

COMPLAINT_TRANSITIONS_SQL = _with_warehouse("""
, t AS (SELECT patient_id, lag(complaint) OVER w AS from_complaint, complaint AS to_complaint, row_number() OVER w AS n
        FROM dp WINDOW w AS (PARTITION BY patient_id ORDER BY load_date))
SELECT from_complaint, to_complaint, count(*) AS transitions, count(DISTINCT patient_id) AS patients
FROM t WHERE n > 1 AND from_complaint IS DISTINCT FROM to_complaint GROUP BY ALL
""")

DELETED_KEYS_SQL = _with_warehouse("""
SELECT DISTINCT dp.patient_id, (SELECT max(extracted_on) FROM patient_extracts x WHERE x.patient_id = dp.patient_id) AS last_seen
FROM dp WHERE is_active = 1
  AND dp.patient_id NOT IN (SELECT patient_id FROM patient_extracts WHERE extracted_on = DATE '2025-03-31' AND patient_id IS NOT NULL)
""")
