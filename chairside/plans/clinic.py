"""The clinic's warehouse model: table layouts, tracked columns and whole-history builders.

The daily load (``chairside.plans.loads``) applies one day at a time. The builders here give
the tables that loading every day of a span in order leaves behind, computed in one pass
over the stored copies; reports and checks use them without writing anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.columns import full_name
from chairside.operators.history import history_from_snapshots, history_from_snapshots_sql_nulls
from chairside.operators.incremental import append_unseen, first_sightings
from chairside.sources.extracts import FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY, ClinicSource

SOURCE_NAMES = ("dentists", "patients", "visits", "visit_details")

# Snapshot layer: one partition per load day.
RAW_SCHEMAS = {
    "dentists": "dentist_id INT, full_name STRING, licence STRING, workdays STRING, shift STRING, load_date DATE",
    "patients": (
        "patient_id BIGINT, complaint STRING, fullname STRING, date_of_birth DATE, address STRING, "
        "phone STRING, load_date DATE"
    ),
    "visits": (
        "visit_id BIGINT, patient_id BIGINT, dentist_id INT, cost INT, payment_method STRING, "
        "visit_day STRING, visit_date DATE, load_date DATE"
    ),
    "visit_details": (
        "visit_id BIGINT, diagnose STRING, treatment STRING, follow_up_required INT, note STRING, load_date DATE"
    ),
}

# Warehouse layer.
DWH_SCHEMAS = {
    "dim_dentists": (
        "dentist_id INT, full_name STRING, licence STRING, workdays STRING, shift STRING, "
        "load_date DATE, end_date DATE, is_active INT"
    ),
    "dim_patients": (
        "patient_id BIGINT, complaint STRING, fullname STRING, date_of_birth DATE, address STRING, "
        "phone STRING, load_date DATE, end_date DATE, is_active INT"
    ),
    "fact_visits": RAW_SCHEMAS["visits"],
    "dim_visit_details": RAW_SCHEMAS["visit_details"],
}
WAREHOUSE_TABLES = ("dim_dentists", "dim_patients", "fact_visits", "dim_visit_details")
HISTORY_TABLES = ("dim_dentists", "dim_patients")

# Columns whose change opens a new dimension version.
DENTIST_TRACKED = ("full_name", "licence", "workdays", "shift")
PATIENT_TRACKED = ("complaint", "fullname", "date_of_birth", "address", "phone")
# Columns that decide whether a fact or detail row is already stored.
VISIT_COMPARED = ("visit_id", "patient_id", "dentist_id", "cost", "payment_method", "visit_day", "visit_date")
DETAIL_COMPARED = ("visit_id", "diagnose", "treatment", "follow_up_required")

DIMENSIONS = {
    "dim_dentists": ("dentists", "dentist_id", DENTIST_TRACKED),
    "dim_patients": ("patients", "patient_id", PATIENT_TRACKED),
}


def conform(source: str, df: DataFrame) -> DataFrame:
    """Source rows in the snapshot layout; keeps ``load_date`` when present."""
    tail = ["load_date"] if "load_date" in df.columns else []
    if source == "dentists":
        cols = [
            F.col("dentist_id").cast("int").alias("dentist_id"),
            full_name("first_name", "last_name").alias("full_name"),
            "licence", "workdays", "shift",
        ]
    elif source == "patients":
        cols = [
            "patient_id", "complaint", full_name("first_name", "last_name").alias("fullname"),
            "date_of_birth", "address", "phone",
        ]
    elif source == "visits":
        cols = list(VISIT_COMPARED)
    elif source == "visit_details":
        cols = ["visit_id", "diagnose", "treatment", F.col("follow_up_required").cast("int").alias("follow_up_required"), "note"]
    else:
        raise ValueError(f"unknown source table {source!r}")
    return df.select(*cols, *tail)


def snapshots(src: ClinicSource, source: str, first: dt.date = FIRST_EXTRACT_DAY, last: dt.date = LAST_EXTRACT_DAY) -> DataFrame:
    """Snapshot rows of every day in the span: each day's distinct copy, dated by load day."""
    copies = src.copies(source, first, last).withColumnRenamed("extracted_on", "load_date")
    return conform(source, copies)


def dimension_history(
    src: ClinicSource,
    table: str,
    first: dt.date = FIRST_EXTRACT_DAY,
    last: dt.date = LAST_EXTRACT_DAY,
    null_safe: bool = True,
) -> DataFrame:
    """A history dimension after loading every day from ``first`` to ``last`` in order."""
    source, key, tracked = DIMENSIONS[table]
    snaps = snapshots(src, source, first, last)
    build = history_from_snapshots if null_safe else history_from_snapshots_sql_nulls
    return build(snaps, key, tracked).select(*[c.split(" ")[0] for c in DWH_SCHEMAS[table].split(", ")])


def fact_candidates(visit_snapshots: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Visits each load day offers to the fact: business day (load day - 1) and ``lookback_days`` before."""
    if lookback_days < 0:
        raise ValueError("lookback_days must be >= 0")
    newest = F.date_sub(F.col("load_date"), 1)
    oldest = F.date_sub(F.col("load_date"), 1 + lookback_days)
    return visit_snapshots.where(F.col("visit_date").between(oldest, newest))


def fact_history(
    src: ClinicSource,
    first: dt.date = FIRST_EXTRACT_DAY,
    last: dt.date = LAST_EXTRACT_DAY,
    lookback_days: int = 0,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Fact rows added by loading every day of the span in order (each value once, on its first day)."""
    cands = fact_candidates(snapshots(src, "visits", first, last), lookback_days)
    if stored is not None:
        cands = append_unseen(cands, stored, VISIT_COMPARED)
    return first_sightings(cands, VISIT_COMPARED)


def detail_history(
    detail_snapshots: DataFrame,
    fact: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Detail rows added day by day: a detail waits until its visit is in the fact, and a
    (visit, diagnosis, treatment, follow-up) value is stored once, with the note of its first day."""
    loaded_from = fact.groupBy("visit_id").agg(F.min("load_date").alias("_fact_from"))
    cands = detail_snapshots.join(loaded_from, "visit_id").where(F.col("load_date") >= F.col("_fact_from")).drop("_fact_from")
    if stored is not None:
        cands = append_unseen(cands, stored, DETAIL_COMPARED)
    out = first_sightings(cands, DETAIL_COMPARED, carry=("note",))
    return out.select("visit_id", "diagnose", "treatment", "follow_up_required", "note", "load_date")


def warehouse_after_loads(
    src: ClinicSource, first: dt.date = FIRST_EXTRACT_DAY, last: dt.date = LAST_EXTRACT_DAY
) -> dict[str, DataFrame]:
    """The four warehouse tables after loading every day of the span, without writing them."""
    fact = fact_history(src, first, last)
    return {
        "dim_dentists": dimension_history(src, "dim_dentists", first, last),
        "dim_patients": dimension_history(src, "dim_patients", first, last),
        "fact_visits": fact,
        "dim_visit_details": detail_history(snapshots(src, "visit_details", first, last), fact),
    }


# -- a job over the whole extract span ----------------------------------------------------------

def dim_patients_reference_nulls(spark, source_dir: str) -> DataFrame:
    """Patient dimension replayed with SQL NULL comparisons (duplicate open versions for NULLs)."""
    return dimension_history(ClinicSource(spark, source_dir), "dim_patients", null_safe=False)


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------
# Written independently of the Spark plans above, as a check of what they compute.

SNAPSHOT_SPAN = "extracted_on BETWEEN DATE '2025-03-02' AND DATE '2025-03-31'"

RAW_DENTISTS_SQL = f"""
SELECT DISTINCT CAST(dentist_id AS INTEGER) AS dentist_id, first_name || ' ' || last_name AS full_name,
       licence, workdays, shift, extracted_on AS load_date
FROM (SELECT DISTINCT * FROM dentist_extracts WHERE {SNAPSHOT_SPAN})
"""

RAW_PATIENTS_SQL = f"""
SELECT patient_id, complaint, first_name || ' ' || last_name AS fullname, date_of_birth, address, phone,
       extracted_on AS load_date
FROM (SELECT DISTINCT * FROM patient_extracts WHERE {SNAPSHOT_SPAN})
"""

RAW_VISITS_SQL = f"""
SELECT DISTINCT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date, extracted_on AS load_date
FROM visit_extracts WHERE {SNAPSHOT_SPAN}
"""

RAW_VISIT_DETAILS_SQL = f"""
SELECT DISTINCT visit_id, diagnose, treatment, CAST(follow_up_required AS INTEGER) AS follow_up_required, note,
       extracted_on AS load_date
FROM detail_extracts WHERE {SNAPSHOT_SPAN}
"""

# Versions: rows whose tracked values differ from the key's previous snapshot row.
DIM_DENTISTS_SQL = f"""
WITH s AS ({RAW_DENTISTS_SQL}),
m AS (
  SELECT *, lag(full_name) OVER w AS p1, lag(licence) OVER w AS p2, lag(workdays) OVER w AS p3,
         lag(shift) OVER w AS p4, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY dentist_id ORDER BY load_date)
),
v AS (
  SELECT dentist_id, full_name, licence, workdays, shift, load_date FROM m
  WHERE n = 1 OR full_name IS DISTINCT FROM p1 OR licence IS DISTINCT FROM p2
     OR workdays IS DISTINCT FROM p3 OR shift IS DISTINCT FROM p4
)
SELECT *, lead(load_date) OVER (PARTITION BY dentist_id ORDER BY load_date) AS end_date,
       CASE WHEN lead(load_date) OVER (PARTITION BY dentist_id ORDER BY load_date) IS NULL THEN 1 ELSE 0 END AS is_active
FROM v
"""

DIM_PATIENTS_SQL = f"""
WITH s AS ({RAW_PATIENTS_SQL}),
m AS (
  SELECT *, lag(complaint) OVER w AS p1, lag(fullname) OVER w AS p2, lag(date_of_birth) OVER w AS p3,
         lag(address) OVER w AS p4, lag(phone) OVER w AS p5, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY load_date)
),
v AS (
  SELECT patient_id, complaint, fullname, date_of_birth, address, phone, load_date FROM m
  WHERE n = 1 OR complaint IS DISTINCT FROM p1 OR fullname IS DISTINCT FROM p2
     OR date_of_birth IS DISTINCT FROM p3 OR address IS DISTINCT FROM p4 OR phone IS DISTINCT FROM p5
)
SELECT *, lead(load_date) OVER (PARTITION BY patient_id ORDER BY load_date) AS end_date,
       CASE WHEN lead(load_date) OVER (PARTITION BY patient_id ORDER BY load_date) IS NULL THEN 1 ELSE 0 END AS is_active
FROM v
"""

# A fact value is stored on the first load day that offers it.
FACT_VISITS_SQL = f"""
SELECT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date, min(load_date) AS load_date
FROM ({RAW_VISITS_SQL}) s
WHERE visit_date = load_date - 1
GROUP BY ALL
"""

FACT_VISITS_LOOKBACK_SQL = f"""
SELECT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date, min(load_date) AS load_date
FROM ({RAW_VISITS_SQL}) s
WHERE visit_date BETWEEN load_date - 4 AND load_date - 1
GROUP BY ALL
"""

DIM_VISIT_DETAILS_SQL = f"""
WITH f AS (SELECT visit_id, min(load_date) AS fact_from FROM ({FACT_VISITS_SQL}) x GROUP BY visit_id),
c AS (
  SELECT d.* FROM ({RAW_VISIT_DETAILS_SQL}) d JOIN f ON d.visit_id = f.visit_id WHERE d.load_date >= f.fact_from
)
SELECT visit_id, diagnose, treatment, follow_up_required, min({{'d': load_date, 'n': note}}).n AS note, min(load_date) AS load_date
FROM c GROUP BY visit_id, diagnose, treatment, follow_up_required
"""
