"""Applying change feeds to the clinic's source tables, and keys for new rows.

* patient changes: route each change, keep the last update per patient, give new
  patients consecutive ids after the highest id ever used, quarantine rejects;
* the visit feed (delivered at least once): keep each visit's latest delivery and upsert it;
* constraint checks: the rows the source database would refuse;
* seeding the dentist master table.

Jobs that change a table publish the new table, the quarantine and the list of applied
changes in one commit, so a rerun of the same batch applies nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.changes import (
    PATIENT_TEXT_LIMITS,
    VISIT_TEXT_LIMITS,
    consecutive_ids,
    known_flag,
    latest_per_key,
    non_null,
    route_changes,
    too_long,
)
from chairside.plans.clinic import VISIT_COMPARED
from chairside.session import new_workspace
from chairside.sources.extracts import FIRST_EXTRACT_DAY, SCHEMAS, ClinicSource
from chairside.sources.warehouse import Warehouse

PATIENT_COLUMNS = ("patient_id", "complaint", "first_name", "last_name", "date_of_birth", "address", "phone")
VISIT_COLUMNS = VISIT_COMPARED
DENTIST_COLUMNS = ("dentist_id", "first_name", "last_name", "licence", "workdays", "shift", "created_at", "updated_at")
QUARANTINE_SCHEMA = "table_name STRING, row_id BIGINT, rule STRING"


def split_changes(changes: DataFrame, patients: DataFrame) -> DataFrame:
    return route_changes(changes.distinct(), patients).select("change_id", "patient_id", "action")


def complaint_updates(changes: DataFrame, patients: DataFrame) -> DataFrame:
    """The last complaint update per known patient, by (changed_at, change_id)."""
    updates = route_changes(changes.distinct(), patients).where(F.col("action") == "update")
    return latest_per_key(updates, "patient_id", ["changed_at", "change_id"], ["complaint"]).select(
        "patient_id", "complaint", "changed_at", "change_id", "n_updates"
    )


def new_patient_ids(changes: DataFrame, patients: DataFrame, highest_id: int) -> DataFrame:
    """Consecutive ids after ``highest_id`` for new-patient rows, in (changed_at, change_id) order."""
    inserts = route_changes(changes.distinct(), patients).where(F.col("action") == "insert")
    numbered = consecutive_ids(inserts, ["changed_at", "change_id"], F.lit(highest_id + 1), "new_patient_id")
    return numbered.select("change_id", F.col("patient_id").alias("drawn_id"), "new_patient_id")


def highest_patient_id(src: ClinicSource) -> int:
    """Largest patient id in any copy (one scalar; 0 when there is none)."""
    value = src.extracts("patients").agg(F.max("patient_id")).first()[0]
    return int(value or 0)


def patient_change_rejects(changes: DataFrame, patients: DataFrame) -> DataFrame:
    """Change rows the source would refuse: no key, or a new patient with over-long text."""
    routed = route_changes(changes.distinct(), patients)
    rules = F.when(F.col("action") == "reject", F.array(F.lit("null_key"))).when(
        F.col("action") == "insert", non_null(too_long(PATIENT_TEXT_LIMITS))
    )
    found = routed.select(F.col("change_id").alias("row_id"), F.explode(F.coalesce(rules, F.array())).alias("rule"))
    return found.select(F.lit("patient_changes").alias("table_name"), "row_id", "rule").distinct()


def feed_rejects(feed: DataFrame) -> DataFrame:
    rows = feed.distinct()
    versions = rows.groupBy("visit_id").agg(F.count_distinct(F.struct(*[c for c in VISIT_COLUMNS if c != "visit_id"])).alias("_v"))
    dup = versions.where(F.col("_v") > 1).select(F.col("visit_id").alias("row_id"), F.lit("duplicate_key").alias("rule"))
    long_ = rows.select(F.col("visit_id").alias("row_id"), F.explode(non_null(too_long(VISIT_TEXT_LIMITS))).alias("rule"))
    return dup.unionByName(long_).distinct().select(F.lit("visit_feed").alias("table_name"), "row_id", "rule")


def apply_patient_changes(patients: DataFrame, changes: DataFrame, highest_id: int) -> tuple[DataFrame, DataFrame]:
    """The patient table after a change batch, and the rejected change rows.

    Known ids take the complaint of their last update (NULL included); new patients are
    inserted under consecutive new ids unless a text field is too long.
    """
    batch = changes.distinct()
    rejects = patient_change_rejects(batch, patients)
    updates = complaint_updates(batch, patients).select("patient_id", F.col("complaint").alias("_new_complaint"), F.lit(True).alias("_upd"))
    updated = patients.join(updates, "patient_id", "left").select(
        "patient_id",
        F.when(F.col("_upd"), F.col("_new_complaint")).otherwise(F.col("complaint")).alias("complaint"),
        *PATIENT_COLUMNS[2:],
    )
    ids = new_patient_ids(batch, patients, highest_id)
    accepted = batch.join(rejects.select(F.col("row_id").alias("change_id")), "change_id", "left_anti")
    inserts = accepted.join(ids, "change_id").select(F.col("new_patient_id").alias("patient_id"), *PATIENT_COLUMNS[1:])
    return updated.unionByName(inserts), rejects


def upsert_latest(table: DataFrame, deliveries: DataFrame, key: str, order: str, columns) -> DataFrame:
    """Replace or add each key's latest delivery (by ``order``; ties are exact repeats)."""
    latest = deliveries.groupBy(key).agg(F.max(F.struct(order, *[c for c in columns if c != key])).alias("_r"))
    latest = latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in columns if c != key])
    kept = table.join(latest.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(latest.select(*columns))


# -- jobs with persistent source tables -----------------------------------------------------------

class SourceStore:
    """The clinic's source tables kept as published tables in a warehouse folder."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def patients(self, initial: DataFrame) -> DataFrame:
        schema = "patient_id BIGINT, complaint STRING, first_name STRING, last_name STRING, date_of_birth DATE, address STRING, phone STRING"
        return self.wh.read("source", "patients", schema) if self.wh.has("source", "patients") else initial

    def applied(self) -> DataFrame:
        return self.wh.read("source", "applied_patient_changes", "change_id BIGINT")

    def quarantine(self) -> DataFrame:
        return self.wh.read("source", "quarantine", QUARANTINE_SCHEMA)


def apply_patient_batch(store: SourceStore, initial: DataFrame, changes: DataFrame, highest_id: int) -> DataFrame:
    """Apply the changes not applied before; publish table, quarantine and applied ids together."""
    pending = changes.distinct().join(store.applied(), "change_id", "left_anti")
    current = store.patients(initial)
    stored_id = current.agg(F.max("patient_id")).first()[0] or 0  # earlier batches may have added patients
    table, rejects = apply_patient_changes(current, pending, max(highest_id, int(stored_id)))
    applied = store.applied().unionByName(pending.select("change_id")).distinct()
    quarantine = store.quarantine().unionByName(rejects).distinct()
    store.wh.publish_many(
        {
            ("source", "patients"): table,
            ("source", "applied_patient_changes"): applied,
            ("source", "quarantine"): quarantine,
        }
    )
    return store.patients(initial)


def apply_patient_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the patient change batch to the latest patient table."""
    src = ClinicSource(spark, source_dir)
    store = SourceStore(Warehouse(spark, new_workspace(spark, "patients")))
    initial = src.current("patients").select(*PATIENT_COLUMNS)
    return apply_patient_batch(store, initial, src.changes(), highest_patient_id(src))


def store_visit_feed(src: ClinicSource, wh: Warehouse) -> DataFrame:
    """Upsert each fed visit's latest delivery into the visit table of ``wh``; the first time, that is the newest copy.

    Running it again, with the same feed or a longer one, adds no visit twice.
    """
    schema = SCHEMAS["visit_feed"].replace("arrived_at TIMESTAMP, ", "")
    stored = wh.read("source", "visits", schema) if wh.has("source", "visits") else src.current("visits")
    wh.publish("source", "visits", upsert_latest(stored, src.feed(), "visit_id", "arrived_at", VISIT_COLUMNS))
    return wh.read("source", "visits", schema)


def load_visit_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visit table after the whole feed was loaded into it."""
    return store_visit_feed(ClinicSource(spark, source_dir), Warehouse(spark, new_workspace(spark, "visits")))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the source would refuse, written to a quarantine table and read back."""
    src = ClinicSource(spark, source_dir)
    found = patient_change_rejects(src.changes(), src.current("patients")).unionByName(feed_rejects(src.feed()))
    wh = Warehouse(spark, new_workspace(spark, "constraints"))
    wh.publish("source", "quarantine", found)
    return wh.read("source", "quarantine", QUARANTINE_SCHEMA)


def store_master_dentists(src: ClinicSource, wh: Warehouse, day: dt.date = FIRST_EXTRACT_DAY) -> DataFrame:
    """Add the dentists of the copy of ``day`` to the dentist table of ``wh``, which is created if absent.

    Stored dentists keep their rows.
    """
    schema = SCHEMAS["dentist_extracts"].replace(", extracted_on DATE", "")
    existing = wh.read("source", "dentists", schema)
    seed = src.copy("dentists", day).withColumn("updated_at", F.lit(None).cast("date")).select(*DENTIST_COLUMNS)
    wh.publish("source", "dentists", existing.unionByName(seed.join(existing.select("dentist_id"), "dentist_id", "left_anti")))
    return wh.read("source", "dentists", schema)


def seed_dentists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master dentist rows, loaded into a new dentist table."""
    return store_master_dentists(ClinicSource(spark, source_dir), Warehouse(spark, new_workspace(spark, "seed")))


def split_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    return split_changes(src.changes(), src.current("patients"))


def latest_per_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    return complaint_updates(src.changes(), src.current("patients"))


def assign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    return new_patient_ids(src.changes(), src.current("patients"), highest_patient_id(src))


def source_keys(src: ClinicSource) -> DataFrame:
    parts = [
        src.current(name).select(F.lit(name).alias("table_name"), F.col(key).alias("id"))
        for name, key in (("patients", "patient_id"), ("visits", "visit_id"), ("visit_details", "visit_id"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("id").isNotNull()).distinct()


def distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_keys(ClinicSource(spark, source_dir))


def key_high_water(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = source_keys(ClinicSource(spark, source_dir))
    return keys.groupBy("table_name").agg(F.count(F.lit(1)).alias("id_count"), F.max("id").alias("max_id"))


def partitioned_extract(spark: SparkSession, source_dir: str, n: int = 8) -> DataFrame:
    """Read the latest patient table in ``n`` parallel id ranges; rows per range (empty ones too)."""
    from chairside.sources.jdbc import read_in_slices

    table = ClinicSource(spark, source_dir).current("patients")
    rows, slices = read_in_slices(table, "patient_id", n)
    counts = rows.groupBy("range_no").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(slices, "range_no INT, lower BIGINT, upper BIGINT")
    return grid.join(counts, "range_no", "left").select(
        "range_no", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------
# Written independently of the Spark plans above, as a check of what they compute.

_CURRENT_PATIENT_IDS = "(SELECT DISTINCT patient_id FROM patient_extracts WHERE extracted_on = DATE '2025-03-31' AND patient_id IS NOT NULL)"

SPLIT_CHANGES_SQL = f"""
SELECT DISTINCT change_id, patient_id,
       CASE WHEN patient_id IS NULL THEN 'reject' WHEN patient_id IN {_CURRENT_PATIENT_IDS} THEN 'update' ELSE 'insert' END AS action
FROM patient_changes
"""

LATEST_PER_KEY_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM patient_changes WHERE patient_id IN {_CURRENT_PATIENT_IDS}),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, change_id DESC) AS rn,
             count(*) OVER (PARTITION BY patient_id) AS n_updates FROM u)
SELECT patient_id, complaint, changed_at, change_id, n_updates FROM r WHERE rn = 1
"""

ASSIGN_KEYS_SQL = f"""
WITH n AS (SELECT DISTINCT * FROM patient_changes WHERE patient_id IS NOT NULL AND patient_id NOT IN {_CURRENT_PATIENT_IDS})
SELECT change_id, patient_id AS drawn_id,
       (SELECT max(patient_id) FROM patient_extracts) + row_number() OVER (ORDER BY changed_at, change_id) AS new_patient_id
FROM n
"""

APPLY_PATIENT_FEED_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM patient_changes),
p AS (SELECT DISTINCT patient_id, complaint, first_name, last_name, date_of_birth, address, phone
      FROM patient_extracts WHERE extracted_on = DATE '2025-03-31'),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c WHERE patient_id IN (SELECT patient_id FROM p)) WHERE rn = 1),
n AS (SELECT *, (SELECT max(patient_id) FROM patient_extracts) + row_number() OVER (ORDER BY changed_at, change_id) AS new_id
      FROM c WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM p))
SELECT p.patient_id, CASE WHEN u.patient_id IS NOT NULL THEN u.complaint ELSE p.complaint END AS complaint,
       p.first_name, p.last_name, p.date_of_birth, p.address, p.phone
FROM p LEFT JOIN u ON u.patient_id = p.patient_id
UNION ALL
SELECT new_id, complaint, first_name, last_name, date_of_birth, address, phone FROM n
WHERE coalesce(length(first_name), 0) <= 12 AND coalesce(length(last_name), 0) <= 12 AND coalesce(length(phone), 0) <= 20
"""

LOAD_VISIT_FEED_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY arrived_at DESC) AS rn FROM visit_feed) WHERE rn = 1),
s AS (SELECT DISTINCT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date
      FROM visit_extracts WHERE extracted_on = DATE '2025-03-31')
SELECT * FROM s WHERE visit_id NOT IN (SELECT visit_id FROM f)
UNION ALL
SELECT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date FROM f
"""

CHECK_CONSTRAINTS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM patient_changes),
ins AS (SELECT * FROM c WHERE patient_id IS NOT NULL AND patient_id NOT IN {_CURRENT_PATIENT_IDS}),
f AS (SELECT DISTINCT * FROM visit_feed)
SELECT 'patient_changes' AS table_name, change_id AS row_id, 'null_key' AS rule FROM c WHERE patient_id IS NULL
UNION SELECT 'patient_changes', change_id, 'too_long:first_name' FROM ins WHERE length(first_name) > 12
UNION SELECT 'patient_changes', change_id, 'too_long:last_name' FROM ins WHERE length(last_name) > 12
UNION SELECT 'patient_changes', change_id, 'too_long:phone' FROM ins WHERE length(phone) > 20
UNION SELECT 'visit_feed', visit_id, 'duplicate_key' FROM (
        SELECT visit_id FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM f) GROUP BY visit_id HAVING count(*) > 1)
UNION SELECT 'visit_feed', visit_id, 'too_long:payment_method' FROM f WHERE length(payment_method) > 12
UNION SELECT 'visit_feed', visit_id, 'too_long:visit_day' FROM f WHERE length(visit_day) > 12
"""

SEED_DENTISTS_SQL = """
SELECT DISTINCT dentist_id, first_name, last_name, licence, workdays, shift, created_at, CAST(NULL AS DATE) AS updated_at
FROM dentist_extracts WHERE extracted_on = DATE '2025-03-02'
"""

_CURRENT_KEYS = """
SELECT DISTINCT 'patients' AS table_name, patient_id AS id FROM patient_extracts WHERE extracted_on = DATE '2025-03-31' AND patient_id IS NOT NULL
UNION SELECT DISTINCT 'visits', visit_id FROM visit_extracts WHERE extracted_on = DATE '2025-03-31' AND visit_id IS NOT NULL
UNION SELECT DISTINCT 'visit_details', visit_id FROM detail_extracts WHERE extracted_on = DATE '2025-03-31' AND visit_id IS NOT NULL
"""

DISTINCT_KEYS_SQL = _CURRENT_KEYS

KEY_HIGH_WATER_SQL = f"SELECT table_name, count(*) AS id_count, max(id) AS max_id FROM ({_CURRENT_KEYS}) GROUP BY table_name"

PARTITIONED_EXTRACT_SQL = """
WITH p AS (SELECT DISTINCT patient_id FROM patient_extracts WHERE extracted_on = DATE '2025-03-31' AND patient_id IS NOT NULL),
b AS (SELECT min(patient_id) AS lo, CAST(ceil((max(patient_id) - min(patient_id) + 1) / 8) AS BIGINT) AS w FROM p),
r AS (SELECT CAST(k AS INTEGER) AS range_no, lo + k * w AS lower, lo + (k + 1) * w AS upper FROM b, range(8) t(k))
SELECT range_no, lower, upper, (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_extracts WHERE extracted_on = DATE '2025-03-31') x
                                  WHERE x.patient_id >= lower AND x.patient_id < upper) AS rows
FROM r
"""
