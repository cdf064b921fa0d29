"""Patients registered more than once: clusters of patient ids that are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.columns import strip_spaces
from chairside.operators.identity import connected_components
from chairside.plans.clinic import VISIT_COMPARED
from chairside.session import new_workspace
from chairside.sources.extracts import ClinicSource
from chairside.sources.warehouse import Warehouse


def latest_records(patient_copies: DataFrame) -> DataFrame:
    """Every patient id ever copied, with the values of its latest copy."""
    cols = ["first_name", "last_name", "date_of_birth", "phone"]
    latest = patient_copies.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.max_by(F.struct(*cols), "extracted_on").alias("_r")
    )
    return latest.select("patient_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def identity_links(records: DataFrame) -> DataFrame:
    """(patient_id, key) rows: one name key and one phone key per record, NULL when incomplete."""
    first, last = F.lower(F.trim("first_name")), F.lower(F.trim("last_name"))
    dob = F.col("date_of_birth").cast("string")
    name_key = F.when(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull(),
        F.concat_ws("\u0001", F.lit("n"), first, last, dob),
    )
    phone_key = F.when(
        F.col("phone").isNotNull() & F.col("date_of_birth").isNotNull(),
        F.concat_ws("\u0001", F.lit("p"), strip_spaces("phone"), dob),
    )
    return records.select("patient_id", F.explode(F.array(name_key, phone_key)).alias("key"))


def identity_clusters(patient_copies: DataFrame) -> DataFrame:
    comps = connected_components(identity_links(latest_records(patient_copies)), node="patient_id", key="key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select("patient_id", F.col("component").alias("cluster_id"), "cluster_size")


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity_clusters(ClinicSource(spark, source_dir).extracts("patients"))


def survivors(records: DataFrame) -> DataFrame:
    """(patient_id, survivor): the smallest id among the records of one person."""
    return connected_components(identity_links(records), node="patient_id", key="key").withColumnRenamed("component", "survivor")


def merged_records(records: DataFrame, became: DataFrame) -> DataFrame:
    """One record per survivor; a field it lacks comes from the smallest merged id that has it."""
    fields = [c for c in records.columns if c != "patient_id"]
    first_known = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("patient_id"))).alias(c) for c in fields]
    merged = records.join(became, "patient_id").groupBy("survivor").agg(*first_known, F.count(F.lit(1)).alias("merged_records"))
    return merged.withColumnRenamed("survivor", "patient_id")


def merge_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge patients registered more than once, and give their visits to the record that stays.

    Stores the merged patients, the visits under their new patient ids and which id became which.
    """
    src, store = ClinicSource(spark, source_dir), Warehouse(spark, new_workspace(spark, "merged"))
    records, visits = src.current("patients"), src.current("visits").select(*VISIT_COMPARED)
    store.publish("merged", "patient_ids", survivors(records))
    became = store.read("merged", "patient_ids", "patient_id BIGINT, survivor BIGINT")
    moved = visits.join(became, "patient_id", "left").withColumn("patient_id", F.coalesce("survivor", "patient_id"))
    patients = merged_records(records, became)
    store.publish_many({("merged", "patients"): patients, ("merged", "visits"): moved.select(*VISIT_COMPARED)})
    stored_visits = store.read("merged", "visits", visits.schema)
    counts = stored_visits.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    return store.read("merged", "patients", patients.schema).join(counts, "patient_id", "left").select(
        "patient_id", *[c for c in records.columns if c != "patient_id"], "merged_records", F.coalesce("visits", F.lit(0)).alias("visits"),
    )


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------

MERGE_PATIENTS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT * EXCLUDE (extracted_on) FROM patient_extracts WHERE extracted_on = DATE '2025-03-31'),
k AS (SELECT patient_id, 'n' || lower(trim(first_name, ' ')) || chr(1) || lower(trim(last_name, ' ')) || chr(1) || date_of_birth AS key FROM r
      UNION ALL SELECT patient_id, 'p' || replace(phone, ' ', '') || chr(1) || date_of_birth FROM r),
l AS (SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM k a JOIN k b ON a.key = b.key),
reach AS (SELECT patient_id AS a, patient_id AS b FROM r UNION SELECT reach.a, l.b FROM reach JOIN l ON reach.b = l.a),
s AS (SELECT a AS patient_id, min(b) AS survivor FROM reach GROUP BY a),
v AS (SELECT DISTINCT * FROM visit_extracts WHERE extracted_on = DATE '2025-03-31'),
n AS (SELECT survivor, count(*) AS visits FROM v JOIN s ON v.patient_id = s.patient_id GROUP BY survivor)
SELECT s.survivor AS patient_id, first(complaint ORDER BY r.patient_id) FILTER (WHERE complaint IS NOT NULL) AS complaint,
       first(first_name ORDER BY r.patient_id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
       first(last_name ORDER BY r.patient_id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
       first(date_of_birth ORDER BY r.patient_id) FILTER (WHERE date_of_birth IS NOT NULL) AS date_of_birth,
       first(address ORDER BY r.patient_id) FILTER (WHERE address IS NOT NULL) AS address,
       first(phone ORDER BY r.patient_id) FILTER (WHERE phone IS NOT NULL) AS phone,
       count(*) AS merged_records, coalesce(any_value(visits), 0) AS visits
FROM r JOIN s ON r.patient_id = s.patient_id LEFT JOIN n ON n.survivor = s.survivor GROUP BY s.survivor
"""
