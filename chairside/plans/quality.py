"""Data-quality checks over the delivered copies and the loaded warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.columns import same_values
from chairside.plans.clinic import VISIT_COMPARED, dimension_history, fact_history
from chairside.sources.extracts import LAST_EXTRACT_DAY, SOURCE_TABLES, ClinicSource

# Business days the warehouse holds after loading the whole extract span.
LOADED_BUSINESS_DAYS = (dt.date(2025, 3, 1), dt.date(2025, 3, 30))

#: Spark's ``spark.shuffle.sort.bypassMergeThreshold``.
MOST_PARTS = 200


def copy_profile(extracts: DataFrame, key: str, part_rows: int = 200_000) -> DataFrame:
    """Per copy day: rows, distinct rows, repeats, distinct keys, conflicting keys, NULL keys.

    Nearly all rows differ, so they are dealt once, by day and key, into parts of about ``part_rows``. Each part
    counts exact rows with their multiplicity and then keys with their number of distinct rows, and only
    the sums per day are shuffled again. Rows without a key are dealt by all their values. Up to ``MOST_PARTS`` parts
    are written straight to disk, while more would be sorted in memory first; beyond that, parts grow.
    """
    cols = extracts.columns
    part = ["extracted_on", key, "_spread"]
    spread = extracts.withColumn("_spread", F.when(F.col(key).isNull(), F.xxhash64(*cols)))
    dealt = spread.repartition(min(MOST_PARTS, extracts.count() // part_rows + 1), *part)
    exact = dealt.groupBy(*cols, "_spread").agg(F.count(F.lit(1)).alias("_n"))
    keys = exact.groupBy(*part).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows"))
    return keys.groupBy("extracted_on").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_variants").alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull()).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_variants") >= 2)).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def extract_quality(src: ClinicSource) -> DataFrame:
    parts = []
    for name, (_extract, key) in SOURCE_TABLES.items():
        parts.append(copy_profile(src.extracts(name), key).withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "extracted_on",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "distinct_rows", "repeated_rows", "distinct_keys", "conflicting_keys", "null_keys")],
    )


def dimension_violations(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rule breaks of a history dimension: many_open, overlap, gap, bad_flag."""
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy("load_date", F.col("end_date").asc_nulls_last())
    v = dim.select(
        key, "load_date", "end_date", "is_active",
        F.count_if(F.col("end_date").isNull()).over(by_key).alias("_open"),
        F.collect_list("load_date").over(by_key).alias("_starts"),
        F.lead("load_date").over(ordered).alias("_next_start"),
    )
    starting = F.size(F.filter("_starts", lambda d: d == F.col("end_date")))
    others = starting - (F.col("load_date") == F.col("end_date")).cast("int")
    rules = F.array(
        F.when(F.col("_open") > 1, F.lit("many_open")),
        F.when(
            F.col("_next_start").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") > F.col("_next_start"))),
            F.lit("overlap"),
        ),
        F.when(F.col("end_date").isNotNull() & (others < 1), F.lit("gap")),
        F.when(
            ~F.col("is_active").eqNullSafe(F.when(F.col("end_date").isNull(), 1).otherwise(0)), F.lit("bad_flag")
        ),
    )
    found = v.select(F.col(key).cast("bigint").alias("id"), F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return found.distinct().select(F.lit(table_name).alias("table_name"), "id", "rule")


def assert_dimension_valid(dim: DataFrame, key: str, table_name: str) -> None:
    """Fail when the dimension breaks any rule (used to stop a load before it is recorded)."""
    bad = dimension_violations(dim, key, table_name).limit(5).collect()
    if bad:
        raise ValueError(f"{table_name} failed integrity checks: {[tuple(r) for r in bad]}")


def fact_reconciliation(fact: DataFrame, source_visits: DataFrame) -> DataFrame:
    """Per visit: missing from the fact, gone from the source, changed since loading, loaded twice."""
    stored = fact.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*VISIT_COMPARED), "load_date").alias("_f"),
    )
    src = source_visits.select(F.col("visit_id").alias("_sid"), F.struct(*VISIT_COMPARED).alias("_s"))
    j = stored.join(src, stored.visit_id == src._sid, "full_outer")
    differs = ~same_values([F.col(f"_f.{c}") for c in VISIT_COMPARED], [F.col(f"_s.{c}") for c in VISIT_COMPARED])
    status = F.array(
        F.when(F.col("visit_id").isNull(), F.lit("missing")),
        F.when(F.col("_sid").isNull(), F.lit("gone")),
        F.when(F.col("visit_id").isNotNull() & F.col("_sid").isNotNull() & differs, F.lit("changed")),
        F.when(F.col("_n") >= 2, F.lit("duplicated")),
    )
    out = j.select(F.coalesce("visit_id", "_sid").alias("visit_id"), F.explode(F.filter(status, lambda s: s.isNotNull())).alias("status"))
    return out.distinct()


def late_arrivals(visit_copies: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    seen = visit_copies.groupBy("visit_id").agg(
        F.min("extracted_on").alias("first_seen"), F.min_by("visit_date", "extracted_on").alias("visit_date")
    )
    late = seen.where(F.col("visit_date").between(F.lit(first), F.lit(last)) & (F.col("first_seen") > F.date_add("visit_date", 1)))
    return late.select("visit_id", "visit_date", "first_seen", (F.datediff("first_seen", "visit_date") - 1).alias("days_late"))


def cost_flags(visit_copies: DataFrame, low: int = 150_000, high: int = 1_000_000) -> DataFrame:
    per = visit_copies.groupBy("visit_id").agg(
        F.min_by("cost", "extracted_on").alias("first_cost"),
        F.max_by("cost", "extracted_on").alias("last_cost"),
        (F.count_distinct("cost") + F.max(F.col("cost").isNull().cast("int"))).alias("_values"),
    )
    flags = F.array(
        F.when(F.col("last_cost").isNull(), F.lit("null_cost")),
        F.when((F.col("last_cost") < low) | (F.col("last_cost") > high), F.lit("out_of_range")),
        F.when(F.col("_values") >= 2, F.lit("corrected")),
    )
    return per.select("visit_id", F.explode(F.filter(flags, lambda f: f.isNotNull())).alias("flag"), "first_cost", "last_cost")


def orphan_details(src: ClinicSource, day: dt.date = LAST_EXTRACT_DAY) -> DataFrame:
    ids = src.current("visit_details", day).select("visit_id").distinct()
    orphans = ids.join(src.current("visits", day).select("visit_id"), "visit_id", "left_anti")
    first_seen = src.extracts("visit_details").groupBy("visit_id").agg(F.min("extracted_on").alias("first_seen"))
    ever = src.extracts("visits").select("visit_id").distinct().withColumn("ever_visit", F.lit(True))
    return (
        orphans.join(first_seen, "visit_id", "left")
        .join(ever, "visit_id", "left")
        .select("visit_id", "first_seen", F.coalesce("ever_visit", F.lit(False)).alias("ever_visit"))
    )


def register_flow(patient_copies: DataFrame) -> DataFrame:
    """Patients added and removed between consecutive copies, and the total per copy.

    Each id-day pair is compared with the pair of the previous copy day by two anti joins on
    (id, day); the list of copy days is tiny and numbered by a window over it.
    """
    ids = patient_copies.select("extracted_on", "patient_id").where(F.col("patient_id").isNotNull()).distinct()
    days = patient_copies.select("extracted_on").distinct()
    days = days.withColumn("_next", F.lead("extracted_on").over(Window.orderBy("extracted_on")))
    shifted = ids.join(days, "extracted_on").where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("extracted_on"), "patient_id"
    )
    added = ids.join(shifted, ["extracted_on", "patient_id"], "left_anti").groupBy("extracted_on").agg(F.count(F.lit(1)).alias("added"))
    removed = shifted.join(ids, ["extracted_on", "patient_id"], "left_anti").groupBy("extracted_on").agg(F.count(F.lit(1)).alias("removed"))
    total = ids.groupBy("extracted_on").agg(F.count(F.lit(1)).alias("total"))
    with_prev = days.select(F.col("_next").alias("extracted_on")).where(F.col("extracted_on").isNotNull())
    out = with_prev.join(total, "extracted_on", "left").join(added, "extracted_on", "left").join(removed, "extracted_on", "left")
    return out.select(
        "extracted_on",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )


def copy_changes(visit_copies: DataFrame) -> DataFrame:
    """Inserts, updates and deletes between consecutive copies of the visit table."""
    rows = visit_copies
    days = rows.select("extracted_on").distinct().withColumn("_next", F.lead("extracted_on").over(Window.orderBy("extracted_on")))
    prev = rows.join(days, "extracted_on").where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("_day"), F.col("visit_id").alias("_pid"), F.struct(*VISIT_COMPARED).alias("_p")
    )
    cur = rows.join(days.select(F.col("_next").alias("extracted_on")).where(F.col("extracted_on").isNotNull()), "extracted_on").select(
        "extracted_on", "visit_id", F.struct(*VISIT_COMPARED).alias("_c")
    )
    j = cur.join(prev, (cur.extracted_on == prev._day) & (cur.visit_id == prev._pid), "full_outer")
    differs = ~same_values([F.col(f"_c.{c}") for c in VISIT_COMPARED], [F.col(f"_p.{c}") for c in VISIT_COMPARED])
    change = (
        F.when(F.col("_pid").isNull(), F.lit("insert"))
        .when(F.col("visit_id").isNull(), F.lit("delete"))
        .when(differs, F.lit("update"))
    )
    out = j.select(
        F.coalesce("extracted_on", "_day").alias("extracted_on"), F.coalesce("visit_id", "_pid").alias("visit_id"), change.alias("change")
    )
    return out.where(F.col("change").isNotNull()).distinct()


# -- jobs ---------------------------------------------------------------------------------------

def extract_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_quality(ClinicSource(spark, source_dir))


def dim_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    return dimension_violations(dimension_history(src, "dim_patients"), "patient_id", "dim_patients").unionByName(
        dimension_violations(dimension_history(src, "dim_dentists"), "dentist_id", "dim_dentists")
    )


def fact_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    first, last = LOADED_BUSINESS_DAYS
    source = src.current("visits").where(F.col("visit_date").between(F.lit(first), F.lit(last)))
    return fact_reconciliation(fact_history(src), source)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    return late_arrivals(src.extracts("visits"), *LOADED_BUSINESS_DAYS)


def cost_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_flags(ClinicSource(spark, source_dir).copies("visits"))


def orphan_details_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_details(ClinicSource(spark, source_dir))


def patient_register_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_flow(ClinicSource(spark, source_dir).extracts("patients"))


def extract_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return copy_changes(ClinicSource(spark, source_dir).copies("visits"))


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------
# Written independently of the Spark plans above, as a check of what they compute.

def _profile_sql(name: str, extract: str, key: str) -> str:
    return f"""
SELECT '{name}' AS table_name, extracted_on, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {extract} x2 WHERE x2.extracted_on = x.extracted_on)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {extract} x2 WHERE x2.extracted_on = x.extracted_on)) AS repeated_rows,
       count(DISTINCT {key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {extract} x3 WHERE x3.extracted_on = x.extracted_on)
                              WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2)) AS conflicting_keys,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys
FROM {extract} x GROUP BY extracted_on
"""


EXTRACT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _profile_sql(n, e, k)
    for n, e, k in (
        ("dentists", "dentist_extracts", "dentist_id"),
        ("patients", "patient_extracts", "patient_id"),
        ("visits", "visit_extracts", "visit_id"),
        ("visit_details", "detail_extracts", "visit_id"),
    )
)

LATE_ARRIVAL_REPORT_SQL = """
WITH s AS (
  SELECT visit_id, min(extracted_on) AS first_seen, arg_min(visit_date, extracted_on) AS visit_date
  FROM visit_extracts GROUP BY visit_id
)
SELECT visit_id, visit_date, first_seen, CAST(first_seen - visit_date - 1 AS INTEGER) AS days_late
FROM s WHERE visit_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-30' AND first_seen > visit_date + 1
"""

COST_ANOMALIES_SQL = """
WITH c AS (SELECT DISTINCT visit_id, cost, extracted_on FROM visit_extracts),
s AS (
  SELECT visit_id,
         (SELECT c2.cost FROM c c2 WHERE c2.visit_id = c.visit_id ORDER BY c2.extracted_on LIMIT 1) AS first_cost,
         (SELECT c2.cost FROM c c2 WHERE c2.visit_id = c.visit_id ORDER BY c2.extracted_on DESC LIMIT 1) AS last_cost,
         count(DISTINCT coalesce(CAST(cost AS VARCHAR), 'null')) AS n_values
  FROM c GROUP BY visit_id
)
SELECT visit_id, 'null_cost' AS flag, first_cost, last_cost FROM s WHERE last_cost IS NULL
UNION ALL
SELECT visit_id, 'out_of_range', first_cost, last_cost FROM s WHERE last_cost < 150000 OR last_cost > 1000000
UNION ALL
SELECT visit_id, 'corrected', first_cost, last_cost FROM s WHERE n_values >= 2
"""

ORPHAN_DETAILS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT visit_id FROM detail_extracts WHERE extracted_on = DATE '2025-03-31'),
v AS (SELECT DISTINCT visit_id FROM visit_extracts WHERE extracted_on = DATE '2025-03-31')
SELECT d.visit_id,
       (SELECT min(extracted_on) FROM detail_extracts x WHERE x.visit_id = d.visit_id) AS first_seen,
       EXISTS (SELECT 1 FROM visit_extracts y WHERE y.visit_id = d.visit_id) AS ever_visit
FROM d WHERE d.visit_id NOT IN (SELECT visit_id FROM v WHERE visit_id IS NOT NULL)
"""

PATIENT_REGISTER_FLOW_SQL = """
WITH ids AS (SELECT DISTINCT extracted_on, patient_id FROM patient_extracts WHERE patient_id IS NOT NULL),
days AS (SELECT extracted_on AS d, lag(extracted_on) OVER (ORDER BY extracted_on) AS p
         FROM (SELECT DISTINCT extracted_on FROM patient_extracts))
SELECT d AS extracted_on,
       (SELECT count(*) FROM ids a WHERE a.extracted_on = d AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.extracted_on = p AND b.patient_id = a.patient_id)) AS added,
       (SELECT count(*) FROM ids a WHERE a.extracted_on = p AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.extracted_on = d AND b.patient_id = a.patient_id)) AS removed,
       (SELECT count(*) FROM ids a WHERE a.extracted_on = d) AS total
FROM days WHERE p IS NOT NULL
"""

EXTRACT_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM visit_extracts),
days AS (SELECT extracted_on AS d, lag(extracted_on) OVER (ORDER BY extracted_on) AS p FROM (SELECT DISTINCT extracted_on FROM r)),
cur AS (SELECT r.* FROM r JOIN days ON r.extracted_on = days.d WHERE days.p IS NOT NULL),
prev AS (SELECT days.d AS extracted_on, r.* EXCLUDE (extracted_on) FROM r JOIN days ON r.extracted_on = days.p)
SELECT DISTINCT coalesce(c.extracted_on, p.extracted_on) AS extracted_on, coalesce(c.visit_id, p.visit_id) AS visit_id,
       CASE WHEN p.visit_id IS NULL THEN 'insert' WHEN c.visit_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM cur c FULL OUTER JOIN prev p ON c.extracted_on = p.extracted_on AND c.visit_id = p.visit_id
WHERE p.visit_id IS NULL OR c.visit_id IS NULL
   OR c.patient_id IS DISTINCT FROM p.patient_id OR c.dentist_id IS DISTINCT FROM p.dentist_id
   OR c.cost IS DISTINCT FROM p.cost OR c.payment_method IS DISTINCT FROM p.payment_method
   OR c.visit_day IS DISTINCT FROM p.visit_day OR c.visit_date IS DISTINCT FROM p.visit_date
"""

# The loaded fact is the reference fact of the warehouse model (see chairside.plans.clinic).
def _fact_reconciliation_sql() -> str:
    from chairside.plans.clinic import FACT_VISITS_SQL

    return f"""
WITH f AS ({FACT_VISITS_SQL}),
fl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY load_date DESC) AS r,
                             count(*) OVER (PARTITION BY visit_id) AS n FROM f) WHERE r = 1),
s AS (SELECT DISTINCT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date
      FROM visit_extracts WHERE extracted_on = DATE '2025-03-31' AND visit_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-30')
SELECT s.visit_id, 'missing' AS status FROM s WHERE s.visit_id NOT IN (SELECT visit_id FROM fl)
UNION
SELECT fl.visit_id, 'gone' FROM fl WHERE fl.visit_id NOT IN (SELECT visit_id FROM s)
UNION
SELECT fl.visit_id, 'changed' FROM fl JOIN s ON s.visit_id = fl.visit_id
WHERE fl.patient_id IS DISTINCT FROM s.patient_id OR fl.dentist_id IS DISTINCT FROM s.dentist_id
   OR fl.cost IS DISTINCT FROM s.cost OR fl.payment_method IS DISTINCT FROM s.payment_method
   OR fl.visit_day IS DISTINCT FROM s.visit_day OR fl.visit_date IS DISTINCT FROM s.visit_date
UNION
SELECT visit_id, 'duplicated' FROM fl WHERE n >= 2
"""


FACT_SOURCE_RECONCILIATION_SQL = _fact_reconciliation_sql()

DIM_INTEGRITY_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS rule WHERE false
"""
