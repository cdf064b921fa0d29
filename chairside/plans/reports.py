"""Reports over the clinic's current source state (the latest daily copy).

Each report is a transform from DataFrames to a DataFrame, plus a job that reads the
delivered tables from a folder. Aggregations run partial aggregation before their
shuffle, so a hot dentist or day costs no more than any other; windows run only over
already aggregated rows or per patient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.columns import (
    age_band,
    canonical_payment,
    completed_years,
    district,
    full_name,
    month_start,
    postal_code,
    roster_covers,
    strip_spaces,
    utc_date,
    weekday_name,
)
from chairside.operators.ordered import previous_in_group
from chairside.sources.extracts import LAST_EXTRACT_DAY, ClinicSource

# Last business day the latest copy can hold complete: the day before the latest extract.
LAST_BUSINESS_DAY = LAST_EXTRACT_DAY - dt.timedelta(days=1)


def _revenue(c: str = "cost") -> F.Column:
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint"))


def visits_with_details(visits: DataFrame, details: DataFrame) -> DataFrame:
    """Visits joined to their details; unmatched rows on either side are left out."""
    return visits.join(details.drop("note"), "visit_id")


# -- revenue and workload ---------------------------------------------------------------

def revenue_by_dentist_day(visits: DataFrame) -> DataFrame:
    return visits.groupBy("visit_date", "dentist_id").agg(
        F.count(F.lit(1)).alias("visits"),
        _revenue().alias("revenue"),
        F.count_if(F.col("cost").isNull()).alias("null_cost_visits"),
    )


def revenue_by_month_payment(visits: DataFrame) -> DataFrame:
    monthly = (
        visits.select(month_start("visit_date").alias("month"), canonical_payment("payment_method").alias("payment"), "cost")
        .groupBy("month", "payment")
        .agg(F.count(F.lit(1)).alias("visits"), _revenue().alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def payment_spelling_counts(visits: DataFrame, feed: DataFrame) -> DataFrame:
    rows = visits.select(F.lit("visits").alias("source"), "payment_method").unionByName(
        feed.distinct().select(F.lit("feed").alias("source"), "payment_method")
    )
    return rows.groupBy("source", F.col("payment_method").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "source", "raw", canonical_payment("raw").alias("payment"), "rows"
    )


def workload_by_weekday(visits: DataFrame) -> DataFrame:
    return (
        visits.where(F.col("dentist_id").isNotNull())
        .withColumn("weekday", weekday_name("visit_date"))
        .groupBy("dentist_id", "weekday")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients"), F.avg("cost").alias("avg_cost"))
    )


def top_dentists_per_month(visits: DataFrame, k: int = 3) -> DataFrame:
    monthly = (
        visits.where(F.col("dentist_id").isNotNull())
        .groupBy(month_start("visit_date").alias("month"), "dentist_id")
        .agg(_revenue().alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("dentist_id"))
    return monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("month", "rank", "dentist_id", "revenue")


def running_revenue(visits: DataFrame) -> DataFrame:
    daily = visits.where(F.col("dentist_id").isNotNull()).groupBy("dentist_id", "visit_date").agg(_revenue().alias("revenue"))
    w = Window.partitionBy("dentist_id").orderBy("visit_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("revenue").over(w))


def roster_check(visits: DataFrame, dentists: DataFrame) -> DataFrame:
    roster = dentists.select(F.col("dentist_id").cast("int").alias("dentist_id"), "workdays")
    v = visits.where(F.col("dentist_id").isNotNull()).join(roster, "dentist_id", "left")
    covered = roster_covers("workdays", "visit_date")
    agg = v.groupBy("dentist_id").agg(
        F.first("workdays", ignorenulls=True).alias("workdays"),
        F.count(F.lit(1)).alias("visits"),
        F.count_if(covered.isNull()).alias("_unknown"),
        F.count_if(~covered).alias("_off"),
    )
    return agg.select(
        "dentist_id", "workdays", "visits",
        F.when(F.col("_unknown") == 0, F.col("_off")).alias("off_roster"),
    )


# -- treatments ---------------------------------------------------------------------------

def treatment_share_by_month(joined: DataFrame) -> DataFrame:
    monthly = joined.groupBy(month_start("visit_date").alias("month"), "treatment").agg(F.count(F.lit(1)).alias("visits"))
    return monthly.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("month")))


def follow_up_rates(details: DataFrame) -> DataFrame:
    return (
        details.groupBy("diagnose", "treatment")
        .agg(F.count(F.lit(1)).alias("details"), F.count_if(F.col("follow_up_required") == 1).alias("follow_ups"))
        .withColumn("rate", F.col("follow_ups") / F.col("details"))
    )


def cost_range_by_treatment(joined: DataFrame) -> DataFrame:
    return joined.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("cost").alias("priced"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.avg("cost").alias("avg_cost"),
    )


def treatments_by_age_band(joined: DataFrame, patients: DataFrame) -> DataFrame:
    born = patients.select("patient_id", "date_of_birth")
    with_age = joined.join(born, "patient_id", "left").withColumn(
        "band", age_band(completed_years("date_of_birth", "visit_date"))
    )
    return with_age.groupBy("band", "treatment").agg(F.count(F.lit(1)).alias("visits"))


def missed_follow_up_visits(joined: DataFrame, visits: DataFrame, observed_until: dt.date = LAST_BUSINESS_DAY, days: int = 30) -> DataFrame:
    """Visits needing a follow-up whose patient had no visit within ``days`` days after.

    The next distinct visit date after each of a patient's dates comes from
    ``previous_in_group`` over dates in reverse, which splits a very busy patient across
    tasks; a follow-up is missed when that date is absent or too late.
    """
    nxt = next_visit_dates(visits).withColumnRenamed("next_visit_date", "next_date")
    due = joined.where(
        (F.col("follow_up_required") == 1) & (F.date_add("visit_date", days) <= F.lit(observed_until))
    )
    out = due.join(nxt, ["patient_id", "visit_date"], "left").where(
        F.col("next_date").isNull() | (F.col("next_date") > F.date_add("visit_date", days))
    )
    return out.select("visit_id", "patient_id", "dentist_id", "visit_date", "treatment")


# -- patients -----------------------------------------------------------------------------

def visit_summary(visits: DataFrame) -> DataFrame:
    return visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        _revenue().alias("spend"),
    )


def top_spenders(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patients with the highest spend (ties by lower id); a per-partition top-k."""
    best = visit_summary(visits).orderBy(F.desc("spend"), F.asc("patient_id")).limit(k)
    w = Window.orderBy(F.desc("spend"), F.asc("patient_id"))
    return best.select(F.row_number().over(w).alias("rank"), "patient_id", "spend", "visits")


def previous_visits(visits: DataFrame) -> DataFrame:
    """Each visit with the same patient's previous visit (by date, then id) and the days between."""
    v = visits.select("visit_id", "patient_id", "visit_date")
    prev = previous_in_group(v, "patient_id", ["visit_date", "visit_id"], ["visit_id", "visit_date"])
    return prev.select(
        "visit_id", "patient_id", "visit_date", "prev_visit_id",
        F.datediff("visit_date", "prev_visit_date").alias("gap_days"),
    )


def next_visit_dates(visits: DataFrame) -> DataFrame:
    """Each distinct (patient, visit date) with the patient's next distinct visit date."""
    dates = visits.select("patient_id", "visit_date").distinct().withColumn("_back", -F.unix_date("visit_date"))
    nxt = previous_in_group(dates, "patient_id", ["_back"], ["visit_date"], prefix="next_")
    return nxt.select("patient_id", "visit_date", "next_visit_date")


def episodes(visits: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each visit's episode: a run of visits of one patient without a pause of more than ``gap_days``.

    Episodes follow from the days on which a patient came. These are counted first, so the
    ordered windows hold one row per day, however many visits a patient has, and the visits join back
    by patient and day, which spreads a very busy patient over many tasks.
    """
    days = visits.groupBy("patient_id", "visit_date").agg(F.count(F.lit(1)).alias("_visits"))
    by_day = Window.partitionBy("patient_id").orderBy("visit_date")
    before = F.lag("visit_date").over(by_day)
    starts = days.withColumn("_start", F.when(before.isNull() | (F.datediff("visit_date", before) > gap_days), 1).otherwise(0))
    numbered = starts.withColumn("episode_no", F.sum("_start").over(by_day).cast("int"))
    ep = Window.partitionBy("patient_id", "episode_no")
    found = numbered.select(
        F.col("patient_id").alias("_patient"), F.col("visit_date").alias("_day"), "episode_no",
        F.min("visit_date").over(ep).alias("episode_start"),
        F.sum("_visits").over(ep).alias("episode_visits"),
    )
    same = F.col("patient_id").eqNullSafe(F.col("_patient")) & F.col("visit_date").eqNullSafe(F.col("_day"))
    return visits.select("visit_id", "patient_id", "visit_date").join(found, same).select(
        "visit_id", "patient_id", "episode_no", "episode_start", "episode_visits",
    )


def cohorts(visits: DataFrame) -> DataFrame:
    first = visits.groupBy("patient_id").agg(month_start(F.min("visit_date")).alias("cohort"))
    months = visits.select("patient_id", month_start("visit_date").alias("month")).distinct()
    j = months.join(first, "patient_id").withColumn(
        "months_since", (F.months_between("month", "cohort")).cast("int")
    )
    counts = j.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("patients"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("patients"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size)


def rolling_active_patients(visits: DataFrame, first: dt.date, last: dt.date, days: int = 30) -> DataFrame:
    """Distinct patients and visits in the trailing ``days`` days, for every calendar day.

    Instead of copying each visit into every window that holds it, each (patient, date)
    marks the days it newly covers with +1 at its date and -1 where its coverage ends (the
    patient's next visit date, or ``days`` later). A running sum over the few calendar days
    then gives the count; the per-day sums are tiny, so the ordered window over them is cheap.
    """
    spark = visits.sparkSession
    nxt = F.col("next_visit_date")
    cover = next_visit_dates(visits).withColumn(
        "_end", F.least(F.date_add("visit_date", days), F.coalesce(nxt, F.date_add("visit_date", days)))
    )
    patient_delta = cover.select(F.col("visit_date").alias("day"), F.lit(1).alias("dp")).unionByName(
        cover.select(F.col("_end").alias("day"), F.lit(-1).alias("dp"))
    )
    daily_visits = visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("n"))
    visit_delta = daily_visits.select(F.col("visit_date").alias("day"), F.col("n").alias("dv")).unionByName(
        daily_visits.select(F.date_add("visit_date", days).alias("day"), (-F.col("n")).alias("dv"))
    )
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    deltas = (
        patient_delta.select("day", F.col("dp").cast("bigint").alias("dp"), F.lit(0).cast("bigint").alias("dv"))
        .unionByName(visit_delta.select("day", F.lit(0).cast("bigint").alias("dp"), F.col("dv").cast("bigint")))
        .unionByName(calendar.select("day", F.lit(0).cast("bigint").alias("dp"), F.lit(0).cast("bigint").alias("dv")))
        .groupBy("day")
        .agg(F.sum("dp").alias("dp"), F.sum("dv").alias("dv"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = deltas.select("day", F.sum("dp").over(w).alias("active_patients"), F.sum("dv").over(w).alias("visits_window"))
    return running.where(F.col("day").between(F.lit(first), F.lit(last)))


def patient_profiles(patients: DataFrame, visits: DataFrame, details: DataFrame) -> DataFrame:
    summary = visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        _revenue().alias("spend"),
        F.max("visit_date").alias("last_visit"),
        F.max(F.struct("visit_date", "visit_id")).alias("_last"),
    )
    last = summary.select("patient_id", "visits", "spend", "last_visit", F.col("_last.visit_id").alias("visit_id"))
    last = last.join(details.select("visit_id", "treatment", "follow_up_required"), "visit_id", "left")
    prof = patients.select("patient_id", full_name("first_name", "last_name").alias("fullname"), "complaint").join(
        last, "patient_id", "left"
    )
    return prof.select(
        "patient_id", "fullname", "complaint",
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("spend", F.lit(0)).cast("bigint").alias("spend"),
        "last_visit",
        F.col("treatment").alias("last_treatment"),
        (F.col("follow_up_required") == 1).alias("follow_up_open"),
    )


def address_split(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id", district("address").alias("district"), postal_code("address").alias("postal_code"))


def phone_cleanup(patients: DataFrame) -> DataFrame:
    clean = strip_spaces("phone")
    return patients.select(
        "patient_id", "phone", clean.alias("phone_clean"), F.coalesce(clean != F.col("phone"), F.lit(False)).alias("changed")
    )


def revenue_by_district(visits: DataFrame, patients: DataFrame) -> DataFrame:
    areas = address_split(patients).select("patient_id", "district")
    v = visits.join(areas, "patient_id", "left")
    return v.groupBy(month_start("visit_date").alias("month"), "district").agg(
        F.count(F.lit(1)).alias("visits"), _revenue().alias("revenue"), F.count_distinct("patient_id").alias("patients")
    )


def feed_date_parts(feed: DataFrame) -> DataFrame:
    rows = feed.dropDuplicates(["visit_id", "arrived_at"])
    arrival = utc_date("arrived_at")
    return rows.select(
        "visit_id", "arrived_at",
        arrival.alias("arrival_date"),
        weekday_name(arrival).alias("arrival_weekday"),
        F.when(F.col("visit_day").isNotNull(), F.col("visit_day") == weekday_name("visit_date")).alias("day_consistent"),
    )


# -- approximate reports -----------------------------------------------------------------------

def approx_patients_by_dentist_month(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per dentist and month from mergeable HyperLogLog++ sketches."""
    return (
        visits.where(F.col("dentist_id").isNotNull())
        .groupBy(month_start("visit_date").alias("month"), "dentist_id")
        .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_est"))
    )


def approx_cost_quantiles(joined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of cost per treatment from Spark's quantile sketch."""
    priced = joined.where(F.col("cost").isNotNull())
    return priced.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cost", [0.5, 0.9], accuracy).alias("_q"),
    ).select("treatment", "n", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))


# -- jobs ---------------------------------------------------------------------------------------

def _src(spark: SparkSession, source_dir: str) -> ClinicSource:
    return ClinicSource(spark, source_dir)


def daily_revenue_by_dentist(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_dentist_day(_src(spark, source_dir).current("visits"))


def monthly_revenue_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_month_payment(_src(spark, source_dir).current("visits"))


def payment_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return payment_spelling_counts(src.current("visits"), src.feed())


def dentist_utilization_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return workload_by_weekday(_src(spark, source_dir).current("visits"))


def top_dentists_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_dentists_per_month(_src(spark, source_dir).current("visits"))


def revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_revenue(_src(spark, source_dir).current("visits"))


def roster_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return roster_check(src.current("visits"), src.current("dentists"))


def treatment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return treatment_share_by_month(visits_with_details(src.current("visits"), src.current("visit_details")))


def follow_up_rate_by_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    return follow_up_rates(_src(spark, source_dir).current("visit_details"))


def cost_by_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return cost_range_by_treatment(visits_with_details(src.current("visits"), src.current("visit_details")))


def age_band_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    joined = visits_with_details(src.current("visits"), src.current("visit_details"))
    return treatments_by_age_band(joined, src.current("patients"))


def missed_follow_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    visits = src.current("visits")
    return missed_follow_up_visits(visits_with_details(visits, src.current("visit_details")), visits)


def patient_visit_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_summary(_src(spark, source_dir).current("visits")).select(
        "patient_id", "visits", "first_visit", "last_visit", "spend"
    )


def top_patients_by_spend(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return top_spenders(_src(spark, source_dir).current("visits"), k)


def visit_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return previous_visits(_src(spark, source_dir).current("visits"))


def treatment_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes(_src(spark, source_dir).current("visits"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts(_src(spark, source_dir).current("visits"))


def active_patients_rolling(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = LAST_BUSINESS_DAY
) -> DataFrame:
    return rolling_active_patients(_src(spark, source_dir).current("visits"), first, last)


def patient_360(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return patient_profiles(src.current("patients"), src.current("visits"), src.current("visit_details"))


def address_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return address_split(_src(spark, source_dir).current("patients"))


def normalize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    return phone_cleanup(_src(spark, source_dir).current("patients"))


def district_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return revenue_by_district(src.current("visits"), src.current("patients"))


def visit_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_date_parts(_src(spark, source_dir).feed())


def approx_distinct_patients_by_dentist_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_patients_by_dentist_month(_src(spark, source_dir).current("visits"))


def approx_cost_quantiles_by_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return approx_cost_quantiles(visits_with_details(src.current("visits"), src.current("visit_details")))


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------
# Written independently of the Spark plans above, as a check of what they compute.

CURRENT_VISITS = """(SELECT DISTINCT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date
  FROM visit_extracts WHERE extracted_on = DATE '2025-03-31')"""
CURRENT_DETAILS = """(SELECT DISTINCT visit_id, diagnose, treatment, CAST(follow_up_required AS INTEGER) AS follow_up_required, note
  FROM detail_extracts WHERE extracted_on = DATE '2025-03-31')"""
CURRENT_PATIENTS = """(SELECT DISTINCT patient_id, complaint, first_name, last_name, date_of_birth, address, phone
  FROM patient_extracts WHERE extracted_on = DATE '2025-03-31')"""
PAYMENT_CASE = """CASE WHEN payment_method IS NULL THEN 'Unknown'
  WHEN lower(trim(payment_method)) = 'cash' THEN 'Cash' WHEN lower(trim(payment_method)) = 'qr' THEN 'QR'
  WHEN lower(trim(payment_method)) = 'debit' THEN 'Debit' WHEN lower(trim(payment_method)) = 'transfer' THEN 'Transfer'
  ELSE 'Other' END"""

DAILY_REVENUE_BY_DENTIST_SQL = f"""
SELECT visit_date, dentist_id, count(*) AS visits, CAST(coalesce(sum(cost), 0) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE cost IS NULL) AS null_cost_visits
FROM {CURRENT_VISITS} v GROUP BY visit_date, dentist_id
"""

MONTHLY_REVENUE_BY_PAYMENT_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, {PAYMENT_CASE} AS payment,
         count(*) AS visits, CAST(coalesce(sum(cost), 0) AS BIGINT) AS revenue
  FROM {CURRENT_VISITS} v GROUP BY ALL
)
SELECT month, payment, visits, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY month) END AS share
FROM g
"""

PAYMENT_SPELLINGS_SQL = f"""
WITH r AS (
  SELECT 'visits' AS source, payment_method FROM {CURRENT_VISITS} v
  UNION ALL
  SELECT 'feed' AS source, payment_method FROM (SELECT DISTINCT * FROM visit_feed) f
)
SELECT source, payment_method AS raw, {PAYMENT_CASE} AS payment, count(*) AS rows FROM r GROUP BY source, payment_method
"""

DENTIST_UTILIZATION_BY_WEEKDAY_SQL = f"""
SELECT dentist_id, strftime(visit_date, '%A') AS weekday, count(*) AS visits, count(DISTINCT patient_id) AS patients,
       avg(cost) AS avg_cost
FROM {CURRENT_VISITS} v WHERE dentist_id IS NOT NULL GROUP BY ALL
"""

TOP_DENTISTS_BY_REVENUE_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, dentist_id, CAST(coalesce(sum(cost), 0) AS BIGINT) AS revenue
  FROM {CURRENT_VISITS} v WHERE dentist_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, dentist_id) AS rank FROM g
)
SELECT month, CAST(rank AS INTEGER) AS rank, dentist_id, revenue FROM r WHERE rank <= 3
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH g AS (
  SELECT dentist_id, visit_date, CAST(coalesce(sum(cost), 0) AS BIGINT) AS revenue
  FROM {CURRENT_VISITS} v WHERE dentist_id IS NOT NULL GROUP BY ALL
)
SELECT dentist_id, visit_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY dentist_id ORDER BY visit_date) AS BIGINT) AS cumulative
FROM g
"""

ROSTER_CONFORMANCE_SQL = f"""
WITH d AS (
  SELECT DISTINCT CAST(dentist_id AS INTEGER) AS dentist_id, workdays FROM dentist_extracts WHERE extracted_on = DATE '2025-03-31'
), j AS (
  SELECT v.dentist_id, d.workdays, isodow(v.visit_date) - 1 AS idx,
         coalesce(regexp_full_match(d.workdays, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) - (Mon|Tue|Wed|Thu|Fri|Sat|Sun)'), false) AS ok,
         list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], split_part(d.workdays, ' - ', 1)) - 1 AS f,
         list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], split_part(d.workdays, ' - ', 2)) - 1 AS l
  FROM {CURRENT_VISITS} v LEFT JOIN d ON v.dentist_id = d.dentist_id
  WHERE v.dentist_id IS NOT NULL
)
SELECT dentist_id, any_value(workdays) AS workdays, count(*) AS visits,
       CASE WHEN bool_and(ok) THEN count(*) FILTER (WHERE NOT (CASE WHEN f <= l THEN idx BETWEEN f AND l ELSE idx >= f OR idx <= l END)) END AS off_roster
FROM j GROUP BY dentist_id
"""

TREATMENT_MIX_BY_MONTH_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', v.visit_date) AS DATE) AS month, d.treatment, count(*) AS visits
  FROM {CURRENT_VISITS} v JOIN {CURRENT_DETAILS} d ON v.visit_id = d.visit_id GROUP BY ALL
)
SELECT month, treatment, visits, visits / sum(visits) OVER (PARTITION BY month) AS share FROM g
"""

FOLLOW_UP_RATE_BY_TREATMENT_SQL = f"""
SELECT diagnose, treatment, count(*) AS details, count(*) FILTER (WHERE follow_up_required = 1) AS follow_ups,
       count(*) FILTER (WHERE follow_up_required = 1) / count(*) AS rate
FROM {CURRENT_DETAILS} d GROUP BY diagnose, treatment
"""

COST_BY_TREATMENT_SQL = f"""
SELECT d.treatment, count(*) AS visits, count(v.cost) AS priced, min(v.cost) AS min_cost, max(v.cost) AS max_cost,
       avg(v.cost) AS avg_cost
FROM {CURRENT_VISITS} v JOIN {CURRENT_DETAILS} d ON v.visit_id = d.visit_id GROUP BY d.treatment
"""

AGE_BAND_TREATMENT_SQL = f"""
WITH j AS (
  SELECT d.treatment, v.visit_date, p.date_of_birth AS b
  FROM {CURRENT_VISITS} v JOIN {CURRENT_DETAILS} d ON v.visit_id = d.visit_id
  LEFT JOIN {CURRENT_PATIENTS} p ON p.patient_id = v.patient_id
), a AS (
  SELECT treatment, year(visit_date) - year(b)
         - CASE WHEN month(visit_date) < month(b) OR (month(visit_date) = month(b) AND day(visit_date) < day(b)) THEN 1 ELSE 0 END AS age
  FROM j
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age <= 29 THEN '18-29'
            WHEN age <= 44 THEN '30-44' WHEN age <= 60 THEN '45-60' ELSE '>60' END AS band,
       treatment, count(*) AS visits
FROM a GROUP BY ALL
"""

MISSED_FOLLOW_UPS_SQL = f"""
WITH v AS {CURRENT_VISITS},
j AS (SELECT v.*, d.treatment, d.follow_up_required FROM v JOIN {CURRENT_DETAILS} d ON v.visit_id = d.visit_id)
SELECT visit_id, patient_id, dentist_id, visit_date, treatment FROM j
WHERE follow_up_required = 1 AND visit_date + 30 <= DATE '2025-03-30'
  AND NOT EXISTS (SELECT 1 FROM v v2 WHERE v2.patient_id = j.patient_id
                  AND v2.visit_date > j.visit_date AND v2.visit_date <= j.visit_date + 30)
"""

PATIENT_VISIT_FREQUENCY_SQL = f"""
SELECT patient_id, count(*) AS visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS spend
FROM {CURRENT_VISITS} v GROUP BY patient_id
"""

TOP_PATIENTS_BY_SPEND_SQL = f"""
WITH g AS (
  SELECT patient_id, CAST(coalesce(sum(cost), 0) AS BIGINT) AS spend, count(*) AS visits FROM {CURRENT_VISITS} v GROUP BY patient_id
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, patient_id) AS INTEGER) AS rank, patient_id, spend, visits
FROM g ORDER BY spend DESC, patient_id LIMIT 10
"""

VISIT_GAP_DAYS_SQL = f"""
SELECT visit_id, patient_id, visit_date,
       lag(visit_id) OVER w AS prev_visit_id, CAST(visit_date - lag(visit_date) OVER w AS INTEGER) AS gap_days
FROM {CURRENT_VISITS} v WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date, visit_id)
"""

TREATMENT_EPISODES_SQL = f"""
WITH s AS (
  SELECT visit_id, patient_id, visit_date,
         CASE WHEN lag(visit_date) OVER w IS NULL OR visit_date - lag(visit_date) OVER w > 30 THEN 1 ELSE 0 END AS st
  FROM {CURRENT_VISITS} v WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date, visit_id)
), e AS (
  SELECT *, CAST(sum(st) OVER (PARTITION BY patient_id ORDER BY visit_date, visit_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS episode_no FROM s
)
SELECT visit_id, patient_id, episode_no,
       min(visit_date) OVER (PARTITION BY patient_id, episode_no) AS episode_start,
       count(*) OVER (PARTITION BY patient_id, episode_no) AS episode_visits
FROM e
"""

COHORT_RETENTION_SQL = f"""
WITH v AS {CURRENT_VISITS},
c AS (SELECT patient_id, CAST(date_trunc('month', min(visit_date)) AS DATE) AS cohort FROM v GROUP BY patient_id),
m AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', visit_date) AS DATE) AS month FROM v),
g AS (
  SELECT cohort, CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS months_since,
         count(DISTINCT m.patient_id) AS patients
  FROM m JOIN c USING (patient_id) GROUP BY ALL
)
SELECT cohort, months_since, patients, max(CASE WHEN months_since = 0 THEN patients END) OVER (PARTITION BY cohort) AS cohort_size FROM g
"""

ACTIVE_PATIENTS_ROLLING_SQL = f"""
WITH v AS {CURRENT_VISITS},
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-03-30', INTERVAL 1 DAY) t(d))
SELECT day, count(DISTINCT v.patient_id) AS active_patients, count(v.visit_id) AS visits_window
FROM days LEFT JOIN v ON v.visit_date BETWEEN day - 29 AND day
GROUP BY day
"""

PATIENT_360_SQL = f"""
WITH v AS {CURRENT_VISITS},
s AS (
  SELECT patient_id, count(*) AS visits, CAST(coalesce(sum(cost), 0) AS BIGINT) AS spend, max(visit_date) AS last_visit
  FROM v GROUP BY patient_id
),
l AS (
  SELECT patient_id, visit_id FROM (
    SELECT patient_id, visit_id, row_number() OVER (PARTITION BY patient_id ORDER BY visit_date DESC, visit_id DESC) AS r FROM v
  ) WHERE r = 1
)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS fullname, p.complaint,
       coalesce(s.visits, 0) AS visits, coalesce(s.spend, 0) AS spend, s.last_visit,
       d.treatment AS last_treatment, d.follow_up_required = 1 AS follow_up_open
FROM {CURRENT_PATIENTS} p
LEFT JOIN s ON s.patient_id = p.patient_id
LEFT JOIN l ON l.patient_id = p.patient_id
LEFT JOIN {CURRENT_DETAILS} d ON d.visit_id = l.visit_id
"""

ADDRESS_PARTS_SQL = f"""
WITH t AS (
  SELECT patient_id, CASE WHEN strpos(address, 'Kec. ') > 0 THEN substr(address, strpos(address, 'Kec. ') + 5) END AS tail
  FROM {CURRENT_PATIENTS} p
)
SELECT patient_id, trim(split_part(tail, ',', 1)) AS district,
       nullif(regexp_extract(tail, '(^|[^0-9])([0-9]{{5}})([^0-9]|$)', 2), '') AS postal_code
FROM t
"""

NORMALIZE_PHONE_SQL = f"""
SELECT patient_id, phone, replace(phone, ' ', '') AS phone_clean, coalesce(replace(phone, ' ', '') <> phone, false) AS changed
FROM {CURRENT_PATIENTS} p
"""

DISTRICT_REVENUE_SQL = f"""
WITH a AS (
  SELECT patient_id, trim(split_part(substr(address, strpos(address, 'Kec. ') + 5), ',', 1)) AS district
  FROM {CURRENT_PATIENTS} p WHERE strpos(address, 'Kec. ') > 0
)
SELECT CAST(date_trunc('month', v.visit_date) AS DATE) AS month, a.district, count(*) AS visits,
       CAST(coalesce(sum(v.cost), 0) AS BIGINT) AS revenue, count(DISTINCT v.patient_id) AS patients
FROM {CURRENT_VISITS} v LEFT JOIN a ON a.patient_id = v.patient_id GROUP BY ALL
"""

VISIT_DATE_PARTS_SQL = """
WITH f AS (SELECT DISTINCT ON (visit_id, arrived_at) * FROM visit_feed)
SELECT visit_id, arrived_at, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
       strftime(CAST(timezone('UTC', arrived_at) AS DATE), '%A') AS arrival_weekday,
       CASE WHEN visit_day IS NULL THEN NULL ELSE visit_day = strftime(visit_date, '%A') END AS day_consistent
FROM f
"""
