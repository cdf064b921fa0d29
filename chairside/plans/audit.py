"""Audits over the daily copies and the history tables: what changed, when, and what was known then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.columns import roster_covers
from chairside.plans.clinic import (
    DIM_DENTISTS_SQL,
    DIM_VISIT_DETAILS_SQL,
    FACT_VISITS_LOOKBACK_SQL,
    FACT_VISITS_SQL,
    SNAPSHOT_SPAN,
    VISIT_COMPARED,
    dimension_history,
    fact_history,
    warehouse_after_loads,
)
from chairside.plans.serving import valid_on
from chairside.session import new_workspace
from chairside.sources.extracts import FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY, ClinicSource


def visit_states(copies: DataFrame, last: dt.date) -> DataFrame:
    """Daily copies as one row per visit state and unbroken run of days, valid from ``valid_from`` until before ``valid_to``.

    The days of a state are gathered before the shuffle, so repeated copies of an unchanged
    visit travel once per task. A run that reaches ``last`` is still open.
    """
    days = copies.groupBy(*VISIT_COMPARED).agg(F.array_sort(F.collect_set("extracted_on")).alias("days"))
    starts = F.filter("days", lambda d: ~F.array_contains("days", F.date_sub(d, 1)))
    ends = F.filter("days", lambda d: ~F.array_contains("days", F.date_add(d, 1)))
    runs = days.select(*VISIT_COMPARED, F.explode(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("run"))
    return runs.select(
        *VISIT_COMPARED, F.col("run.first").alias("valid_from"),
        F.when(F.col("run.last") < F.lit(last), F.date_add("run.last", 1)).alias("valid_to"),
    )


def rebuilt_copies(states: DataFrame, last: dt.date) -> DataFrame:
    """The daily copies that ``visit_states`` was made from, each row once."""
    until = F.coalesce(F.date_sub("valid_to", 1), F.lit(last))
    return states.select(*VISIT_COMPARED, F.explode(F.sequence("valid_from", until)).alias("extracted_on"))


def assert_same_copies(rebuilt: DataFrame, copies: DataFrame) -> None:
    """Fail unless both hold the same rows on every day, by row count and sum of row hashes."""

    def digests(rows: DataFrame, name: str) -> DataFrame:
        code = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in VISIT_COMPARED]).cast("decimal(20,0)")
        return rows.groupBy("extracted_on").agg(F.struct(F.count(F.lit(1)), F.sum(code)).alias(name))

    both = digests(rebuilt, "ours").join(digests(copies, "theirs"), "extracted_on", "full_outer")
    wrong = [r.extracted_on for r in both.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("extracted_on").collect()]
    if wrong:
        raise ValueError(f"rebuilt copies differ on {sorted(wrong)}")


def restated_revenue(copies: DataFrame) -> DataFrame:
    """Per extract day and visit date: yesterday's revenue, what was added, removed and corrected, and today's."""
    cost = F.struct("extracted_on", F.coalesce("cost", F.lit(0)).cast("bigint").alias("cost"))
    known = copies.groupBy("visit_id", "visit_date").agg(F.map_from_entries(F.collect_set(cost)).alias("costs"))
    # Each day of a visit is compared with the day before it and the day after it.
    touched = F.array_distinct(F.flatten(F.transform(F.map_keys("costs"), lambda d: F.array(d, F.date_add(d, 1)))))
    days = known.select("visit_date", "costs", F.explode(touched).alias("extracted_on")).select(
        "extracted_on", "visit_date",
        F.try_element_at("costs", F.date_sub("extracted_on", 1)).alias("before"), F.try_element_at("costs", "extracted_on").alias("now"),
    )

    def total(value: F.Column, when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")

    before, now = F.col("before"), F.col("now")
    return days.groupBy("extracted_on", "visit_date").agg(
        total(before, before.isNotNull()).alias("opening"), total(now, before.isNull()).alias("added"),
        total(-before, now.isNull()).alias("removed"), total(now - before, before.isNotNull() & now.isNotNull()).alias("corrected"),
        total(now, now.isNotNull()).alias("closing"),
    )


def cost_corrections(fact: DataFrame) -> DataFrame:
    """Fact rows whose cost differs from the same visit's row loaded before, next to that row."""
    earlier = Window.partitionBy("visit_id").orderBy("load_date")
    paired = fact.withColumn("old", F.lag(F.struct("load_date", "cost")).over(earlier))
    return paired.where(F.col("old").isNotNull() & ~F.col("cost").eqNullSafe(F.col("old.cost"))).select(
        "visit_id", "load_date", "visit_date", F.col("old.load_date").alias("corrected_load_date"), F.col("old.cost").alias("old_cost"),
        F.col("cost").alias("new_cost"), (F.col("cost").cast("bigint") - F.col("old.cost")).alias("difference"),
    )


def details_at_load(fact: DataFrame, details: DataFrame) -> DataFrame:
    """Every fact row with the visit detail that was stored last when the row was loaded."""
    following = F.lead("load_date").over(Window.partitionBy("visit_id").orderBy("load_date"))
    stored = details.withColumn("_until", following).withColumnRenamed("load_date", "detail_load_date").alias("d")
    same_visit = F.col("f.visit_id") == F.col("d.visit_id")
    valid = valid_on(F.col("f.load_date"), F.col("d.detail_load_date"), F.col("d._until"))
    return fact.alias("f").join(stored, same_visit & valid, "left").select(
        "f.visit_id", "f.load_date", "f.visit_date", "f.cost",
        "d.diagnose", "d.treatment", "d.follow_up_required", "d.note", "d.detail_load_date",
    )


def roster_periods(dentists: DataFrame) -> DataFrame:
    """Consecutive versions of a dentist with equal workdays and shift, merged into one period."""
    versions = Window.partitionBy("dentist_id").orderBy("load_date")
    roster = F.struct("workdays", "shift")
    starts = (F.row_number().over(versions) == 1) | ~roster.eqNullSafe(F.lag(roster).over(versions))
    numbered = dentists.withColumn("_starts", starts.cast("int")).withColumn("_period", F.sum("_starts").over(versions))
    return numbered.groupBy("dentist_id", "_period", "workdays", "shift").agg(
        F.min("load_date").alias("valid_from"), F.max_by("end_date", "load_date").alias("valid_to"),
    ).drop("_period")


def visits_per_roster(periods: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits of each roster period, and those outside its workdays; a business day is loaded the day after."""
    daily = visits.where("dentist_id is not null").groupBy(F.col("dentist_id").alias("_id"), "visit_date").agg(F.count(F.lit(1)).alias("n"))
    served = (F.col("dentist_id") == F.col("_id")) & valid_on(F.date_add("visit_date", 1), F.col("valid_from"), F.col("valid_to"))
    off = F.when(~roster_covers("workdays", "visit_date"), F.col("n")).otherwise(0)
    readable = roster_covers("workdays", F.lit(FIRST_EXTRACT_DAY)).isNotNull()
    keys = ["dentist_id", "workdays", "shift", "valid_from", "valid_to"]
    return periods.join(daily, served, "left").groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("visits"), F.coalesce(F.sum(off), F.lit(0)).alias("off_roster"),
    ).withColumn("off_roster", F.when(readable, F.col("off_roster")))


# -- jobs ---------------------------------------------------------------------------------------

def compact_visit_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all daily visit copies as dated states, and prove that every copy can be rebuilt from them."""
    copies = ClinicSource(spark, source_dir).copies("visits", FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY)
    path = new_workspace(spark, "visit-states")
    visit_states(copies, LAST_EXTRACT_DAY).write.parquet(path)
    states = spark.read.parquet(path)
    assert_same_copies(rebuilt_copies(states, LAST_EXTRACT_DAY), copies)
    return states


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each business day's revenue changed from one daily copy to the next."""
    copies = ClinicSource(spark, source_dir).extracts("visits").where(F.col("extracted_on").between(FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY))
    compared = F.col("extracted_on").between(FIRST_EXTRACT_DAY + dt.timedelta(days=1), LAST_EXTRACT_DAY)
    return restated_revenue(copies).where(compared)


def fact_visits_corrections(spark: SparkSession, source_dir: str, lookback_days: int = 3) -> DataFrame:
    """Cost corrections that loading with a lookback window picked up."""
    return cost_corrections(fact_history(ClinicSource(spark, source_dir), lookback_days=lookback_days))


def detail_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the visit detail known at its load."""
    tables = warehouse_after_loads(ClinicSource(spark, source_dir))
    return details_at_load(tables["fact_visits"], tables["dim_visit_details"])


def dentist_roster_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dentist's successive rosters and the visits served under them."""
    src = ClinicSource(spark, source_dir)
    return visits_per_roster(roster_periods(dimension_history(src, "dim_dentists")), src.current("visits"))


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------

COMPACT_VISIT_COPIES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM visit_extracts WHERE {SNAPSHOT_SPAN}),
m AS (SELECT *, extracted_on - CAST(row_number() OVER (
        PARTITION BY visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date ORDER BY extracted_on) AS INTEGER) AS island
      FROM c)
SELECT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date, min(extracted_on) AS valid_from,
       CASE WHEN max(extracted_on) < DATE '2025-03-31' THEN max(extracted_on) + 1 END AS valid_to
FROM m GROUP BY visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date, island
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH c AS (SELECT DISTINCT visit_id, visit_date, coalesce(cost, 0) AS cost, extracted_on FROM visit_extracts WHERE {SNAPSHOT_SPAN}),
p AS (SELECT visit_id, visit_date, cost, extracted_on + 1 AS extracted_on FROM c),
j AS (SELECT coalesce(c.extracted_on, p.extracted_on) AS extracted_on, coalesce(c.visit_date, p.visit_date) AS visit_date,
             p.cost AS was, c.cost AS now
      FROM c FULL JOIN p ON c.visit_id = p.visit_id AND c.visit_date = p.visit_date AND c.extracted_on = p.extracted_on)
SELECT extracted_on, visit_date, CAST(coalesce(sum(was), 0) AS BIGINT) AS opening,
       CAST(coalesce(sum(now) FILTER (WHERE was IS NULL), 0) AS BIGINT) AS added,
       CAST(-coalesce(sum(was) FILTER (WHERE now IS NULL), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(now - was), 0) AS BIGINT) AS corrected, CAST(coalesce(sum(now), 0) AS BIGINT) AS closing
FROM j WHERE extracted_on BETWEEN DATE '2025-03-03' AND DATE '2025-03-31' GROUP BY ALL
"""

FACT_VISITS_CORRECTIONS_SQL = f"""
SELECT a.visit_id, a.load_date, a.visit_date, b.load_date AS corrected_load_date, b.cost AS old_cost, a.cost AS new_cost,
       CAST(a.cost - b.cost AS BIGINT) AS difference
FROM ({FACT_VISITS_LOOKBACK_SQL}) a JOIN ({FACT_VISITS_LOOKBACK_SQL}) b ON a.visit_id = b.visit_id AND b.load_date < a.load_date
WHERE a.cost IS DISTINCT FROM b.cost AND NOT EXISTS (
  SELECT 1 FROM ({FACT_VISITS_LOOKBACK_SQL}) x WHERE x.visit_id = a.visit_id AND x.load_date > b.load_date AND x.load_date < a.load_date)
"""

DETAIL_AS_OF_SQL = f"""
WITH f AS ({FACT_VISITS_SQL}), d AS ({DIM_VISIT_DETAILS_SQL})
SELECT f.visit_id, f.load_date, f.visit_date, f.cost, d.diagnose, d.treatment, d.follow_up_required, d.note, d.load_date AS detail_load_date
FROM f ASOF LEFT JOIN d ON f.visit_id = d.visit_id AND f.load_date >= d.load_date
"""

DENTIST_ROSTER_HISTORY_SQL = f"""
WITH v AS ({DIM_DENTISTS_SQL}),
s AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR workdays IS DISTINCT FROM lag(workdays) OVER w OR shift IS DISTINCT FROM lag(shift) OVER w
             THEN 1 ELSE 0 END AS starts FROM v WINDOW w AS (PARTITION BY dentist_id ORDER BY load_date)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY dentist_id ORDER BY load_date) AS period FROM s),
p AS (SELECT dentist_id, workdays, shift, min(load_date) AS valid_from,
             CASE WHEN max(is_active) = 1 THEN NULL ELSE max(end_date) END AS valid_to,
             (strpos('MonTueWedThuFriSatSun', left(workdays, 3)) - 1) // 3 AS a, (strpos('MonTueWedThuFriSatSun', right(workdays, 3)) - 1) // 3 AS b
      FROM n GROUP BY dentist_id, workdays, shift, period),
c AS (SELECT DISTINCT * FROM visit_extracts WHERE extracted_on = DATE '2025-03-31' AND dentist_id IS NOT NULL)
SELECT p.dentist_id, workdays, shift, valid_from, valid_to, count(c.visit_id) AS visits,
       count(c.visit_id) FILTER (WHERE (isodow(visit_date) - 1 - a + 7) % 7 > (b - a + 7) % 7) AS off_roster
FROM p LEFT JOIN c ON c.dentist_id = p.dentist_id AND valid_from <= visit_date + 1 AND (valid_to IS NULL OR visit_date + 1 < valid_to)
GROUP BY p.dentist_id, workdays, shift, valid_from, valid_to
"""
