"""Each deterministic job against its reference SQL, run by DuckDB over the same files."""

import pytest

from chairside.plans import clinic, feeds, loads, quality, reports, serving
from chairside.streaming import feed as streams
from chairside.testing import compare_with_sql

CASES = {
    "raw_dentists": (lambda s, d: loads.raw_layer_job(s, d, "dentists"), clinic.RAW_DENTISTS_SQL),
    "raw_visit_details": (lambda s, d: loads.raw_layer_job(s, d, "visit_details"), clinic.RAW_VISIT_DETAILS_SQL),
    "dim_dentists": (loads.dim_dentists, clinic.DIM_DENTISTS_SQL),
    "dim_patients": (loads.dim_patients, clinic.DIM_PATIENTS_SQL),
    "fact_visits": (loads.fact_visits, clinic.FACT_VISITS_SQL),
    "fact_visits_lookback": (loads.fact_visits_lookback, clinic.FACT_VISITS_LOOKBACK_SQL),
    "dim_visit_details": (loads.dim_visit_details, clinic.DIM_VISIT_DETAILS_SQL),
    "backfill": (loads.backfill_job, loads.BACKFILL_SQL),
    "stage_sources": (loads.stage_sources_job, loads.STAGE_SOURCES_SQL),
    "daily_revenue_by_dentist": (reports.daily_revenue_by_dentist, reports.DAILY_REVENUE_BY_DENTIST_SQL),
    "monthly_revenue_by_payment": (reports.monthly_revenue_by_payment, reports.MONTHLY_REVENUE_BY_PAYMENT_SQL),
    "payment_spellings": (reports.payment_spellings, reports.PAYMENT_SPELLINGS_SQL),
    "dentist_utilization_by_weekday": (reports.dentist_utilization_by_weekday, reports.DENTIST_UTILIZATION_BY_WEEKDAY_SQL),
    "top_dentists_by_revenue": (reports.top_dentists_by_revenue, reports.TOP_DENTISTS_BY_REVENUE_SQL),
    "revenue_running_total": (reports.revenue_running_total, reports.REVENUE_RUNNING_TOTAL_SQL),
    "roster_conformance": (reports.roster_conformance, reports.ROSTER_CONFORMANCE_SQL),
    "treatment_mix_by_month": (reports.treatment_mix_by_month, reports.TREATMENT_MIX_BY_MONTH_SQL),
    "follow_up_rate_by_treatment": (reports.follow_up_rate_by_treatment, reports.FOLLOW_UP_RATE_BY_TREATMENT_SQL),
    "cost_by_treatment": (reports.cost_by_treatment, reports.COST_BY_TREATMENT_SQL),
    "age_band_treatment": (reports.age_band_treatment, reports.AGE_BAND_TREATMENT_SQL),
    "missed_follow_ups": (reports.missed_follow_ups, reports.MISSED_FOLLOW_UPS_SQL),
    "patient_visit_frequency": (reports.patient_visit_frequency, reports.PATIENT_VISIT_FREQUENCY_SQL),
    "top_patients_by_spend": (reports.top_patients_by_spend, reports.TOP_PATIENTS_BY_SPEND_SQL),
    "visit_gap_days": (reports.visit_gap_days, reports.VISIT_GAP_DAYS_SQL),
    "treatment_episodes": (reports.treatment_episodes, reports.TREATMENT_EPISODES_SQL),
    "cohort_retention": (reports.cohort_retention, reports.COHORT_RETENTION_SQL),
    "active_patients_rolling": (reports.active_patients_rolling, reports.ACTIVE_PATIENTS_ROLLING_SQL),
    "patient_360": (reports.patient_360, reports.PATIENT_360_SQL),
    "address_parts": (reports.address_parts, reports.ADDRESS_PARTS_SQL),
    "normalize_phone": (reports.normalize_phone, reports.NORMALIZE_PHONE_SQL),
    "district_revenue": (reports.district_revenue, reports.DISTRICT_REVENUE_SQL),
    "visit_date_parts": (reports.visit_date_parts, reports.VISIT_DATE_PARTS_SQL),
    "extract_quality_report": (quality.extract_quality_report, quality.EXTRACT_QUALITY_REPORT_SQL),
    "dim_integrity_check": (quality.dim_integrity_check, quality.DIM_INTEGRITY_CHECK_SQL),
    "fact_source_reconciliation": (quality.fact_source_reconciliation, quality.FACT_SOURCE_RECONCILIATION_SQL),
    "late_arrival_report": (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "cost_anomalies": (quality.cost_anomalies, quality.COST_ANOMALIES_SQL),
    "orphan_details_report": (quality.orphan_details_report, quality.ORPHAN_DETAILS_REPORT_SQL),
    "patient_register_flow": (quality.patient_register_flow, quality.PATIENT_REGISTER_FLOW_SQL),
    "extract_changes": (quality.extract_changes, quality.EXTRACT_CHANGES_SQL),
    "star_view_current": (serving.star_view_current, serving.STAR_VIEW_CURRENT_SQL),
    "star_view_as_of": (serving.star_view_as_of, serving.STAR_VIEW_AS_OF_SQL),
    "complaint_to_treatment": (serving.complaint_to_treatment, serving.COMPLAINT_TO_TREATMENT_SQL),
    "patient_as_of": (serving.patient_as_of, serving.PATIENT_AS_OF_SQL),
    "complaint_transitions": (serving.complaint_transitions, serving.COMPLAINT_TRANSITIONS_SQL),
    "deleted_keys": (serving.deleted_keys, serving.DELETED_KEYS_SQL),
    "split_changes": (feeds.split_changes_job, feeds.SPLIT_CHANGES_SQL),
    "latest_per_key": (feeds.latest_per_key_job, feeds.LATEST_PER_KEY_SQL),
    "assign_keys": (feeds.assign_keys, feeds.ASSIGN_KEYS_SQL),
    "apply_patient_feed": (feeds.apply_patient_feed, feeds.APPLY_PATIENT_FEED_SQL),
    "load_visit_feed": (feeds.load_visit_feed, feeds.LOAD_VISIT_FEED_SQL),
    "check_constraints": (feeds.check_constraints, feeds.CHECK_CONSTRAINTS_SQL),
    "seed_dentists": (feeds.seed_dentists, feeds.SEED_DENTISTS_SQL),
    "distinct_keys": (feeds.distinct_keys, feeds.DISTINCT_KEYS_SQL),
    "key_high_water": (feeds.key_high_water, feeds.KEY_HIGH_WATER_SQL),
    "partitioned_extract": (feeds.partitioned_extract, feeds.PARTITIONED_EXTRACT_SQL),
    "stream_feed_to_fact": (streams.stream_feed_to_fact, streams.FEED_FACT_SQL),
    "stream_daily_revenue": (streams.stream_daily_revenue, streams.STREAM_DAILY_REVENUE_SQL),
    "stream_arrival_counts_5min": (streams.stream_arrival_counts_5min, streams.STREAM_ARRIVAL_COUNTS_5MIN_SQL),
    "stream_late_visits": (streams.stream_late_visits, streams.STREAM_LATE_VISITS_SQL),
    "stream_patient_upserts": (streams.stream_patient_upserts, feeds.APPLY_PATIENT_FEED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    ok, msg = compare_with_sql(job(spark, small_dir), small_dir, sql)
    assert ok, msg


@pytest.mark.parametrize("name", ["dim_patients", "fact_visits", "dim_visit_details", "cost_anomalies", "check_constraints", "apply_patient_feed", "extract_quality_report"])
def test_odd_rows_match_reference_sql(spark, data_root, name):
    job, sql = CASES[name]
    folder = f"{data_root}/odd"
    ok, msg = compare_with_sql(job(spark, folder), folder, sql)
    assert ok, msg
