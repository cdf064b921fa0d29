"""Physical plans: no cartesian products or row-at-a-time Python in the main jobs; pruning."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from chairside.plans import loads, quality, reports, serving
from chairside.plans.quality import copy_profile


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


JOBS = [
    loads.dim_patients, loads.fact_visits, loads.dim_visit_details, serving.star_view_as_of,
    serving.star_view_current, reports.active_patients_rolling, reports.patient_360, quality.extract_changes,
    quality.patient_register_flow, reports.roster_conformance,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_rows(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_current_copy_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(reports.daily_revenue_by_dentist(spark, small_dir))
    assert "PushedFilters: [IsNotNull(extracted_on), EqualTo(extracted_on" in plan
    assert "ReadSchema: struct<visit_id:bigint" in plan


def test_copy_profile_deals_a_large_copy_into_parts_of_bounded_size(spark, capsys):
    """Made-up copy of one day: 200 keys, one repeated row, one key with two rows, 30 rows without a key, two of them equal."""
    values = [(i, "a") for i in range(200)] + [(0, "a"), (1, "b")] + [(None, str(max(i, 1))) for i in range(30)]
    copies = spark.createDataFrame(values, "k long, v string").withColumn("extracted_on", F.lit("2025-03-02").cast("date"))
    found = copy_profile(copies, "k", part_rows=10)
    row = found.select("rows", "distinct_rows", "repeated_rows", "distinct_keys", "conflicting_keys", "null_keys").collect()
    assert [tuple(r) for r in row] == [(232, 230, 2, 200, 1, 30)]
    capsys.readouterr()
    found.explain()
    assert ", 24), REPARTITION_BY_NUM" in capsys.readouterr().out
