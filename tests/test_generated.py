"""Generators, identity clusters, approximate reports and the follow-up model."""

import datetime as dt

from pyspark.sql import functions as F

from chairside.operators.changes import consecutive_ids
from chairside.operators.identity import connected_components
from chairside.plans import models, reports, synthetic
from chairside.plans.identity import identity_clusters, identity_links, latest_records
from chairside.sources.extracts import ClinicSource


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_generators_do_not_depend_on_partitioning(spark, small_dir):
    src = ClinicSource(spark, small_dir)
    patients = src.current("patients")
    a = synthetic.synth_patient_changes(patients, 300, 11, 400, dt.date(2025, 3, 31))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synthetic.synth_patient_changes(patients.repartition(5), 300, 11, 400, dt.date(2025, 3, 31))
        assert rows_of(a) == rows_of(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    known = {r.patient_id for r in patients.select("patient_id").collect()}
    for r in a.collect():
        if r.patient_id in known:
            assert r.first_name is None and r.complaint in synthetic.COMPLAINTS
        else:
            assert 1 <= len(r.first_name) <= 12 and len(r.phone) <= 20 and r.phone.startswith("08")
            age = (dt.date(2025, 3, 31) - r.date_of_birth).days / 365.25
            assert 17.9 <= age <= 61.1
            assert ", Kec. " in r.address


def test_generated_visits_follow_roster(spark, small_dir):
    src = ClinicSource(spark, small_dir)
    v = synthetic.synth_visit_rows(src.current("patients"), src.current("dentists"), src.current("visits"), 200, 3)
    top = src.current("visits").agg(F.max("visit_id")).first()[0]
    got = v.collect()
    assert sorted(r.visit_id for r in got) == list(range(top + 1, top + 201))
    roster = {r.dentist_id: r.workdays for r in src.current("dentists").collect()}
    for r in got:
        assert 150_000 <= r.cost <= 1_000_000
        day = r.visit_date.weekday()
        if r.dentist_id is not None:
            w = roster[r.dentist_id]
            assert (w == "Mon - Thu" and day <= 3) or (w == "Fri - Sun" and day >= 4) or w not in ("Mon - Thu", "Fri - Sun")


def test_consecutive_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    out = consecutive_ids(df.repartition(7), ["k"], F.lit(100), "n").collect()
    assert sorted((r.k, r.n) for r in out) == [(k, 100 + k) for k in range(5000)]


def brute_force_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        find(node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark, small_dir):
    chain = [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "c"), (1, "c"), (7, None), (8, "d"), (2, "e")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "node long, key string")).collect()}
    assert got == brute_force_components(chain)
    links = identity_links(latest_records(ClinicSource(spark, small_dir).extracts("patients")))
    pairs = [(r.patient_id, r.key) for r in links.collect()]
    got = {r.patient_id: r.cluster_id for r in identity_clusters(ClinicSource(spark, small_dir).extracts("patients")).collect()}
    assert got == brute_force_components(pairs)


def test_approximate_reports_within_bounds(spark, mid_dir):
    src = ClinicSource(spark, mid_dir)
    visits = src.current("visits")
    est = {(r.month, r.dentist_id): r.patients_est for r in reports.approx_patients_by_dentist_month(visits).collect()}
    exact = visits.where(F.col("dentist_id").isNotNull()).groupBy(F.trunc("visit_date", "month").alias("m"), "dentist_id").agg(
        F.countDistinct("patient_id").alias("p")
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.m, r.dentist_id)] - r.p) <= 0.05 * r.p
    joined = reports.visits_with_details(visits, src.current("visit_details"))
    costs = {}
    for r in joined.where(F.col("cost").isNotNull()).select("treatment", "cost").collect():
        costs.setdefault(r.treatment, []).append(r.cost)
    for r in reports.approx_cost_quantiles(joined).collect():
        values = sorted(costs[r.treatment])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            share = sum(1 for v in values if v <= got) / len(values)
            assert abs(share - q) <= 0.01 + 1 / len(values)


def test_follow_up_model_quality_and_holdout(spark, mid_dir, scratch):
    src = ClinicSource(spark, mid_dir)
    examples = models.follow_up_examples(src.current("visits"), src.current("visit_details"), src.current("patients"))
    scored = models.train_and_score(examples, f"{scratch}/model")
    ids = [r.visit_id for r in scored.collect()]
    assert ids and all(i % 10 == 0 for i in ids)
    assert models.area_under_roc(scored, examples) >= 0.72
    again = models.train_and_score(examples)
    a = {r.visit_id: r.p_follow_up for r in scored.collect()}
    b = {r.visit_id: r.p_follow_up for r in again.collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_previous_in_group_splits_a_hot_group(spark):
    from pyspark.sql import Window

    from chairside.operators.ordered import previous_in_group

    hot = spark.range(0, 6000).select(F.lit(1).alias("g"), (F.col("id") % 97).alias("d"), F.col("id").alias("k"))
    cold = spark.range(0, 500).select((F.col("id") % 50 + 2).alias("g"), (F.col("id") % 7).alias("d"), (F.col("id") + 10_000).alias("k"))
    df = hot.unionByName(cold).repartition(6)
    # Keep the eight range partitions apart (small data would otherwise be coalesced into one),
    # so the hot group really spans several pieces and the carried boundary rows are used.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = df.repartitionByRange("g", "d", "k").where(F.col("g") == 1).select(F.spark_partition_id()).distinct().count()
        assert pieces > 1
        got = rows_of(previous_in_group(df, "g", ["d", "k"], ["k"]).select("g", "d", "k", "prev_k"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    w = Window.partitionBy("g").orderBy("d", "k")
    assert got == rows_of(df.withColumn("prev_k", F.lag("k").over(w)).select("g", "d", "k", "prev_k"))


def test_long_chain_of_links_is_one_component(spark):
    from chairside.operators.identity import components_of_pairs

    chain = spark.range(300).selectExpr("(id * 7919) % 301 as a", "((id + 1) * 7919) % 301 as b")
    lone = spark.createDataFrame([(900, 900), (901, 902), (901, 902), (None, 5)], "a long, b long")
    got = {(r.node, r.component) for r in components_of_pairs(chain.union(lone)).collect()}
    assert got == {(n, 0) for n in range(301)} | {(900, 900), (901, 901), (902, 901)}
