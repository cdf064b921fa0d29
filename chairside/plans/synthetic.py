"""Seeded generators of change batches, visits and visit details, of any size.

Every random value is a hash of (seed, column, row number): the first 15 hex digits of an
MD5 digest read as a 60-bit integer. Output therefore depends only on the parameters, never
on partitioning or task order, and rows are made in parallel from ``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.columns import roster_covers, weekday_name
from chairside.operators.changes import consecutive_ids
from chairside.sources.extracts import LAST_EXTRACT_DAY, ClinicSource

# The clinic's fourteen common complaint phrases, as recorded in its patient table.
COMPLAINTS = (
    "Bleeding gums", "Broken tooth", "Cavity", "Cracked tooth", "Crooked tooth", "Gum sore", "Loose tooth",
    "Lost tooth", "Sensitive teeth", "Swollen gums", "Tartar buildup", "Tooth infection", "Toothache",
    "Wisdom tooth pain",
)
# The ten diagnosis-treatment pairs in use (seven treatments), as recorded in visit details.
DIAGNOSIS_TREATMENT = (
    ("Bruxism", "Night guard"), ("Calculus", "Scaling"), ("Caries", "Filling"), ("Fractured tooth", "Filling"),
    ("Gingivitis", "Scaling"), ("Gum abscess", "Antibiotics"), ("Hypersensitivity", "Fluoride"),
    ("Impacted molar", "Extraction"), ("Malocclusion", "Braces"), ("Pulpitis", "Extraction"),
)
PAYMENTS = ("Cash", "QR", "Debit", "Transfer")
# Invented place names for generated addresses: twelve districts, street names, city, province.
DISTRICTS = (
    "Batu Ampar", "Bukit Indah", "Danau Biru", "Kebun Raya", "Lembah Hijau", "Padang Luas",
    "Pantai Timur", "Pasir Putih", "Sawah Lama", "Sungai Jernih", "Tanjung Baru", "Teluk Damai",
)
STREETS = ("Jl. Anggrek", "Jl. Cempaka", "Jl. Kenanga", "Jl. Mawar", "Jl. Melati", "Jl. Nusa Indah")
CITY, PROVINCE = "Kota Pelangi", "Sumber Jaya"
VISIT_SPAN = (dt.date(2025, 1, 1), dt.date(2025, 4, 22))


def draw(seed: int, column: str, row: Column) -> Column:
    """A uniform 60-bit integer from (seed, column, row); the same on every engine and partitioning."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def pick(values, seed: int, column: str, row: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw(seed, column, row) % len(values) + 1).cast("int"))


def letters(seed: int, column: str, row: Column, max_len: int) -> Column:
    """A capitalised word of 1 ... ``max_len`` letters."""
    n = (draw(seed, f"{column}_len", row) % max_len + 1).cast("int")
    hexes = F.concat(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), row.cast("string"))),
                     F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column + "2"), row.cast("string"))))
    word = F.translate(hexes, "0123456789abcdef", "aeioubdgklmnprst")
    return F.initcap(word.substr(F.lit(1), n))


def digits(seed: int, column: str, row: Column, n: int) -> Column:
    return F.lpad((draw(seed, column, row) % (10 ** n)).cast("string"), n, "0")


def synth_patient_changes(patients: DataFrame, n: int, seed: int, id_range: int, as_of: dt.date) -> DataFrame:
    """``n`` change rows: a complaint update for a drawn id that exists, else a new patient."""
    spark = patients.sparkSession
    i = F.col("id")
    rows = spark.range(1, n + 1).select(i.alias("change_id"), (draw(seed, "patient", i) % id_range + 1).alias("patient_id"))
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "patient_id", "left")
    new = F.col("_known").isNull()
    c = F.col("change_id")
    born_last = F.add_months(F.lit(as_of), -18 * 12)
    born_first = F.date_add(F.add_months(F.lit(as_of), -61 * 12), 1)
    born = F.date_add(born_first, (draw(seed, "born", c) % (F.datediff(born_last, born_first) + 1)).cast("int"))
    address = F.format_string(
        "%s No. %d, Kec. %s, %s, %s %s",
        pick(STREETS, seed, "street", c), (draw(seed, "number", c) % 200 + 1).cast("int"),
        pick(DISTRICTS, seed, "district", c), F.lit(CITY), F.lit(PROVINCE), digits(seed, "postal", c, 5),
    )

    def when_new(col: Column) -> Column:
        return F.when(new, col)

    return rows.select(
        "change_id",
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp").alias("changed_at"),
        "patient_id",
        pick(COMPLAINTS, seed, "complaint", c).alias("complaint"),
        when_new(letters(seed, "first", c, 12)).alias("first_name"),
        when_new(letters(seed, "last", c, 12)).alias("last_name"),
        when_new(born).alias("date_of_birth"),
        when_new(address).alias("address"),
        when_new(F.concat(F.lit("08"), digits(seed, "phone", c, 10))).alias("phone"),
    )


def synth_visit_rows(patients: DataFrame, dentists: DataFrame, visits: DataFrame, n: int, seed: int,
                     span: tuple[dt.date, dt.date] = VISIT_SPAN) -> DataFrame:
    """``n`` visits after the highest visit id, for drawn patients, with a dentist on the roster."""
    spark = patients.sparkSession
    top = visits.agg(F.max("visit_id")).first()[0] or 0
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    numbered = consecutive_ids(ids, ["patient_id"], F.lit(0), "_idx")
    count = numbered.count()
    if count == 0:
        raise ValueError("no patients to draw visits for")
    i = F.col("id")
    days = (span[1] - span[0]).days
    rows = spark.range(1, n + 1).select(
        (F.lit(top) + i).alias("visit_id"),
        (draw(seed, "patient", i) % count).alias("_idx"),
        F.date_add(F.lit(span[0]), (draw(seed, "date", i) % days).cast("int")).alias("visit_date"),
        (F.lit(150_000) + draw(seed, "cost", i) % 850_001).cast("int").alias("cost"),
        pick(PAYMENTS, seed, "payment", i).alias("payment_method"),
        draw(seed, "dentist", i).alias("_d"),
    ).withColumn("visit_day", weekday_name("visit_date"))
    rows = rows.join(numbered, "_idx")
    # Dentists on duty per weekday: one row per (weekday, dentist), numbered within the weekday.
    week = F.array(*[F.lit(dt.date(2024, 1, 1) + dt.timedelta(days=k)) for k in range(7)])
    on_duty = dentists.select(F.col("dentist_id").cast("int").alias("dentist_id"), "workdays").distinct()
    roster = on_duty.select(
        "dentist_id",
        F.explode(F.filter(week, lambda d: F.coalesce(roster_covers(F.col("workdays"), d), F.lit(False)))).alias("_day"),
    ).select(weekday_name("_day").alias("visit_day"), "dentist_id")
    roster = roster.withColumn("_k", F.row_number().over(Window.partitionBy("visit_day").orderBy("dentist_id")) - 1).withColumn(
        "_of", F.count(F.lit(1)).over(Window.partitionBy("visit_day"))
    )
    sizes = roster.select("visit_day", "_of").distinct()
    rows = rows.join(sizes, "visit_day", "left").withColumn("_k", F.col("_d") % F.col("_of"))
    rows = rows.join(roster.select("visit_day", "_k", "dentist_id"), ["visit_day", "_k"], "left")
    return rows.select("visit_id", "patient_id", "dentist_id", "cost", "payment_method", "visit_day", "visit_date")


def synth_detail_rows(visits: DataFrame, details: DataFrame, seed: int) -> DataFrame:
    """A detail for every visit that has none: a diagnosis-treatment pair and a follow-up flag."""
    missing = visits.select("visit_id").where(F.col("visit_id").isNotNull()).distinct().join(
        details.select("visit_id"), "visit_id", "left_anti"
    )
    pairs = F.array(*[F.struct(F.lit(d).alias("d"), F.lit(t).alias("t")) for d, t in DIAGNOSIS_TREATMENT])
    v = F.col("visit_id")
    chosen = F.element_at(pairs, (draw(seed, "pair", v) % len(DIAGNOSIS_TREATMENT) + 1).cast("int"))
    return missing.select(
        "visit_id",
        chosen["d"].alias("diagnose"),
        chosen["t"].alias("treatment"),
        (draw(seed, "follow_up", v) % 2).cast("int").alias("follow_up_required"),
        F.lit(None).cast("string").alias("note"),
    )


# -- jobs ---------------------------------------------------------------------------------------

def synth_patients(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 7,
                   id_range: int | None = None, as_of: dt.date = LAST_EXTRACT_DAY) -> DataFrame:
    """A change batch as large as the latest patient table (by default), ids drawn over twice its range."""
    patients = ClinicSource(spark, source_dir).current("patients")
    if n is None or id_range is None:
        stats = patients.agg(F.count(F.lit(1)).alias("n"), F.max("patient_id").alias("top")).first()
        n = n if n is not None else int(stats.n)
        id_range = id_range if id_range is not None else max(1, 2 * int(stats.top or 0))
    return synth_patient_changes(patients, n, seed, id_range, as_of)


def synth_visits(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """A batch of visits as large as the latest visit table (by default)."""
    src = ClinicSource(spark, source_dir)
    visits = src.current("visits")
    n = n if n is not None else visits.count()
    return synth_visit_rows(src.current("patients"), src.current("dentists"), visits, n, seed)


def synth_details(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    src = ClinicSource(spark, source_dir)
    return synth_detail_rows(src.current("visits"), src.current("visit_details"), seed)
