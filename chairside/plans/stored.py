"""Work on a warehouse that earlier loads stored: analyst SQL, a repeated load, erasing people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside import daily_load
from chairside.plans.clinic import (
    DIM_DENTISTS_SQL,
    DIM_PATIENTS_SQL,
    DIM_VISIT_DETAILS_SQL,
    DWH_SCHEMAS,
    FACT_VISITS_SQL,
    HISTORY_TABLES,
    RAW_DENTISTS_SQL,
    RAW_PATIENTS_SQL,
    RAW_SCHEMAS,
    RAW_VISIT_DETAILS_SQL,
    RAW_VISITS_SQL,
)
from chairside.plans.loads import CLOSED_ON, OPEN, STAGING_SCHEMAS, backfill, dwh, raw, staged, write_versions
from chairside.session import new_workspace, shared_folder
from chairside.sources.extracts import LAST_EXTRACT_DAY, ClinicSource, as_date
from chairside.sources.warehouse import Warehouse

LAYERS = {"staging": STAGING_SCHEMAS, "raw": RAW_SCHEMAS, "dwh": DWH_SCHEMAS}
#: Columns that say something about a person.
PERSONAL = ("complaint", "first_name", "last_name", "fullname", "date_of_birth", "address", "phone")


def open_tables(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Make every table of the warehouse in ``root`` readable in SQL as ``layer.table``.

    Creates the databases ``staging``, ``raw`` and ``dwh`` if needed, and one view per table over
    its current files; a view of the same name is replaced. Call it again to see later loads.
    The stored warehouse is only read.
    """
    wh = Warehouse(spark, root)
    live = wh.live_tables()
    for layer, tables in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for table, schema in tables.items():
            by = None if layer == "staging" else CLOSED_ON if table in HISTORY_TABLES else "load_date"
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {wh.select_text(layer, table, schema, by, live.get((layer, table), {}))}")
    return [(layer, table) for layer, tables in LAYERS.items() for table in tables]


def create_tables(wh: Warehouse) -> list[tuple[str, str]]:
    """Create the snapshot and warehouse tables that ``wh`` lacks, typed and empty; returns which.

    Tables that exist keep their rows, so this can run before every load.
    """
    stored = wh.live_tables()
    missing = [(layer, table) for layer in ("raw", "dwh") for table in LAYERS[layer] if (layer, table) not in stored]
    for layer, table in missing:
        nothing = wh.spark.createDataFrame([], LAYERS[layer][table])
        if table in HISTORY_TABLES:
            write_versions(wh, {table: nothing}, [])
        else:
            wh.append(layer, table, nothing, "visit_id" if layer == "dwh" else None)
    return missing


def describe_columns(spark: SparkSession) -> DataFrame:
    """Type, rows and missing values of every column of the opened snapshot and warehouse tables."""
    parts = []
    for layer in ("raw", "dwh"):
        for table in LAYERS[layer]:
            rows = spark.table(f"{layer}.{table}")
            counts = rows.agg(F.count(F.lit(1)).alias("row_count"), F.struct(*[F.count(c).alias(c) for c in rows.columns]).alias("filled"))
            columns = F.array(*[
                F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col("filled")[f.name].alias("n"))
                for f in rows.schema
            ])
            parts.append(counts.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count", F.inline(columns)))
    return reduce(DataFrame.unionByName, parts).select(
        "layer", "table_name", "column_name", "data_type", "row_count", (F.col("row_count") - F.col("n")).alias("null_count"),
    )


def without_personal_data(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """``rows`` with the personal columns emptied for the ids in ``patients``."""
    marked = patients.select("patient_id").distinct().withColumn("_erased", F.lit(True))
    kept = [F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns]
    return rows.join(marked, "patient_id", "left").select(*kept)


def erase_personal_data(wh: Warehouse, patients: DataFrame | None = None) -> list[str]:
    """Empty the personal data of ``patients`` in staging, every snapshot and the dimension.

    By default these are all patients that the newest copy no longer holds. Rows, ids and dates stay.
    Older stored versions of the three tables are removed if ``wh`` wrote them; folders
    left by earlier runs are returned, and the data is gone only once their owner deletes them. A patient
    who is still in the source comes back with the next load.
    """
    shared_folder(wh.spark)
    snapshots = raw(wh, "patients")
    if patients is None:
        patients = snapshots.select("patient_id").join(staged(wh, "patients"), "patient_id", "left_anti").distinct()
    patients = patients.select("patient_id").checkpoint(eager=True)
    wh.publish("staging", "patients", without_personal_data(staged(wh, "patients"), patients))
    closed = [d for d in wh.stored_days("dwh", "dim_patients") if d < OPEN]
    write_versions(wh, {"dim_patients": without_personal_data(dwh(wh, "dim_patients"), patients)}, closed)
    wh.replace_days({("raw", "patients"): without_personal_data(snapshots, patients)}, wh.stored_days("raw", "patients"))
    return [x for key in (("staging", "patients"), ("dwh", "dim_patients"), ("raw", "patients")) for x in wh.forget_older(*key)]


# -- jobs ---------------------------------------------------------------------------------------

def loaded_warehouse(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    """A new warehouse that holds the loads of all days."""
    wh = Warehouse(spark, new_workspace(spark, purpose))
    backfill(ClinicSource(spark, source_dir), wh)
    return wh


def open_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse, open it in a session of its own and describe every table there with SQL."""
    root = loaded_warehouse(spark, source_dir, "open").root
    session = spark.newSession()
    parts = []
    for layer, table in open_tables(session, root):
        load = "CAST(NULL AS DATE)" if layer == "staging" else "load_date"
        parts.append(
            f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count, "
            f"min({load}) AS first_load, max({load}) AS last_load FROM {layer}.{table}"
        )
    return session.sql(" UNION ALL ".join(parts))


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the typed tables, load all days into them, create them again, and describe every column."""
    wh = Warehouse(spark, new_workspace(spark, "tables"))
    create_tables(wh)
    backfill(ClinicSource(spark, source_dir), wh)
    create_tables(wh)
    session = spark.newSession()
    open_tables(session, wh.root)
    return describe_columns(session)


def daily_load_command(spark: SparkSession, source_dir: str, load_date="2025-03-31", data_date="2025-03-10") -> DataFrame:
    """Run the load command for an earlier business day on a loaded warehouse; the load day's fact rows."""
    root = loaded_warehouse(spark, source_dir, "command").root
    daily_load.main(["--source", source_dir, "--warehouse", root, "--load_date", str(load_date), "--data_date", str(data_date)])
    return dwh(Warehouse(spark, root), "fact_visits").where(F.col("load_date") == F.lit(as_date(load_date)))


def erase_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase patients who left the source from a loaded warehouse; the patient dimension afterwards."""
    wh = loaded_warehouse(spark, source_dir, "erase")
    erase_personal_data(wh)
    return dwh(wh, "dim_patients")


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------

_TABLES_SQL = {
    ("raw", "dentists"): RAW_DENTISTS_SQL, ("raw", "patients"): RAW_PATIENTS_SQL,
    ("raw", "visits"): RAW_VISITS_SQL, ("raw", "visit_details"): RAW_VISIT_DETAILS_SQL,
    ("dwh", "dim_dentists"): DIM_DENTISTS_SQL, ("dwh", "dim_patients"): DIM_PATIENTS_SQL,
    ("dwh", "fact_visits"): FACT_VISITS_SQL, ("dwh", "dim_visit_details"): DIM_VISIT_DETAILS_SQL,
} | {
    ("staging", name): f"SELECT DISTINCT *, CAST(NULL AS DATE) AS load_date FROM {extract} WHERE extracted_on = DATE '{LAST_EXTRACT_DAY}'"
    for name, extract in (
        ("dentists", "dentist_extracts"), ("patients", "patient_extracts"), ("visits", "visit_extracts"), ("visit_details", "detail_extracts"),
    )
}
OPEN_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count, min(load_date) AS first_load, max(load_date) AS last_load FROM ({sql})"
    for (layer, table), sql in _TABLES_SQL.items()
)

CREATE_WAREHOUSE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{column}' AS column_name, '{kind.lower()}' AS data_type, "
    f"count(*) AS row_count, count(*) - count({column}) AS null_count FROM ({_TABLES_SQL[layer, table]})"
    for layer in ("raw", "dwh") for table, schema in LAYERS[layer].items() for column, kind in (c.split(" ") for c in schema.split(", "))
)

DAILY_LOAD_COMMAND_SQL = f"""
WITH f AS ({FACT_VISITS_SQL})
SELECT * FROM f WHERE load_date = DATE '2025-03-31'
UNION ALL
SELECT *, DATE '2025-03-31' FROM (
  SELECT * EXCLUDE (load_date) FROM ({RAW_VISITS_SQL}) WHERE load_date = DATE '2025-03-31' AND visit_date = DATE '2025-03-10'
  EXCEPT SELECT * EXCLUDE (load_date) FROM f)
"""

ERASE_PATIENTS_SQL = f"""
SELECT d.patient_id, CASE WHEN here THEN complaint END AS complaint, CASE WHEN here THEN fullname END AS fullname,
       CASE WHEN here THEN date_of_birth END AS date_of_birth, CASE WHEN here THEN address END AS address,
       CASE WHEN here THEN phone END AS phone, load_date, end_date, is_active
FROM ({DIM_PATIENTS_SQL}) d
LEFT JOIN (SELECT DISTINCT patient_id, true AS here FROM patient_extracts WHERE extracted_on = DATE '2025-03-31') p ON p.patient_id = d.patient_id
"""
