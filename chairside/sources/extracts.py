"""The clinic's source tables as delivered: daily full copies and two change feeds.

Each ``*_extracts`` table stands for one source table; the rows with ``extracted_on = D``
are what a full read of that table returned on day D. A copy may be stored twice, so every
reader here removes exact repeats before use.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the delivered tables (reading with them fixes every type).
SCHEMAS = {
    "dentist_extracts": (
        "dentist_id SMALLINT, first_name STRING, last_name STRING, licence STRING, "
        "workdays STRING, shift STRING, created_at DATE, updated_at DATE, extracted_on DATE"
    ),
    "patient_extracts": (
        "patient_id BIGINT, complaint STRING, first_name STRING, last_name STRING, "
        "date_of_birth DATE, address STRING, phone STRING, extracted_on DATE"
    ),
    "visit_extracts": (
        "visit_id BIGINT, patient_id BIGINT, dentist_id INT, cost INT, payment_method STRING, "
        "visit_day STRING, visit_date DATE, extracted_on DATE"
    ),
    "detail_extracts": (
        "visit_id BIGINT, diagnose STRING, treatment STRING, follow_up_required SMALLINT, "
        "note STRING, extracted_on DATE"
    ),
    "patient_changes": (
        "change_id BIGINT, changed_at TIMESTAMP, patient_id BIGINT, complaint STRING, "
        "first_name STRING, last_name STRING, date_of_birth DATE, address STRING, phone STRING"
    ),
    "visit_feed": (
        "arrived_at TIMESTAMP, visit_id BIGINT, patient_id BIGINT, dentist_id INT, cost INT, "
        "payment_method STRING, visit_day STRING, visit_date DATE"
    ),
}

# Source table name -> (copies table, primary key).
SOURCE_TABLES = {
    "dentists": ("dentist_extracts", "dentist_id"),
    "patients": ("patient_extracts", "patient_id"),
    "visits": ("visit_extracts", "visit_id"),
    "visit_details": ("detail_extracts", "visit_id"),
}

# The span of daily copies held by the clinic tables: the first and the last extract day.
FIRST_EXTRACT_DAY = dt.date(2025, 3, 2)
LAST_EXTRACT_DAY = dt.date(2025, 3, 31)


def as_date(value) -> dt.date:
    """Parse a run-date argument; anything but a calendar date is refused."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"expected a date, got a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError as exc:
            raise ValueError(f"not a calendar date: {value!r}") from exc
    raise ValueError(f"not a calendar date: {value!r}")


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@dataclass(frozen=True)
class ClinicSource:
    """Reads the delivered tables from one folder of Parquet files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """A delivered table with its declared schema, as stored (repeats included)."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def extracts(self, source: str) -> DataFrame:
        """All daily copies of one source table (``dentists``, ``patients``, ...)."""
        return self.table(SOURCE_TABLES[source][0])

    def copies(self, source: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Distinct rows of the copies taken from ``first`` to ``last``, with ``extracted_on``."""
        df = self.extracts(source)
        if first is not None:
            df = df.where(F.col("extracted_on") >= F.lit(first))
        if last is not None:
            df = df.where(F.col("extracted_on") <= F.lit(last))
        return df.distinct()

    def copy(self, source: str, day: dt.date) -> DataFrame:
        """What a full read of the source table returned on ``day``: its distinct rows."""
        return (
            self.extracts(source)
            .where(F.col("extracted_on") == F.lit(as_date(day)))
            .drop("extracted_on")
            .distinct()
        )

    def current(self, source: str, day: dt.date = LAST_EXTRACT_DAY) -> DataFrame:
        """The source table as it stands on ``day`` (by default the latest copy)."""
        return self.copy(source, day)

    def feed(self) -> DataFrame:
        return self.table("visit_feed")

    def changes(self) -> DataFrame:
        return self.table("patient_changes")
