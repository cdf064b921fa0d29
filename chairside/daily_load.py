"""Command for one daily load on a stored warehouse.

    python -m chairside.daily_load --source /data/clinic --warehouse /shared/warehouse \\
        --load_date 2025-03-31 --data_date 2025-03-30

``--load_date`` names the source copy to load, ``--data_date`` the business day whose visits
are added. Both are required, and a date that is missing or not a real one ends the command
before anything is written.
"""

from __future__ import annotations

import argparse
import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chairside.plans.loads import run_daily
from chairside.sources.extracts import ClinicSource, as_date
from chairside.sources.warehouse import Warehouse


def calendar_date(text: str) -> dt.date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"not a date like 2025-03-31: {text!r}")
    return as_date(text)


def main(arguments: Sequence[str] | None = None) -> DataFrame:
    """Run the load; returns rows added, closed and held per warehouse table."""
    parser = argparse.ArgumentParser(prog="chairside.daily_load", description="Load one day into the stored warehouse.")
    parser.add_argument("--source", required=True, help="folder with the delivered tables")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse, shared by all executors")
    parser.add_argument("--load_date", required=True, type=calendar_date, help="day of the source copy, YYYY-MM-DD")
    parser.add_argument("--data_date", required=True, type=calendar_date, help="business day to add visits of, YYYY-MM-DD")
    args = parser.parse_args(arguments)
    if args.data_date > args.load_date:
        parser.error("--data_date is after --load_date")
    spark = SparkSession.builder.getOrCreate()
    return run_daily(ClinicSource(spark, args.source), Warehouse(spark, args.warehouse), args.load_date, args.data_date)


if __name__ == "__main__":
    main().show()
