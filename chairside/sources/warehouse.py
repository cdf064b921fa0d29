"""The warehouse folders: staging, dated snapshots and the history tables.

Four ways of writing keep every table whole for its readers and make every step safe to run again:

* ``publish`` writes a table in full to a new folder and then appends one row naming that
  folder to a small commit log. Readers follow the newest commit, so they see the old table
  or the new one, never a half-written one. Staging tables are published this way.
* ``append`` writes new rows to a folder of their own and makes them visible with one row in the
  same log. The fact and detail tables grow this way; nothing stored is touched. Their rows lie in buckets
  by visit, so that a later load can compare with them where they lie (``in_buckets``).
* ``replace_days`` does the same for whole load days: the newest folder written for a day is that
  day's content, even if it holds no rows. Snapshots are stored this way. So are the history dimensions, by
  the day that closed a version: a load writes the open versions and those it closes, and no older ones.
* ``record_loads`` notes finished load days, so a rerun or a backfill can tell what is done.

The folder is given by the caller and must be reachable from every executor.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
import zlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT_SCHEMA = "layer STRING, table STRING, location STRING, load_date DATE, seq BIGINT"


def in_parallel(actions: list[Callable[[], object]]) -> None:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure."""
    if len(actions) <= 1:
        for a in actions:
            a()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


def live_folders(commits: list[Row]) -> dict[str, list[dt.date] | None]:
    """Folders holding current rows of a table, from its rows in the log; None stands for all of a folder's days."""
    rows = sorted(commits, key=lambda r: r.seq)
    newest = {r.load_date: r.location for r in rows if r.load_date}
    found: dict[str, list[dt.date] | None] = {r.location: None for r in rows if r.load_date is None}
    for location in {r.location for r in rows if r.load_date}:
        live = sorted(d for d, at in newest.items() if at == location)
        if live:
            found[location] = None if len(live) == sum(r.location == location for r in rows) else live
    return found


def shared_buckets(locations: Iterable[str]) -> int | None:
    """The number of buckets that all these folders of a table share; None if they differ or have none."""
    found = {re.search(r"run=b(\d+)-", location) for location in locations}
    numbers = {m and int(m[1]) for m in found}
    return numbers.pop() if len(numbers) == 1 else None


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, listener: Callable[[str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.listener = listener
        self._locations: dict[tuple[str, str], str] | None = None
        self._written: set[str] = set()

    # -- paths and the commit log -------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _read_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._log)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _append_log(self, rows: list[tuple]) -> None:
        stamped = [(*r, time.time_ns() + i) for i, r in enumerate(rows)]
        self.spark.createDataFrame(stamped, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)

    def _current_locations(self) -> dict[tuple[str, str], str]:
        if self._locations is None:
            log = self._read_log()
            found: dict[tuple[str, str], str] = {}
            if log is not None:
                newest = (
                    log.where(F.col("layer") != "_load")
                    .groupBy("layer", "table")
                    .agg(F.max_by("location", "seq").alias("location"))
                )
                found = {(r.layer, r.table): r.location for r in newest.collect()}
            self._locations = found
        return self._locations

    def _notify(self, event: str) -> None:
        if self.listener is not None:
            self.listener(event)

    # -- tables written whole -----------------------------------------------------------
    def publish(self, layer: str, table: str, df: DataFrame, load_date: dt.date | None = None) -> None:
        """Write ``df`` as the new content of a table, visible at once when the commit lands."""
        self.publish_many({(layer, table): df}, load_date)

    def publish_many(
        self, tables: dict[tuple[str, str], DataFrame], load_date: dt.date | None = None,
        check: Callable[[str, DataFrame], object] | None = None,
    ) -> None:
        """Publish several tables together: one commit names all their new folders.

        ``check`` gets each table's name and what was written, and may raise before anything is visible.

        The folders are written by concurrent Spark jobs; the commit is appended only after
        all of them finished, so readers see all the new tables or none.
        """
        rows = [(layer, table, location, load_date) for (layer, table), location in self._write(tables).items()]
        if check is not None:
            for layer, table, location, _ in rows:
                check(table, self.spark.read.schema(tables[layer, table].schema).parquet(location))
        self._append_log(rows)
        for layer, table, location, _ in rows:
            self._current_locations()[(layer, table)] = location
        for layer, table, _, _ in rows:
            self._notify(f"{layer}.{table}")

    def _write(self, tables: dict[tuple[str, str], DataFrame], by: str | None = None) -> dict[tuple[str, str], str]:
        """Write each table to a new folder, divided by the day column ``by``, as concurrent jobs; returns the folders."""
        run = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        places = {key: f"{self.path(*key)}/{'run=' if by else 'v-'}{run}" for key in tables}

        def write(key: tuple[str, str]) -> None:
            writer = tables[key].write.mode("errorifexists")
            (writer.partitionBy(by) if by else writer).parquet(places[key])

        in_parallel([lambda key=key: write(key) for key in tables])
        self._written.update(places.values())
        return places

    def has(self, layer: str, table: str) -> bool:
        return (layer, table) in self._current_locations()

    def read(self, layer: str, table: str, schema: str) -> DataFrame:
        """Current content of a published table; an empty table if none was published."""
        location = self._current_locations().get((layer, table))
        if location is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(location)

    # -- tables stored by day ---------------------------------------------------
    def append(self, layer: str, table: str, df: DataFrame, bucket_by: str | None = None) -> None:
        """Add the rows of ``df``, visible at once when the commit lands; ``bucket_by`` names the column to bucket them by."""
        if bucket_by is None:
            location = self._write({(layer, table): df}, "load_date")[layer, table]
        else:
            location = self._write_buckets(layer, table, df, bucket_by)
        self._append_log([(layer, table, location, None)])
        self._notify(f"{layer}.{table}")

    def _write_buckets(self, layer: str, table: str, df: DataFrame, column: str) -> str:
        """Write to a new folder with one file per bucket and day; the first write decides how many buckets there are."""
        buckets = shared_buckets(self.live_days(layer, table)) or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run = uuid.uuid4().hex
        location, name = f"{self.path(layer, table)}/run=b{buckets}-{time.time_ns()}-{run[:8]}", f"written_{run}"
        writer = df.repartition(buckets, column).write.partitionBy("load_date").bucketBy(buckets, column).sortBy(column)
        try:  # Spark writes buckets only through its catalog; the entry goes again, the files stay
            writer.option("path", location).saveAsTable(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._written.add(location)
        return location

    def in_buckets(self, layer: str, table: str, schema: str, column: str) -> DataFrame:
        """All rows of a table stored in buckets by ``column``, so that a join or grouping on it moves none of them.

        Spark knows buckets from its catalog only, so the folder is registered there, once per warehouse. A table
        whose folders do not share their buckets is read as usual.
        """
        live = sorted(self.live_days(layer, table))
        buckets = shared_buckets(live)
        if buckets is None:
            return self.by_day(layer, table, schema)
        name = f"{layer}_{table}_{zlib.crc32(self.root.encode()):08x}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}, run STRING) USING parquet PARTITIONED BY (run, load_date) "
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS LOCATION '{self.path(layer, table)}'"
        )
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        runs = [location.rpartition("run=")[2] for location in live]
        return self.spark.table(name).where(F.col("run").isin(runs)).select(*self.spark.createDataFrame([], schema).columns)

    def replace_days(
        self, tables: dict[tuple[str, str], DataFrame], days: Iterable[dt.date], by: str = "load_date",
        check: Callable[[str, DataFrame], object] | None = None,
    ) -> None:
        """Make ``tables`` the whole content of ``days``, by the day column ``by``, in one commit.

        ``check`` gets each table's name and what was written, and may raise before anything is visible.
        """
        days = list(days)
        if len(days) > 2:  # else every task would write a file for each day
            tables = {key: df.hint("rebalance", by) for key, df in tables.items()}
        places = self._write(tables, by)
        if check is not None:
            for key, location in places.items():
                check(key[1], self.spark.read.schema(tables[key].schema).parquet(location))
        self._append_log([(*key, location, day) for key, location in places.items() for day in days])
        for layer, table in tables:
            self._notify(f"{layer}.{table}")

    def live_days(self, layer: str, table: str) -> dict[str, list[dt.date] | None]:
        """Folders holding current rows of a table that grows by load day; None stands for all of a folder's days."""
        log = self._read_log()
        return live_folders([] if log is None else log.where((F.col("layer") == layer) & (F.col("table") == table)).collect())

    def live_tables(self) -> dict[tuple[str, str], dict[str, list[dt.date] | None]]:
        """``live_days`` of every table that was written, from one read of the log."""
        log = self._read_log()
        commits: dict[tuple[str, str], list[Row]] = {}
        for r in [] if log is None else log.where(F.col("layer") != "_load").collect():
            commits.setdefault((r.layer, r.table), []).append(r)
        return {key: live_folders(rows) for key, rows in commits.items()}

    def by_day(self, layer: str, table: str, schema: str, by: str = "load_date") -> DataFrame:
        """All rows of a table that is stored by day; empty if nothing was written yet."""
        columns = self.spark.createDataFrame([], schema).columns
        live = self.live_days(layer, table)
        if not live:
            return self.spark.createDataFrame([], schema)
        full = f"{schema}, run STRING" + (f", {by} DATE" if by not in columns else "")
        rows = self.spark.read.schema(full).option("basePath", self.path(layer, table)).parquet(*sorted(live))
        if any(days is not None for days in live.values()):
            runs = {location: location.rpartition("run=")[2] for location in live}
            whole = F.col("run").isin([runs[x] for x, days in live.items() if days is None])
            part = F.concat_ws(" ", "run", by).isin([f"{runs[x]} {d}" for x, days in live.items() for d in days or ()])
            rows = rows.where(whole | part)
        return rows.select(*columns)

    # -- reading with SQL, and forgetting ----------------------------------------------------
    def select_text(self, layer: str, table: str, schema: str, by: str | None, live: dict[str, list[dt.date] | None] | None = None) -> str:
        """SQL that reads a table's current rows straight from where they are stored; ``by`` is its day column, if any.

        ``live`` are the table's ``live_days``, if the caller has read them already.
        """
        fields = StructType.fromDDL(schema)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
        empty = f"SELECT {nothing} WHERE false"
        columns = ", ".join(f.name for f in fields)
        if by is None:
            location = self._current_locations().get((layer, table))
            return f"SELECT {columns} FROM parquet.`{location}`" if location else empty
        live = self.live_days(layer, table) if live is None else live
        if not live or not self.spark.read.schema(schema).option("basePath", self.path(layer, table)).parquet(*live).inputFiles():
            return empty
        runs = []
        for location, days in live.items():
            run = f"run = '{location.rpartition('run=')[2]}'"
            runs.append(run if days is None else f"{run} AND {by} IN ({', '.join(f"DATE '{d}'" for d in days)})")
        return f"SELECT {columns} FROM parquet.`{self.path(layer, table)}` WHERE ({') OR ('.join(runs)})"

    def stored_days(self, layer: str, table: str) -> list[dt.date]:
        """Load days a dated table has content for, days without rows included."""
        log = self._read_log()
        if log is None:
            return []
        days = log.where((F.col("layer") == layer) & (F.col("table") == table) & F.col("load_date").isNotNull())
        return sorted(r.load_date for r in days.select("load_date").distinct().collect())

    def forget_older(self, layer: str, table: str) -> list[str]:
        """Remove what a table held before it was last written whole.

        Only folders that this object wrote itself are removed. Older ones, left by earlier runs,
        are returned: nobody reads them any more, and their owner can delete them.
        """
        log = self._read_log()
        rows = [] if log is None else log.where((F.col("layer") == layer) & (F.col("table") == table)).orderBy("seq").collect()
        left = []
        for location in sorted({r.location for r in rows} - {r.location for r in rows[-1:]}):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(location)
            files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if location in self._written:
                files.delete(folder, True)
            elif files.exists(folder):
                left.append(location)
        return left

    # -- finished load days ------------------------------------------------------------
    def record_loads(self, days: Iterable[dt.date]) -> None:
        rows = [("_load", "daily", "", d) for d in days]
        if rows:
            self._append_log(rows)
        self._notify("_load")

    def loaded_days(self) -> set[dt.date]:
        log = self._read_log()
        if log is None:
            return set()
        days = log.where(F.col("layer") == "_load").select("load_date").distinct()
        return {r.load_date for r in days.collect()}
