"""Streaming ingest of the visit feed and the patient change stream.

Every job reads its source with ``readStream`` and writes each micro-batch with
``foreachBatch`` into a table partitioned by batch id (``_epoch``). A batch that is
replayed after a failure overwrites exactly its own partition, and the stream's checkpoint
records which batches are done, so a stopped job restarts where it left off, losing and
duplicating nothing.

Per-key state (first or latest delivery of a visit) is a streaming aggregation in update
mode, kept on disk by the RocksDB state store; each batch writes only the keys it changed. Readers
take, per key, the row of the newest batch, so revenue, late visits and the patient table can be read
between any two batches. The feed fact stores each batch's distinct visit versions, and distinct patient counts use
mergeable HyperLogLog sketches written per batch, so they need no state at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.columns import utc_date
from chairside.plans.clinic import VISIT_COMPARED
from chairside.plans.feeds import PATIENT_COLUMNS, QUARANTINE_SCHEMA, SourceStore, apply_patient_changes, highest_patient_id
from chairside.session import new_workspace
from chairside.sources.extracts import SCHEMAS, ClinicSource
from chairside.sources.warehouse import Warehouse

EPOCH = "_epoch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ADAPTIVE = "spark.sql.adaptive.enabled"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """A delivered table as a stream of Parquet files in ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def delivered_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A delivered table as a stream, whether it is stored as one file or as a folder of files.

    Spark streams a single file only if its path is a pattern, so the path is one that matches just this name.
    """
    return read_stream(spark, f"{source_dir.rstrip('/')}/{{{table}}}.parquet", table, "*")


def land_feed_by_hour(feed: DataFrame, folder: str, hours: tuple | None = None) -> None:
    """Write feed rows as hourly drop files (one folder per arrival hour) into a landing folder.

    ``hours`` = (first, last) restricts the drop to arrival hours in that closed range, given
    as hour numbers since the epoch; it lets a replay deliver part of the feed now and the
    rest later.
    """
    hour = F.floor(F.unix_micros("arrived_at") / F.lit(3_600_000_000)).cast("bigint")
    rows = feed.withColumn("_hour", hour)
    if hours is not None:
        rows = rows.where(F.col("_hour").between(hours[0], hours[1]))
    rows.repartition("_hour").write.mode("append").partitionBy("_hour").parquet(folder)


def feed_hours(feed: DataFrame) -> tuple[int, int]:
    b = feed.agg(
        F.min(F.floor(F.unix_micros("arrived_at") / F.lit(3_600_000_000))).alias("lo"),
        F.max(F.floor(F.unix_micros("arrived_at") / F.lit(3_600_000_000))).alias("hi"),
    ).first()
    return int(b.lo), int(b.hi)


class EpochSink:
    """foreachBatch writer: each batch replaces its own ``_epoch`` partition of ``path``, divided further by the columns ``by``."""

    def __init__(self, path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None, by: tuple[str, ...] = ()):
        self.path = path
        self.transform = transform
        self.by = by

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        out = self.transform(batch, epoch_id) if self.transform else batch
        (
            out.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH, *self.by)
            .parquet(self.path)
        )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds inside only."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state on the executors' disks instead of in memory.

    A stream that continues from a checkpoint keeps the kind of store it began with.
    """
    return setting(spark, STATE_STORE, STATE_ON_DISK)


def folders_listed_together(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside, the folders of a table are listed by at most as many tasks as a shuffle has, not by a task for each folder."""
    return setting(spark, LISTING_TASKS, spark.conf.get("spark.sql.shuffle.partitions"))


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Run a streaming query until its source has nothing more, then stop it."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    with state_on_disk(stream.sparkSession):
        q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def newest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest batch (state updates supersede older ones)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(EPOCH))
    return table.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", EPOCH)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {EPOCH} BIGINT").parquet(path)


# -- feed fact: each distinct visit version once, with its earliest arrival ----------------------

FEED_FACT_SCHEMA = (
    "visit_id BIGINT, patient_id BIGINT, dentist_id INT, cost INT, payment_method STRING, visit_day STRING, "
    "visit_date DATE, arrived_at TIMESTAMP"
)


def feed_fact_stream(feed: DataFrame) -> DataFrame:
    """The distinct visit versions of a feed, or of one batch of it, each with its earliest arrival."""
    return feed.groupBy(*VISIT_COMPARED).agg(F.min("arrived_at").alias("arrived_at"))


def feed_fact_table(spark: SparkSession, path: str) -> DataFrame:
    rows = _read(spark, path, FEED_FACT_SCHEMA)
    return rows.groupBy(*VISIT_COMPARED).agg(F.min("arrived_at").alias("arrived_at"))


def began_with_state(spark: SparkSession, checkpoint: str) -> bool:
    state = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/state")
    return state.getFileSystem(spark._jsc.hadoopConfiguration()).exists(state)


def store_feed_fact(feed: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append the distinct visit versions of every batch to the feed fact table.

    Readers fold versions that came in several batches, so the stream keeps no state, which would grow with
    every visit. A stream whose checkpoint holds state goes on with it: Spark restarts it in no other way.
    """
    if began_with_state(feed.sparkSession, checkpoint):
        run_to_end(feed_fact_stream(feed), EpochSink(table_path), checkpoint)
    else:
        run_to_end(feed, EpochSink(table_path, lambda b, _e: feed_fact_stream(b)), checkpoint, "append")


def ingest_feed_fact(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    with folders_listed_together(spark):
        feed = read_stream(spark, source_folder, "visit_feed", files_per_batch=files_per_batch)
        store_feed_fact(feed, table_path, checkpoint)


def stream_feed_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the visit feed as a stream into the feed fact table; its final content."""
    ws = new_workspace(spark, "feed-fact")
    store_feed_fact(delivered_stream(spark, source_dir, "visit_feed"), f"{ws}/table", f"{ws}/checkpoint")
    return feed_fact_table(spark, f"{ws}/table")


def stream_feed_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliver the feed in hourly drops; ingest the first half, stop, deliver the rest, restart."""
    ws = new_workspace(spark, "feed-restart")
    feed = ClinicSource(spark, source_dir).feed()
    lo, hi = feed_hours(feed)
    mid = (lo + hi) // 2
    landing, table, checkpoint = f"{ws}/landing", f"{ws}/table", f"{ws}/checkpoint"
    land_feed_by_hour(feed, landing, (lo, mid))
    ingest_feed_fact(spark, landing, table, checkpoint, files_per_batch=24)
    land_feed_by_hour(feed, landing, (mid + 1, hi))
    ingest_feed_fact(spark, landing, table, checkpoint, files_per_batch=24)
    return feed_fact_table(spark, table)


# -- latest values per visit: daily revenue ---------------------------------------------------------

DAY = "day"


def latest_visit_stream(feed: DataFrame) -> DataFrame:
    """Each visit's latest values, and all business days it was ever delivered with."""
    others = [c for c in VISIT_COMPARED if c != "visit_id"]
    latest = feed.groupBy("visit_id").agg(
        F.max(F.struct("arrived_at", *others)).alias("_v"), F.collect_set(day_text("visit_date")).alias("days")
    )
    return latest.select("visit_id", "days", *[F.col(f"_v.{c}").alias(c) for c in ("visit_date", "dentist_id", "cost")])


def day_text(column: str) -> F.Column:
    """A day as the name of its partition; visits without a day share one."""
    return F.coalesce(F.col(column).cast("string"), F.lit("none"))


class RevenueTable:
    """Visits and revenue per business day and dentist below ``path``, brought up to date by every batch.

    A batch stores the visits it changed under each day they belong or belonged to, and then adds up
    only the days it touched. The newest batch that touched a day holds the day's totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.visits, self.totals = spark, f"{path}/visits", f"{path}/totals"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        placed = batch.withColumn(DAY, F.explode("days")).withColumn("counts", F.col(DAY) == day_text("visit_date")).drop("days")
        # Rebalanced, a day's visits lie in few files, not in one per task; Spark turns this off for streams with state.
        with setting(batch.sparkSession, ADAPTIVE, "true"):
            EpochSink(self.visits, by=(DAY,))(placed.hint("rebalance", DAY), epoch_id)
        with folders_listed_together(self.spark):
            stored = _read(self.spark, self.visits, f"visit_id BIGINT, visit_date DATE, dentist_id INT, cost INT, counts BOOLEAN, {DAY} STRING")
        touched = stored.where(F.col(EPOCH) == epoch_id).select(DAY).distinct()
        days = [r[0] for r in touched.collect()]  # calendar days, to read no other partitions
        latest = newest_per_key(stored.where(F.col(DAY).isin(days)), [DAY, "visit_id"])
        # Visits that left a day add nothing to it, but a day that lost all its visits so keeps an empty row.
        here = latest.select(DAY, "counts", *[F.when(F.col("counts"), F.col(c)).alias(c) for c in ("visit_date", "dentist_id", "cost")])
        totals = here.groupBy(DAY, "visit_date", "dentist_id").agg(
            F.count_if("counts").alias("visits"), F.coalesce(F.sum(F.col("cost").cast("bigint")), F.lit(0)).alias("revenue")
        )
        EpochSink(self.totals)(totals, epoch_id)

    def read(self) -> DataFrame:
        rows = _read(self.spark, self.totals, f"{DAY} STRING, visit_date DATE, dentist_id INT, visits BIGINT, revenue BIGINT")
        newest = rows.groupBy(DAY).agg(F.max(EPOCH).alias(EPOCH))
        return rows.join(newest, [DAY, EPOCH]).where("visits > 0").select("visit_date", "dentist_id", "visits", "revenue")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and revenue per business day and dentist, each visit once at its latest values."""
    ws = new_workspace(spark, "daily-revenue")
    table = RevenueTable(spark, f"{ws}/revenue")
    run_to_end(latest_visit_stream(delivered_stream(spark, source_dir, "visit_feed")), table, f"{ws}/checkpoint")
    return table.read()


# -- arrivals per five-minute window ----------------------------------------------------------------

def arrival_window_stream(feed: DataFrame) -> DataFrame:
    w = F.window("arrived_at", "5 minutes")
    return feed.groupBy(w.alias("w"), "visit_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visit_id", "rows"
    )


def stream_arrival_counts_5min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows and newly seen visits per five-minute arrival window."""
    ws = new_workspace(spark, "arrivals")
    feed = delivered_stream(spark, source_dir, "visit_feed")
    run_to_end(arrival_window_stream(feed), EpochSink(f"{ws}/windows"), f"{ws}/checkpoint")
    cells = newest_per_key(
        _read(spark, f"{ws}/windows", "window_start TIMESTAMP, window_end TIMESTAMP, visit_id BIGINT, rows BIGINT"),
        ["window_start", "visit_id"],
    )
    per_window = cells.groupBy("window_start", "window_end").agg(F.sum("rows").alias("rows"))
    first = cells.groupBy("visit_id").agg(F.min("window_start").alias("window_start"))
    new = first.groupBy("window_start").agg(F.count(F.lit(1)).alias("new_visits"))
    return per_window.join(new, "window_start", "left").select(
        "window_start", "window_end", "rows", F.coalesce("new_visits", F.lit(0)).cast("bigint").alias("new_visits")
    )


# -- late visits ---------------------------------------------------------------------------------------

def first_arrival_stream(feed: DataFrame) -> DataFrame:
    first = feed.groupBy("visit_id").agg(F.min(F.struct("arrived_at", "visit_date")).alias("_f"), F.count(F.lit(1)).alias("deliveries"))
    days = F.datediff(utc_date("_f.arrived_at"), F.col("_f.visit_date")) - 1
    return first.select(
        "visit_id", F.col("_f.visit_date").alias("visit_date"), F.col("_f.arrived_at").alias("first_arrived_at"),
        F.greatest(F.coalesce(days, F.lit(0)), F.lit(0)).alias("days_late"), "deliveries",
    )


def late_visit_sink(path: str) -> EpochSink:
    """Stores late visits as they come in, and visits delivered again, which may turn out to have been in time."""
    return EpochSink(path, lambda b, _e: b.where("days_late > 0 OR deliveries > 1").drop("deliveries"))


def late_visits(spark: SparkSession, path: str) -> DataFrame:
    """The visits flagged as late so far, each once."""
    rows = _read(spark, path, "visit_id BIGINT, visit_date DATE, first_arrived_at TIMESTAMP, days_late INT")
    return newest_per_key(rows, ["visit_id"]).where("days_late > 0")


def stream_late_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits whose first delivery arrived more than a day after their business day."""
    ws = new_workspace(spark, "late")
    feed = delivered_stream(spark, source_dir, "visit_feed")
    run_to_end(first_arrival_stream(feed), late_visit_sink(f"{ws}/late"), f"{ws}/checkpoint")
    return late_visits(spark, f"{ws}/late")


# -- distinct patients per day from sketches --------------------------------------------------------

def stream_patient_sketches(feed: DataFrame, path: str, checkpoint: str) -> None:
    """Per batch: the (visit day, visit id) pairs and one patient sketch per visit day."""
    visits = EpochSink(f"{path}/visits", lambda b, _e: b.select("visit_date", "visit_id").distinct())
    sketches = EpochSink(
        f"{path}/sketches",
        lambda b, _e: b.groupBy("visit_date").agg(F.hll_sketch_agg("patient_id", 14).alias("patients_sketch")),
    )

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        visits(batch, epoch_id)
        sketches(batch, epoch_id)

    run_to_end(feed, per_batch, checkpoint, "append")


def approx_feed_patients_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct visits and an estimate of distinct patients per visit day of the feed.

    Each batch writes its (day, visit id) pairs and one HyperLogLog sketch of patient ids
    per day; the reader unions the sketches of all batches, so the estimate needs no
    streaming state and merges across any number of batches.
    """
    ws = new_workspace(spark, "feed-sketch")
    stream_patient_sketches(delivered_stream(spark, source_dir, "visit_feed"), f"{ws}/days", f"{ws}/checkpoint")
    pairs = _read(spark, f"{ws}/days/visits", "visit_date DATE, visit_id BIGINT")
    visits = pairs.select("visit_date", "visit_id").distinct().groupBy("visit_date").agg(F.count(F.lit(1)).alias("visits"))
    sketches = _read(spark, f"{ws}/days/sketches", "visit_date DATE, patients_sketch BINARY").groupBy("visit_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients_sketch")).cast("double").alias("patients_est")
    )
    return visits.join(sketches, "visit_date")


# -- patient change stream applied to the patient table --------------------------------------------

class PatientTable:
    """The patient table of a warehouse, kept current by a stream of changes.

    Each batch logs its distinct change rows by batch number and then publishes, in one commit, the patients and
    the quarantine that all changes so far give: the last complaint of each known patient, and new patients
    numbered after ``highest_id`` in (changed_at, change_id) order. So neither the order of arrival
    nor a repeated batch changes the table. A new patient's id may still move while earlier changes arrive.
    """

    def __init__(self, wh: Warehouse, initial: DataFrame, highest_id: int):
        self.wh, self.initial, self.highest_id = wh, initial, highest_id
        self.log = EpochSink(wh.path("source", "patient_changes"), lambda b, _e: b.distinct())

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.log(batch, epoch_id)
        changes = _read(self.wh.spark, self.log.path, SCHEMAS["patient_changes"]).drop(EPOCH).distinct()
        patients, rejects = apply_patient_changes(self.initial, changes, self.highest_id)
        self.wh.forget_older("source", "patients")  # the table of the last batch stays for those who read it now
        self.wh.publish_many({("source", "patients"): patients, ("source", "quarantine"): rejects})

    def read(self) -> DataFrame:
        return SourceStore(self.wh).patients(self.initial)

    def quarantine(self) -> DataFrame:
        return self.wh.read("source", "quarantine", QUARANTINE_SCHEMA)


def stream_patient_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the patient change stream to the latest patient table; the table at the end."""
    ws = new_workspace(spark, "patient-upserts")
    src = ClinicSource(spark, source_dir)
    table = PatientTable(Warehouse(spark, f"{ws}/tables"), src.current("patients").select(*PATIENT_COLUMNS), highest_patient_id(src))
    run_to_end(delivered_stream(spark, source_dir, "patient_changes"), table, f"{ws}/checkpoint", "append")
    return table.read()


# -- reference SQL (DuckDB, over the delivered tables registered under their own names) -------
# Written independently of the streaming plans above, as a check of their final results.

FEED_FACT_SQL = """
SELECT visit_id, patient_id, dentist_id, cost, payment_method, visit_day, visit_date, min(arrived_at) AS arrived_at
FROM visit_feed GROUP BY ALL
"""

STREAM_DAILY_REVENUE_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY arrived_at DESC, cost DESC) AS rn FROM visit_feed) WHERE rn = 1)
SELECT visit_date, dentist_id, count(*) AS visits, CAST(coalesce(sum(cost), 0) AS BIGINT) AS revenue FROM l GROUP BY ALL
"""

STREAM_ARRIVAL_COUNTS_5MIN_SQL = """
WITH r AS (SELECT visit_id, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', arrived_at)) AS ws FROM visit_feed),
f AS (SELECT visit_id, min(ws) AS ws FROM r GROUP BY visit_id)
SELECT timezone('UTC', r.ws) AS window_start, timezone('UTC', r.ws + INTERVAL 5 MINUTE) AS window_end, count(*) AS rows,
       (SELECT count(*) FROM f WHERE f.ws = r.ws) AS new_visits
FROM r GROUP BY r.ws
"""

STREAM_LATE_VISITS_SQL = """
WITH f AS (SELECT visit_id, min(arrived_at) AS first_arrived_at, arg_min(visit_date, arrived_at) AS visit_date FROM visit_feed GROUP BY visit_id)
SELECT visit_id, visit_date, first_arrived_at,
       CAST(CAST(timezone('UTC', first_arrived_at) AS DATE) - visit_date - 1 AS INTEGER) AS days_late
FROM f WHERE CAST(timezone('UTC', first_arrived_at) AS DATE) > visit_date + 1
"""
