"""chairside: a Spark-native warehouse loader for a dental clinic's operational data.

Daily full copies of four source tables (dentists, patients, visits, visit details) become
dated snapshots, type-2 history dimensions, an append-only visit fact and an append-only
detail table. Reports, data-quality checks, change-feed handling, streaming ingest and seeded
generators run over the same tables. Every job is a DataFrame plan; nothing passes whole
through the Spark driver.
"""

__version__ = "0.1.0"
