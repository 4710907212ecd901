"""Refresh the nine standing reports into a catalog database.

Each run writes every report to a new managed table named after the run
(up to ``parallel`` reports at once, as concurrent Spark jobs), then points
the report's view at it with one ``CREATE OR REPLACE VIEW``.
Readers of ``<database>.<report>`` see either the previous result or the
new one, never a half-written table; a failed run leaves the views as
they were.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.reports import STANDING_REPORTS
from ledgerlake.sources.catalog import create_database
from ledgerlake.sources.tables import Tables


def refresh_reports(spark: SparkSession, t, database: str, run_id: str | None = None,
                    parallel: int = 4) -> DataFrame:
    """Store each report of this run and switch its view; returns (report, rows)."""
    run_id = run_id or uuid.uuid4().hex[:12]
    stored = {name: f"`{database}`.`{name}__run_{run_id}`" for name in STANDING_REPORTS}

    for name in ("client", "currency", "account", "credit", "deposit", "accountclient", "operation"):
        t[name]  # read the tables once here, not from several threads at a time

    def write(name: str) -> None:
        STANDING_REPORTS[name](t).write.format("parquet").saveAsTable(stored[name])

    # independent reports run as concurrent Spark jobs; any failure stops before the views move
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, stored))
    counts = []
    for name, table in stored.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM {table}")
        counts.append((name, spark.table(table).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def reports_refresh_job(spark, tables_dir):
    """Refresh the reports from a folder of tables into a database in the shared folder."""
    from ledgerlake.session import scratch_path
    database = f"ledgerlake_reports_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, scratch_path(spark, database))
    return refresh_reports(spark, Tables(spark, tables_dir), database)
