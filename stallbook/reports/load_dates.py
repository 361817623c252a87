"""A load log with daily granularity, for consumers that extract their own deltas by date.

Resuming from the start of a day reprocesses that day, which is safe for consumers that upsert.
The stored reports do not use this log: they keep exact watermarks in their own logs.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import LAST_REFRESH, RUN_TIME
from stallbook.reports.delta import INITIAL_WATERMARK, Delta, build_uniform_watermarks
from stallbook.session import new_scratch_path
from stallbook.sources.store import Store
from stallbook.warehouse.entities import DIMENSIONS
from stallbook.warehouse.star import LOAD_TIMESTAMP_COLUMNS, Star


class LoadDateLog:
    """An append-only log of load dates. Each entry has a unique ``id``."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    @property
    def latest_date(self) -> date:
        """The watermark date, which never decreases. The next run reads from that day's start."""
        watermark = self.store.state.get("next_watermark")
        return date.fromisoformat(watermark) if watermark else INITIAL_WATERMARK.date()

    def entries(self) -> DataFrame:
        """Return all log entries."""
        timestamps_ddl = ", ".join(
            f"{name} timestamp_ntz" for name in LOAD_TIMESTAMP_COLUMNS.values()
        )
        return self.store.log(
            f"delta_rows bigint, {timestamps_ddl}, load_date date, next_watermark date"
        )

    def append(self, load_date: date, **details: int | str) -> int:
        """Add an entry and return its id."""
        self.store.state = details | {
            "load_date": load_date.isoformat(),
            "next_watermark": max(load_date, self.latest_date).isoformat(),
        }
        return self.store.publish().version

    def record_run(self, star: Star, run_date: date) -> int:
        """Log statistics for the delta since :attr:`latest_date` and return the new entry's id.

        The entry's load date comes from the delta's latest dimension load timestamp, or is
        ``run_date`` if the delta is empty.
        """
        delta = Delta(
            star, build_uniform_watermarks(datetime.combine(self.latest_date, time()))
        ).orders()
        stats = delta.agg(
            F.count("*").alias("rows"),
            *(F.max(name).alias(name) for name in LOAD_TIMESTAMP_COLUMNS.values()),
        ).first()
        if not stats["rows"]:
            return self.append(run_date, delta_rows=0)
        return self.append(
            max(
                stats[LOAD_TIMESTAMP_COLUMNS[dimension]] for dimension in DIMENSIONS
            ).date(),
            delta_rows=stats["rows"],
            **{
                name: stats[name].isoformat()
                for name in LOAD_TIMESTAMP_COLUMNS.values()
            },
        )


def report_load_log_entry(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Record a run and return its entry, first seeding an empty log with the last refresh date."""
    log = LoadDateLog(spark, location or new_scratch_path(spark, "load-dates"))
    if not log.store.version:
        log.append(LAST_REFRESH.date())
    entry_id = log.record_run(Star.read(spark, folder), RUN_TIME.date())
    return log.entries().filter(F.col("id") == entry_id).drop("id")
