"""Warehouse storage and loading: stage, merge the dimensions, look up ids, merge the facts."""

import sys
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_key_complete
from stallbook.operators.joins import (
    is_broadcastable,
    filter_latest_candidates,
    sieve,
    thin_out,
    with_digest,
)
from stallbook.operators.merge import OnMatch, merge
from stallbook.session import caching, run_concurrently
from stallbook.sources.feeds import FEEDS, STAGED_ORDERS, Feed, read_staged
from stallbook.sources.reader import table_path
from stallbook.sources.store import Store, month_partition
from stallbook.sources.unseen import add_unseen
from stallbook.warehouse.entities import (
    DIMENSIONS,
    ENTITIES,
    ORDER,
    RECEIVED,
    STAGED_ORDER_KEY,
    VALUES_DATE,
    Entity,
)
from stallbook.warehouse.lookup import (
    CANDIDATE_FACTS,
    REJECTED_ORDERS,
    candidate_facts,
    build_digest_lookups,
    lookup_dimension_ids,
    refused_orders,
)
from stallbook.warehouse.star import COMMITTED_VERSION, Star

# Row count metrics recorded for each table that a load merges.
LOAD_COUNTS = (
    "rows_before",
    "rows_inserted",
    "rows_matched",
    "rows_changed",
    "rows_rejected",
    "rows_after",
)

# Prefiltering the target pays off for loads up to this fraction of the facts, whatever their size.
SMALL_FRACTION_THRESHOLD = 0.1


class BackdatedLoadError(ValueError):
    """Rows would be written with a load timestamp that report watermarks may have passed."""


class Warehouse:
    """A star schema stored at one location. An unused location is an empty warehouse.

    A load commits twice: first the staged rows, the quarantine and the dimensions, then the
    facts. If it is interrupted in between, :meth:`finish_load` resumes it from the stored data,
    reusing the assigned ids and without rereading the sources. Until then :meth:`star` returns the
    pre-load snapshot, so that no report advances its watermark past uncommitted facts.

    The committed state holds each table's row count and highest id ever assigned, the latest
    load timestamp, and the settings and metrics of the latest load.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self._continue_from(store)

    def _continue_from(self, store: Store) -> None:
        self.store = store
        self.state = store.state
        self.state.setdefault("rows", {entity.name: 0 for entity in ENTITIES})
        self.state.setdefault("last_id", {entity.name: 0 for entity in ENTITIES})

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Warehouse":
        """Open the warehouse at ``location`` as of ``version``, by default the latest."""
        return cls(Store(spark, location, version))

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        location: str,
        folder: str,
        entities: Sequence[Entity] = ENTITIES,
        reported: bool = True,
    ) -> "Warehouse":
        """Initialise a warehouse from the star tables in ``folder``, which is never modified.

        No data is copied, so the folder is required until :meth:`compact`. New ids also start above
        any id referenced by a fact, so that orphan facts never join to unrelated new rows. Existing
        load timestamps constrain the first load's run time only if the star is ``reported`` on
        before that load.
        """
        warehouse = cls.open(spark, location)
        if warehouse.store.version:
            raise ValueError(f"{location} already holds a warehouse")
        star = Star.from_files(spark, folder, entities)
        summaries = (
            star[entity].agg(
                F.lit(entity.name).alias("entity"),
                F.count("*").alias("rows"),
                F.max("load_dttm").alias("stamp"),
                *(
                    F.max(e.id).alias(e.id)
                    for e in entities
                    if e.id in entity.table.columns
                ),
            )
            for entity in entities
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        stats = {
            row["entity"]: row for row in reduce(union_by_name, summaries).collect()
        }
        for entity in entities:
            row_count = stats[entity.name]["rows"]
            warehouse.store.borrow(
                entity.stored, table_path(folder, entity.table), row_count
            )
            warehouse.state["rows"][entity.name] = row_count
            warehouse.state["last_id"][entity.name] = max(
                row[entity.id] or 0 for row in stats.values()
            )
        if reported and (
            timestamps := [row["stamp"] for row in stats.values() if row["stamp"]]
        ):
            warehouse.record_stamp(max(timestamps))
        warehouse.store.publish()
        return warehouse

    @property
    def unfinished(self) -> bool:
        """Whether a load has staged its rows but not yet committed its facts."""
        return COMMITTED_VERSION in self.state

    @property
    def latest_stamp(self) -> datetime:
        """The upper bound on the load timestamps of all rows."""
        return datetime.fromisoformat(
            self.state.get("latest_stamp", datetime.min.isoformat())
        )

    @property
    def latest_delivery(self) -> date:
        """The arrival date of the latest daily delivery that was loaded."""
        return date.fromisoformat(
            self.state.get("latest_delivery", date.min.isoformat())
        )

    def next_stamp(self, wanted: datetime) -> datetime:
        """Return the earliest timestamp at or after ``wanted`` that every report will pick up."""
        return max(wanted, self.latest_stamp + timedelta(microseconds=1))

    def record_stamp(self, timestamp: datetime) -> None:
        """Advance the latest load timestamp to ``timestamp`` if that is later."""
        self.state["latest_stamp"] = max(timestamp, self.latest_stamp).isoformat()

    def last_id(self, entity: Entity) -> int:
        """Return the id high-water mark: no existing id exceeds it, and all future ids will."""
        return self.state["last_id"][entity.name]

    def known_id(self, entity: Entity) -> Column:
        """Return a column with the row's id if already assigned, or null for later inserts."""
        return F.when(F.col(entity.id) <= self.last_id(entity), F.col(entity.id))

    def star(self, entities: Sequence[Entity] = ENTITIES) -> Star:
        """Return the tables as of the latest completed load."""
        return Star.from_store(self.store, entities)

    def last_written(self, entity: Entity) -> DataFrame:
        """Return the rows that the latest load wrote to one table."""
        return self.store.read_last_write(entity.stored).drop(*entity.notes)

    def quarantine(self) -> DataFrame:
        """Return the distinct staged rows rejected by any load, with all rejection reasons."""
        return self.store.read(REJECTED_ORDERS)

    def load_log(self) -> DataFrame:
        """Return the per-table metrics of every completed load."""
        count_fields = ", ".join(f"{name} bigint" for name in LOAD_COUNTS)
        log = self.store.log(
            "load struct<version bigint, run_time timestamp_ntz, staged_rows bigint, "
            f"arrival_date date, tables array<struct<table_name string, {count_fields}>>>"
        )
        return (
            log.filter(F.col("id") == F.col("load.version"))
            .select("load.*")
            .select(
                "version", "run_time", "arrival_date", "staged_rows", F.inline("tables")
            )
        )

    def load(
        self,
        staged: DataFrame,
        run_time: datetime,
        on_match: OnMatch = OnMatch.CHANGES_ONLY,
        arrival_date: date | None = None,
    ) -> "Warehouse":
        """Merge ``staged`` rows into all four tables, logging ``arrival_date`` if given."""
        return self.start_load(staged, run_time, on_match, arrival_date).finish_load()

    def start_load(
        self,
        staged: DataFrame,
        run_time: datetime,
        on_match: OnMatch = OnMatch.CHANGES_ONLY,
        arrival_date: date | None = None,
    ) -> "Warehouse":
        """Run the first load phase: commit the staged rows, the quarantine and the dimensions.

        Any interrupted load is completed first. A load at or before the latest load timestamp is
        only allowed as a replay. It runs both phases and leaves load timestamps unchanged; if it
        would insert or change a row, it raises :class:`BackdatedLoadError` and commits nothing.
        """
        self.finish_load()
        is_backdated = run_time <= self.latest_stamp
        if is_backdated and on_match is OnMatch.RESTAMP:
            on_match = OnMatch.CHANGES_ONLY
        self.state[COMMITTED_VERSION] = self.store.version
        load = self.state["load"] = {
            "run_time": run_time.isoformat(),
            "on_match": on_match,
        }
        if arrival_date:
            load["arrival_date"] = self.state["latest_delivery"] = (
                arrival_date.isoformat()
            )
        try:
            load |= self._stage(staged)
            staged = self.store.read(STAGED_ORDERS)
            _, *load["tables"] = run_concurrently(
                self.spark,
                partial(
                    add_unseen, self.store, REJECTED_ORDERS, refused_orders(staged)
                ),
                *(
                    partial(self._load_table, dimension, staged)
                    for dimension in DIMENSIONS
                ),
            )
            if is_backdated:
                self._load_facts()
                if any(
                    table["rows_inserted"] or table["rows_changed"]
                    for table in load["tables"]
                ):
                    raise BackdatedLoadError(
                        f"New data needs a run time after {self.latest_stamp}."
                    )
        except Exception:
            self._continue_from(
                Store(self.spark, self.store.location, self.store.version)
            )
            raise
        self.store.publish()
        return self

    def finish_load(self) -> "Warehouse":
        """Run the second load phase: merge and commit the facts. A no-op if no load is pending."""
        if self.unfinished:
            self._load_facts()
            self.store.publish()
        return self

    def upsert(
        self,
        entity: Entity,
        source_df: DataFrame,
        run_time: datetime,
        on_match: OnMatch,
        counted: int = sys.maxsize,
    ) -> dict[str, int]:
        """Upsert staged rows into a dimension, or candidates into the facts, without committing.

        Fact reads are pruned to the candidates' month partitions. If the row count of ``source_df``
        (``counted``) is known and small, the target is prefiltered to possible matches before the
        join. Only inserted or updated rows are written.
        """
        months = None
        if entity is ORDER:
            # Materialise the candidates: they prefilter every stored part and then feed the merge.
            distinct_months = F.collect_set(month_partition(ORDER.stored))
            metrics = self.store.replace(
                CANDIDATE_FACTS, source_df, months=distinct_months
            )
            counted = metrics["rows"]
            months = sorted(metrics["months"])
            # Spark would infer this filter for only one of the merge's two joins, which would
            # prevent them from reusing the same shuffle of the candidates.
            source_df = self.store.read(CANDIDATE_FACTS)
            source_df = source_df.filter(month_partition(ORDER.stored).isin(months))
        else:
            source_df = source_df.withColumnRenamed("order_created_date", VALUES_DATE)
            # Input without a row count is not materialised, and is too expensive to compute twice.
            if not is_broadcastable(counted) and counted < sys.maxsize:
                valid_df = source_df.filter(is_key_complete(entity.key))
                source_df = filter_latest_candidates(valid_df, entity.key, VALUES_DATE)
        last_id = self.last_id(entity)
        counts = {
            f"rows_{flag}": F.count_if(flag)
            for flag in ("inserted", "matched", "changed")
        }
        max_id = F.greatest(F.max(entity.id), F.lit(last_id))
        target_df = self._rows_to_match(entity, source_df, counted, months)
        target_has_facts = entity is ORDER and self.state["rows"][entity.name] > 0
        with caching() as cache:
            merged_df = merge(
                (
                    cache(target_df)
                    if target_has_facts and self._is_small(counted)
                    else target_df
                ),
                source_df.withColumn(RECEIVED, F.lit(True)),
                entity,
                on_match=on_match,
                run_time=run_time,
                last_id=last_id,
                keep=(
                    cache if target_has_facts and not self._is_small(counted) else None
                ),
            )
            metrics = self.store.merge(
                entity.stored,
                merged_df,
                last_id,
                F.col("altered"),
                highest=max_id,
                **counts,
            )

        before = self.state["rows"][entity.name]
        after = self.state["rows"][entity.name] = before + metrics["rows_inserted"]
        self.state["last_id"][entity.name] = metrics["highest"]
        self.record_stamp(run_time)
        return {"rows_before": before, "rows_after": after} | {
            n: metrics[n] for n in counts
        }

    def compact(self) -> None:
        """Compact each table into a single part owned by the warehouse, for the fastest reads."""
        run_concurrently(
            self.spark, *(partial(self.store.compact, e.stored) for e in ENTITIES)
        )
        self.store.publish()

    def _stage(self, staged: DataFrame) -> dict[str, Any]:
        """Write the staging table and return the staged and rejected row counts.

        It is written, not cached, because five jobs each read a few columns, as does a restart.
        """
        keys = {d.name: d.key for d in DIMENSIONS} | {ORDER.name: STAGED_ORDER_KEY}
        flagged_df = staged.withColumns(
            {f"no_{name}": ~is_key_complete(k) for name, k in keys.items()}
        )
        rejected_counts = {name: F.count_if(f"no_{name}") for name in keys}
        metrics = self.store.replace(STAGED_ORDERS, flagged_df, **rejected_counts)
        return {
            "staged_rows": metrics["rows"],
            "rejected": {n: metrics[n] for n in keys},
        }

    def _is_small(self, counted: int) -> bool:
        return (
            is_broadcastable(counted)
            or counted <= SMALL_FRACTION_THRESHOLD * self.state["rows"][ORDER.name]
        )

    def _rows_to_match(
        self,
        entity: Entity,
        source_df: DataFrame,
        counted: int,
        months: list[int] | None = None,
    ) -> DataFrame:
        prefilter = partial(sieve, wanted=source_df, key=entity.key, counted=counted)
        if self._is_small(counted) and not is_broadcastable(counted):
            prefilter = partial(
                thin_out, key=entity.key, digests=with_digest(source_df, entity.key)
            )
        return self.store.read(entity.stored, months, prefilter)

    def _load_facts(self) -> None:
        load = self.state["load"]
        staged = self.store.read(STAGED_ORDERS)
        dimensions = {
            d: self._rows_to_match(d, staged, load["staged_rows"]) for d in DIMENSIONS
        }
        star = Star(dimensions)
        # The dimensions now hold every complete staged key. Digests only pay off for large loads.
        digests = (
            {}
            if is_broadcastable(load["staged_rows"])
            else build_digest_lookups(self.store, star)
        )
        candidates = candidate_facts(lookup_dimension_ids(staged, star, digests))
        load["tables"].append(self._load_table(ORDER, candidates))
        load["version"] = self.store.version + 1
        del self.state[COMMITTED_VERSION]

    def _load_table(self, entity: Entity, source_df: DataFrame) -> dict[str, Any]:
        """Upsert into one table with the current load's settings and return its metrics."""
        load = self.state["load"]
        run_time = datetime.fromisoformat(load["run_time"])
        on_match = OnMatch(load["on_match"])
        counts = self.upsert(entity, source_df, run_time, on_match, load["staged_rows"])
        rejected_count = load["rejected"][entity.name]
        return {
            "table_name": entity.table.name,
            "rows_rejected": rejected_count,
            **counts,
        }


def load_sources(
    spark: SparkSession,
    sources: str,
    location: str,
    run_time: datetime,
    on_match: OnMatch = OnMatch.CHANGES_ONLY,
    feeds: Sequence[Feed] = FEEDS,
) -> Warehouse:
    """Load the source tables in the folder ``sources`` into the warehouse at ``location``.

    Loads are idempotent and never delete rows. Reports pick up rows loaded after their watermark,
    so new data is rejected unless ``run_time`` is later than all existing load timestamps.
    """
    staged = read_staged(spark, sources, feeds)
    return Warehouse.open(spark, location).load(staged, run_time, on_match)
