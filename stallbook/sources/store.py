"""Versioned Parquet storage with atomic multi-table commits.

A job writes each result to a new directory, called a *part*, and commits by publishing a small JSON
log entry. The entry lists the parts of every table and stores job state, such as watermarks::

    <location>/<table>/<random name>/*.parquet
    <location>/log/0000000007.json

Readers use the latest entry, so a failed job never exposes partial writes. Nothing is overwritten
or deleted, and every earlier version stays readable.
"""

import json
import sys
import uuid
from collections.abc import Callable
from functools import reduce
from operator import eq
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import is_broadcastable, flag_bloom_matches, with_digest
from stallbook.sources.tables import Table

MONTH_COLUMN = "stored_month"
_WRITTEN_IN = "_written_in"
_REPLACED_IN = "_replaced_in"

RowFilter = Callable[[DataFrame], DataFrame]


def month_partition(table: Table) -> Column:
    """Return the month partition value for a row of ``table``, e.g. 202402, or 0 without a date."""
    if not table.month_of:
        return F.lit(0)
    return F.zeroifnull(F.year(table.month_of) * 100 + F.month(table.month_of))


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published to the same location first."""


class Part(NamedTuple):
    """A data directory, and the directory of keys it supersedes in earlier parts.

    When set, ``months`` limits the superseded rows to those partitions, and ``up_to`` is an
    inclusive upper bound on their ids.
    """

    path: str
    rows: int
    replaces: str
    borrowed: bool = False
    months: list[int] | None = None
    up_to: int | None = None
    keys: int | None = None

    @property
    def most_keys(self) -> int:
        """Upper bound on the row count of the replaced keys directory."""
        if self.replaces == self.path:
            return self.rows
        return sys.maxsize if self.keys is None else self.keys


class Store:
    """A snapshot of the tables at a location, plus this job's uncommitted writes."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location = self._files.makeQualified(self._path(location)).toString()
        self.log_folder = f"{self.location}/log"
        self.version = self._latest_version() if version is None else version
        entry = self._read_entry() if self.version else {"tables": {}, "state": {}}
        self.state: dict[str, Any] = entry["state"]
        self._parts = {
            name: [Part(**part) for part in parts]
            for name, parts in entry["tables"].items()
        }
        self._listed: dict[tuple[str, str], DataFrame] = {}

    @classmethod
    def existing(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Store":
        """Open a published store or raise, so a mistyped location is not read as empty tables."""
        store = cls(spark, location, version)
        if not store.version:
            raise FileNotFoundError(f"Nothing has been published at {location}")
        return store

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` exists in this store, even if it is empty."""
        return table.name in self._parts

    def read(
        self,
        table: Table,
        months: list[int] | None = None,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Read the current rows of ``table``; with ``months``, at least the rows in those months.

        ``row_filter`` is applied directly after the scan, before superseded rows are removed.
        """
        return self._combine(table, self._parts.get(table.name, []), months, row_filter)

    def read_last_write(self, table: Table) -> DataFrame:
        """Read only the rows written by the latest :meth:`replace` or :meth:`add`."""
        return self._combine(table, self._parts[table.name][-1:])

    def log(self, state_schema: str) -> DataFrame:
        """Return the state published with each version, with the version number as ``id``."""
        reader = self.spark.read.schema(f"id bigint, state struct<{state_schema}>")
        return (
            reader.json(self.log_folder)
            .filter(F.col("id") <= self.version)
            .select("id", "state.*")
        )

    def borrow(self, table: Table, path: str, rows: int) -> None:
        """Register external Parquet files as the contents of ``table`` until it is rewritten."""
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        path = fs.makeQualified(hadoop_path).toString()
        self._parts[table.name] = [Part(path, rows, path, borrowed=True)]

    def borrows(self, table: Table) -> bool:
        """Return whether ``table`` still depends on files outside this location."""
        return any(part.borrowed for part in self._parts.get(table.name, []))

    def replace(
        self, table: Table, rows: DataFrame, **metric_exprs: Column
    ) -> dict[str, Any]:
        """Replace the contents of ``table`` with ``rows``.

        Returns the row count as ``rows`` and the ``metric_exprs`` aggregates, observed on write.
        """
        part, metrics = self._write(table, rows, metric_exprs)
        self._parts[table.name] = [part]
        return metrics

    def add(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Table | None = None,
        **metric_exprs: Column,
    ) -> dict[str, Any]:
        """Upsert ``rows`` as a new part. The cost scales with the batch size, not the table size.

        Supersedes existing rows with the same key or, if ``replacing`` is given, existing rows
        whose key is in that table's latest write. Returns the same metrics as :meth:`replace`.
        """
        self._merge_small_parts(table)
        part, metrics = self._write(table, rows, metric_exprs)
        if replacing:
            keys_part = self._parts[replacing.name][-1]
            part = part._replace(replaces=keys_part.path, keys=keys_part.rows)
        self._parts.setdefault(table.name, []).append(part)
        return metrics

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        last_id: int,
        altered: Column,
        **metric_exprs: Column,
    ) -> dict[str, Any]:
        """Upsert ``rows`` matching ``altered``, like :meth:`add`. Ids above ``last_id`` are new.

        Inserts supersede nothing, so readers check for superseded rows only if an existing id was
        updated. ``metric_exprs`` are evaluated over all ``rows``, but the table's own columns may
        be null in unchanged rows.
        """
        self._merge_small_parts(table)
        is_update = altered & (F.col(*table.key) <= last_id)
        months = F.collect_set(F.when(is_update, month_partition(table)))
        part, metrics = self._write(
            table, rows, metric_exprs | {"months": months}, altered
        )
        part = part._replace(months=sorted(metrics["months"]), up_to=last_id)
        self._parts.setdefault(table.name, []).append(part)
        return metrics

    def compact(self, table: Table) -> None:
        """Rewrite ``table`` as a single part, so it can be read with a plain scan."""
        if len(self._parts.get(table.name, [])) > 1 or self.borrows(table):
            self.replace(table, self.read(table))

    def publish(self) -> "Store":
        """Commit all pending writes and ``state`` as the next version with a single rename."""
        tables = {
            name: [part._asdict() for part in parts]
            for name, parts in self._parts.items()
        }
        entry = {"id": self.version + 1, "tables": tables, "state": self.state}
        temp_path = self._path(f"{self.log_folder}/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        target_path = self._entry_path(entry["id"])
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentPublishError(
                f"{self.location} already has version {entry['id']}"
            )
        self.version = entry["id"]
        return self

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories unreferenced by the latest versions, for a retention job to delete.

        Call only when no job is writing here: uncommitted directories also appear unreferenced.
        """
        referenced = set()
        for version in range(
            max(self.version - keep_versions, 0) + 1, self.version + 1
        ):
            for parts in Store(self.spark, self.location, version)._parts.values():
                referenced.update(
                    path for part in parts for path in (part.path, part.replaces)
                )
        statuses = (
            self._files.globStatus(self._path(f"{self.location}/*/{'[0-9a-f]' * 32}"))
            or []
        )
        folders = (status.getPath().toString() for status in statuses)
        return [
            path
            for path in folders
            if path.removeprefix(f"{self.location}/") not in referenced
        ]

    def _entry_path(self, version: int):
        return self._path(f"{self.log_folder}/{version:010d}.json")

    def _latest_version(self) -> int:
        entries = self._files.globStatus(self._path(f"{self.log_folder}/*.json"))
        if not entries:
            return 0
        return int(entries[len(entries) - 1].getPath().getName().removesuffix(".json"))

    def _read_entry(self) -> dict[str, Any]:
        stream = self._files.open(self._entry_path(self.version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        metric_exprs: dict[str, Column],
        predicate: Column | None = None,
    ) -> tuple[Part, dict[str, Any]]:
        path = f"{table.name}/{uuid.uuid4().hex}"
        if table.month_of:
            # Rebalance by month to avoid small files while splitting skewed months across tasks.
            rows = rows.withColumn(MONTH_COLUMN, month_partition(table))
            if predicate is not None:
                # Null out the values of rows needed only for metrics to reduce shuffle size.
                rows, predicate = rows.withColumn("_wanted", predicate), F.col(
                    "_wanted"
                )
                rows = rows.withColumns(
                    {n: F.when(predicate, F.col(n)) for n in table.columns}
                )
            rows = rows.hint("rebalance", MONTH_COLUMN)
        # Observe metrics in the write stage, where task retries are not double-counted.
        observation = Observation()
        predicate = F.lit(True) if predicate is None else predicate
        metric_exprs = {"rows": F.count_if(predicate), **metric_exprs}
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
        rows = table.conform(rows.filter(predicate))
        writer = rows.write
        if table.month_of:
            rows = rows.withColumn(MONTH_COLUMN, month_partition(table))
            writer = rows.write.partitionBy(MONTH_COLUMN)
        writer.parquet(f"{self.location}/{path}", compression="zstd")
        metrics = observation.get
        return Part(path, metrics["rows"], path), metrics

    def _scan(
        self, table: Table, path: str, is_external: bool, months: list[int] | None
    ) -> DataFrame:
        """Scan a directory. The month is a partition column, or is derived for external files."""
        is_partitioned = table.month_of and not is_external
        schema = f"{table.ddl}, {MONTH_COLUMN} int" if is_partitioned else table.ddl
        folder = self._path(self.location, path).toString()
        if not is_partitioned:
            df = self.spark.read.schema(schema).parquet(folder)
        elif (df := self._listed.get((folder, schema))) is None:
            # Reuse the file listing: listing many partitions runs a job, and parts are immutable.
            df = self._listed[folder, schema] = self.spark.read.schema(schema).parquet(
                folder
            )
        if not table.month_of:
            return df
        if is_external:
            df = df.withColumn(MONTH_COLUMN, month_partition(table))
        return df if months is None else df.filter(F.col(MONTH_COLUMN).isin(months))

    def _replaced_keys(
        self, table: Table, part: Part, months: list[int] | None
    ) -> DataFrame:
        keys = self._scan(table, part.replaces, part.borrowed, months).select(
            *table.key
        )
        return (
            keys if part.up_to is None else keys.filter(F.col(*table.key) <= part.up_to)
        )

    def _combine(
        self,
        table: Table,
        parts: list[Part],
        months: list[int] | None = None,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Merge ``parts`` on read, dropping rows superseded by a later part."""
        non_empty = {index: part for index, part in enumerate(parts) if part.rows}
        if not non_empty:
            return table.empty(self.spark)
        scans = {
            i: self._scan(table, p.path, p.borrowed, months)
            for i, p in non_empty.items()
        }
        df = _union_with_index(scans, _WRITTEN_IN)
        if row_filter:
            df = row_filter(df)
        later_parts = {
            i: p for i, p in enumerate(parts) if i > min(non_empty) and p.months != []
        }
        if table.key and later_parts:
            keys = {
                i: self._replaced_keys(table, part, months)
                for i, part in later_parts.items()
            }
            max_keys = sum(part.most_keys for part in later_parts.values())
            df = _drop_superseded_rows(
                table, df, _union_with_index(keys, _REPLACED_IN), max_keys
            )
        return df.drop(MONTH_COLUMN, _WRITTEN_IN)

    def _merge_small_parts(self, table: Table) -> None:
        """Compact the latest parts once their total size reaches half that of the preceding part.

        Part sizes then decrease geometrically: a table has at most a few dozen parts after years
        of writes, and a small write does not trigger a rewrite of a large part.
        """
        parts = self._parts.get(table.name, [])
        start = len(parts) - 1
        while start > 0 and parts[start - 1].rows <= 2 * sum(
            part.rows for part in parts[start:]
        ):
            start -= 1
        if len(parts[start:]) < 2:
            return
        merged, _ = self._write(table, self._combine(table, parts[start:]), {})
        if start and any(part.replaces != part.path for part in parts[start:]):
            keys_table = Table(
                f"{table.name}_keys", {name: table.columns[name] for name in table.key}
            )
            key_dfs = (self._replaced_keys(table, part, None) for part in parts[start:])
            keys_part, _ = self._write(
                keys_table, reduce(DataFrame.unionByName, key_dfs).distinct(), {}
            )
            merged = merged._replace(replaces=keys_part.path, keys=keys_part.rows)
        merged = merged._replace(
            months=_get_affected_months(parts[start:]), up_to=parts[start].up_to
        )
        self._parts[table.name] = [*parts[:start], merged]


def _union_with_index(dfs: dict[int, DataFrame], column: str) -> DataFrame:
    indexed_dfs = (df.withColumn(column, F.lit(index)) for index, df in dfs.items())
    return reduce(DataFrame.unionByName, indexed_dfs)


def _drop_superseded_rows(
    table: Table, rows: DataFrame, keys: DataFrame, counted: int
) -> DataFrame:
    """Drop rows whose key is superseded by a later part. Only candidate matches are shuffled."""
    renamed_keys = keys.withColumnsRenamed(
        {name: f"_listed_{name}" for name in table.key}
    )
    equal = eq if set(table.key) <= set(table.required) else F.equal_null
    join_conditions = [
        equal(F.col(name), F.col(f"_listed_{name}")) for name in table.key
    ]
    join_conditions.append(F.col(_WRITTEN_IN) < F.col(_REPLACED_IN))

    # Use an outer join, because Spark would repeat an anti join for each part.
    def drop_matches(df: DataFrame, lookup: DataFrame) -> DataFrame:
        joined = df.join(lookup, join_conditions, "left")
        return joined.filter(F.isnull(_REPLACED_IN)).select(*rows.columns)

    if is_broadcastable(counted):
        return drop_matches(rows, F.broadcast(renamed_keys))
    flagged = flag_bloom_matches(
        rows, table.key, with_digest(keys, table.key), "_doubtful"
    )
    unmatched = flagged.filter("not _doubtful").drop("_doubtful")
    return unmatched.unionByName(
        drop_matches(flagged.filter("_doubtful"), renamed_keys)
    )


def _get_affected_months(parts: list[Part]) -> list[int] | None:
    if any(part.months is None for part in parts):
        return None
    return sorted({month for part in parts for month in part.months})
