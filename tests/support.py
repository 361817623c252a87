"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import contextlib
import io
import math
import re
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from stallbook.sources.feeds import FEEDS
from stallbook.sources.tables import Table

SOURCE_TABLES = [table for feed in FEEDS for table in feed.tables]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# explain() prints to stdout, which all threads share, so capturing a plan needs a lock.
_STDOUT_LOCK = threading.Lock()


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Missing columns are null; extras are ignored."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_table_file(
    base_dir: Path | str, table: Table, rows: Iterable[Mapping]
) -> Path:
    """Write ``rows`` to a new Parquet file in the table's directory and return its path."""
    path = Path(base_dir, f"{table.name}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)
    return path


def read_table_rows(base_dir: str, table: Table) -> list[dict]:
    """Read a table under ``base_dir`` as a list of dicts."""
    return pq.read_table(Path(base_dir, f"{table.name}.parquet")).to_pylist()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``df`` as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the physical plan of ``df``."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as plan_output:
        df.explain("formatted")
    return re.findall(r"\) Exchange\nInput(.*)", plan_output.getvalue())


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert equality on the columns ``sql`` returns, ignoring row order; floats match to nine digits."""
    reference = connection.sql(sql)
    expected = sorted(reference.fetchall(), key=_sort_key)
    actual = sorted(
        map(tuple, result_df.select(*reference.columns).collect()), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{reference.columns}\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _same_value(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_unique(df: DataFrame, column: str) -> None:
    """Assert that ``column`` contains no nulls or duplicates."""
    value_counts = to_multiset(df, column)
    assert (None,) not in value_counts
    assert set(value_counts.values()) <= {1}
