"""Detect schema drift across a table's Parquet files by reading every footer on the executors.

Spark infers the schema from one file and silently fills in nulls where another lacks a column. A
merged schema shows every type that occurs, but also hides missing columns. The files are therefore
also scanned for a sentinel that is only used as the default for a missing column. For a file with
all columns, the footer statistics rule out the sentinel and no rows are read.
"""

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stallbook.functions.keys import any_of
from stallbook.sources.tables import Table

# For each declared type, a value that lies outside the range of any real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "string": "'\U0010ffff missing'",
    "date": "date '0002-03-04'",
    "timestamp_ntz": "timestamp_ntz '0002-03-04 05:06:07'",
}

StoredColumn = tuple[str, str | None]


def stored_columns(spark: SparkSession, table: Table, *paths: str) -> set[StoredColumn]:
    """Return all stored (name, type) pairs, plus (name, None) for declared columns a file lacks."""
    try:
        merged = spark.read.parquet(*paths, mergeSchema=True)
    except Py4JJavaError as error:
        files = list_files(spark, table, *paths)
        if "CANNOT_MERGE" not in str(error) or len(files) < 2:
            raise
        left, right = (
            stored_columns(spark, table, *half) for half in (files[::2], files[1::2])
        )
        return left | right

    columns = {
        *merged.dtypes,
        *((name, None) for name in table.columns.keys() - merged.columns),
    }
    files = merged.inputFiles()
    if len(files) > 1:
        columns |= {
            (name, None)
            for name in _find_partially_missing_columns(merged, table, paths)
        }
        for file in _find_empty_files(merged, files):
            columns |= stored_columns(spark, table, file)
    return columns


def list_files(spark: SparkSession, table: Table, *paths: str) -> list[str]:
    """List the data files at ``paths``, escaped for Spark's readers, without opening them."""
    return [
        _uri_to_escaped_path(uri)
        for uri in spark.read.schema(table.ddl).parquet(*paths).inputFiles()
    ]


def _uri_to_escaped_path(uri: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _find_partially_missing_columns(
    merged: DataFrame, table: Table, paths: Sequence[str]
) -> list[str]:
    """Return the correctly typed columns that are missing from at least one non-empty file."""
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[dtype]
        for name, dtype in table.columns.items() & set(merged.dtypes)
    }
    if not sentinels:
        return []
    fields = [
        StructField(
            name, merged.schema[name].dataType, metadata={"EXISTS_DEFAULT": sentinel}
        )
        for name, sentinel in sentinels.items()
    ]
    df = merged.sparkSession.read.schema(StructType(fields)).parquet(*paths)

    def find_missing(names: set[str]) -> DataFrame:
        conditions = {name: F.col(name) == F.expr(sentinels[name]) for name in names}
        missing_names = F.array(
            *(F.when(is_missing, name) for name, is_missing in conditions.items())
        )
        return (
            df.filter(any_of(conditions.values()))
            .select(F.explode(missing_names))
            .dropna()
        )

    # Scan timestamp_ntz columns separately: Spark cannot push down their predicates, or any
    # predicate ORed with one.
    timestamp_columns = {
        name for name in sentinels if table.columns[name] == "timestamp_ntz"
    }
    scans = map(
        find_missing,
        filter(None, [timestamp_columns, sentinels.keys() - timestamp_columns]),
    )
    return [name for (name,) in reduce(DataFrame.union, scans).distinct().collect()]


def _find_empty_files(merged: DataFrame, files: Sequence[str]) -> list[str]:
    """Return the files with no rows, which the sentinel scan cannot check."""
    non_empty_files = merged.select("_metadata.file_path").distinct().collect()
    non_empty_files = {urlsplit(uri).path for (uri,) in non_empty_files}
    return [
        _uri_to_escaped_path(uri)
        for uri in files
        if urlsplit(uri).path not in non_empty_files
    ]
