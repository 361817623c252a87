"""Read ``<folder>/<table>.parquet`` (a file or directory) and validate its schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import run_concurrently
from stallbook.sources.footers import stored_columns
from stallbook.sources.tables import Table


class SchemaMismatchError(ValueError):
    """Raised when a file is missing a declared column or stores it with a different type."""


def table_path(folder: str, table: Table) -> str:
    """Return the Parquet path of ``table`` under ``folder``."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def validate_schema(spark: SparkSession, table: Table, *paths: str) -> None:
    """Raise an error listing all missing or mistyped columns. Extra columns are allowed."""
    actual_columns = sorted(stored_columns(spark, table, *paths), key=str)
    mismatches = [
        f"{name} is {actual_type or 'missing'}, declared {expected_type}"
        for name, expected_type in table.columns.items()
        for column, actual_type in actual_columns
        if column == name and actual_type != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"In a file of {table.name}, {'; '.join(mismatches)}")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's declared columns, validating the schema of every file."""
    path = table_path(folder, table)
    # List files before validating, so a file arriving in between is never read unvalidated.
    df = spark.read.schema(table.ddl).parquet(path)
    validate_schema(spark, table, path)
    return df.selectExpr(*table.columns)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables concurrently to overlap file listing and footer reads."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, table) for table in tables)
    )
