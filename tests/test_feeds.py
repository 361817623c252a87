"""Tests for reading, normalising and staging the four sources."""

from pathlib import Path

import pytest

from stallbook.sources import feeds, sql, tables
from stallbook.sources.reader import SchemaMismatchError, read_table
from stallbook.sources.tables import Table
from tests.rows import customer, make_source_order
from tests.support import write_table_file


def test_schema_error_reports_both_missing_columns_and_type_mismatches(spark, tmp_path):
    columns = tables.CUSTOMER_COLUMNS | {"customer_birthday": "string"}
    del columns["customer_email"]
    write_table_file(tmp_path, Table("ext_customers", columns), [])
    with pytest.raises(
        SchemaMismatchError, match="birthday is string.*email is missing"
    ):
        read_table(spark, str(tmp_path), tables.EXT_CUSTOMERS)


def test_rejects_missing_load_timestamp_column_but_accepts_nulls(spark, tmp_path):
    write_table_file(tmp_path, tables.D_CUSTOMER, [customer(1)])
    write_table_file(tmp_path, tables.D_CUSTOMER, [{}])
    assert read_table(spark, str(tmp_path), tables.D_CUSTOMER).count() == 2
    write_table_file(
        tmp_path, Table("d_customer", tables.CUSTOMER_COLUMNS), [customer(2)]
    )
    with pytest.raises(SchemaMismatchError, match="load_dttm is missing"):
        read_table(spark, str(tmp_path), tables.D_CUSTOMER)


def test_ignores_column_order_and_extra_columns(spark, tmp_path):
    columns = {"note": "string"} | dict(reversed(tables.CUSTOMER_COLUMNS.items()))
    write_table_file(tmp_path, Table("ext_customers", columns), [customer(4)])
    row = read_table(spark, str(tmp_path), tables.EXT_CUSTOMERS).first()
    assert list(row) == [customer(4)[name] for name in tables.CUSTOMER_COLUMNS]


def test_deduplicates_lookup_rows_on_staging_columns(spark, tmp_path):
    customers = Table("noted_customers", tables.CUSTOMER_COLUMNS | {"note": "string"})
    feed = feeds.Feed(
        "noted", tables.EXT_ORDERS, (feeds.Lookup(customers, ("customer_id",)),)
    )
    write_table_file(tmp_path, tables.EXT_ORDERS, [make_source_order(1)])
    write_table_file(
        tmp_path, customers, [make_source_order(1) | {"note": note} for note in "ab"]
    )
    assert feeds.read_staged(spark, str(tmp_path), [feed]).count() == 1
