"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from pathlib import Path

import pytest
from stallbook.sources import tables
from stallbook.sources.reader import SchemaMismatchError
from stallbook.sources.sql import STAGED_EXTERNAL_ORDERS, STAGED_TWO_TABLE_ORDERS
from stallbook.streaming import sql, totals
from stallbook.warehouse.load import Warehouse
from tests.rows import make_source_order
from tests.support import (
    write_table_file,
)


def test_stream_processes_late_file_with_old_modification_time(
    spark, tmp_path, location
):
    write_table_file(tmp_path, tables.SRC1_WIDE, [make_source_order(1)])
    totals.stream_order_status(spark, str(tmp_path), location)
    os.utime(
        write_table_file(tmp_path, tables.SRC1_WIDE, [make_source_order(2)]), (0, 0)
    )
    assert totals.stream_order_status(spark, str(tmp_path), location).count() == 2


def test_stream_rejects_files_with_mismatched_schema(spark, tmp_path):
    write_table_file(tmp_path, tables.Table("src1_wide", {"order_id": "string"}), [])
    with pytest.raises(SchemaMismatchError):
        totals.stream_order_status(spark, str(tmp_path))
