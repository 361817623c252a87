"""Tests for store publishing, versioning and upserts."""

import random
import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stallbook.session import (
    get_checkpoint_dir,
    materialise,
    release_scratch,
    scratch_tables,
)
from stallbook.sources.store import ConcurrentPublishError, Store
from stallbook.sources.tables import Table
from tests.rows import make_df
from tests.support import to_multiset

STOCK = Table(
    "stock", {"item": "bigint", "amount": "bigint"}, ("amount",), key=("item",)
)
TOUCHED = Table("touched", {"item": "bigint"})


def make_stock_df(spark, amounts: dict):
    return make_df(
        spark,
        STOCK,
        [{"item": item, "amount": amount} for item, amount in amounts.items()],
    )


def get_input_folders(df) -> set[Path]:
    return {Path(file_path).parent for file_path in df.inputFiles()}


def test_rows_and_state_are_visible_only_after_publish(spark, location):
    writer = Store(spark, location)
    writer.replace(STOCK, make_stock_df(spark, {1: 5}))
    writer.state["note"] = "first"
    reader = Store(spark, location)
    assert (reader.version, reader.state, reader.read(STOCK).count()) == (0, {}, 0)

    writer.publish()
    reader = Store(spark, location)
    assert (reader.state, to_multiset(reader.read(STOCK))) == (
        {"note": "first"},
        {(1, 5): 1},
    )


def test_earlier_versions_stay_readable(spark, location):
    store = Store(spark, location)
    for amount in (5, 6):
        store.replace(STOCK, make_stock_df(spark, {1: amount}))
        store.state["amount"] = amount
        store.publish()
    store_v1 = Store(spark, location, version=1)
    assert to_multiset(store_v1.read(STOCK)) == {(1, 5): 1}
    assert to_multiset(store_v1.log("amount int")) == {(1, 5): 1}
    assert to_multiset(store.log("amount int")) == {(1, 5): 1, (2, 6): 1}


def test_concurrent_publish_rejects_second_writer(spark, location):
    first_writer = Store(spark, location)
    second_writer = Store(spark, location)
    first_writer.state["by"], second_writer.state["by"] = "first", "second"
    first_writer.publish()
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish()
    assert Store(spark, location).state == {"by": "first"}


def test_null_in_required_column_fails_write(spark, location):
    with pytest.raises(Exception, match="stock.amount must not be null"):
        Store(spark, location).replace(STOCK, make_stock_df(spark, {1: None}))


def test_write_task_retry_does_not_duplicate_rows_or_metrics(spark, location):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of a task")

    df = spark.range(40_000, numPartitions=2).selectExpr("id as item", "2L as amount")
    store = Store(spark, location)
    metrics = store.replace(
        STOCK, df.mapInArrow(fail_first_attempt, STOCK.ddl), all=F.sum("amount")
    )
    assert metrics == {"rows": 40_000, "all": 80_000}
    assert store.read(STOCK).count() == 40_000


def test_random_upserts_and_deletes_match_reference_dict(spark, location):
    rng = random.Random(1)
    expected = dict.fromkeys([None, *range(400)], 0)
    store = Store(spark, location)
    store.replace(STOCK, make_stock_df(spark, expected))
    base_folders = get_input_folders(store.read(STOCK))
    for step in range(1, 13):
        affected_keys = rng.sample([None, *range(390, 410)], 6)
        upserts = dict.fromkeys(affected_keys[:3], step)
        if step % 2:
            store.replace(
                TOUCHED, make_stock_df(spark, dict.fromkeys(affected_keys, 0))
            )
            store.add(STOCK, make_stock_df(spark, upserts), replacing=TOUCHED)
            expected = {
                item: amount
                for item, amount in expected.items()
                if item not in affected_keys
            }
        else:
            store.add(STOCK, make_stock_df(spark, upserts))
        expected |= upserts
        store.publish()
        assert to_multiset(Store(spark, location).read(STOCK)) == Counter(
            expected.items()
        )

    assert base_folders < get_input_folders(store.read(STOCK))
    assert len(get_input_folders(store.read(STOCK))) < 9
    store.compact(STOCK)
    assert len(get_input_folders(store.read(STOCK))) == 1
    assert to_multiset(store.read(STOCK)) == Counter(expected.items())


def test_copy_without_unused_folders_is_complete(spark, location, tmp_path):
    store = Store(spark, location)
    for amount in (1, 2):
        store.replace(STOCK, make_stock_df(spark, {1: amount, 2: amount}))
        store.publish()
    store.add(STOCK, make_stock_df(spark, {2: 3}))
    store.publish()
    assert store.unused_folders(keep_versions=3) == []
    (unused_folder,) = store.unused_folders(keep_versions=1)

    shutil.copytree(
        location,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(Path(unused_folder).name),
    )
    assert to_multiset(Store(spark, str(tmp_path / "copy")).read(STOCK)) == {
        (1, 2): 1,
        (2, 3): 1,
    }


def test_scratch_tables_are_deleted_on_context_exit_and_results_on_release(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    with scratch_tables(spark) as write_scratch:
        intermediate_df = write_scratch(spark.range(3))
        result_df = materialise(intermediate_df)
    assert not exists_on_disk(intermediate_df) and result_df.count() == 3
    release_scratch(spark)
    assert not exists_on_disk(result_df)


def mock_cluster_session(conf: dict):
    context = Mock(master="yarn", getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_read_from_cluster_config():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_tables_are_compressed_with_zstd(spark, location):
    store = Store(spark, location)
    store.replace(STOCK, make_stock_df(spark, {1: 5}))
    assert {
        Path(file_path).suffixes[-2] for file_path in store.read(STOCK).inputFiles()
    } == {".zstd"}
