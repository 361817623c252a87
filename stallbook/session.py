"""Spark session settings, shared scratch storage, and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One customer or product may account for a third of all orders. Splitting its skewed join
    # partition is worthwhile even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows sharing a key compress five times better.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid sorting orders when runtime statistics show that every
    # build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Order tracking accepts arbitrarily late data, so its state must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Metrics observed during writes arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A load or refresh overflows the default codegen cache, and streams run them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With per-session class loaders, every stream would recompile all the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materialise = Callable[[DataFrame], DataFrame]

_materialised_paths: list[str] = []


def build_session(
    name: str = "stallbook", settings: Mapping[str, str] = {}
) -> SparkSession:
    """Build a session with recommended settings. Master and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **settings})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_dir = f"stallbook-{spark.sparkContext.applicationId}"
    return f"{get_checkpoint_dir(spark)}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared scratch storage, where they survive executor loss.

    Writing them as a table gives Spark accurate size statistics. A ``checkpoint()`` would inherit
    its plan's size estimate, which iterative joins multiply until query planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    _materialised_paths.append(path)
    return _write_and_read_back(rows, path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialise]:
    """Yield a function that materialises a job's intermediate tables, and delete them on exit.

    Each step's shuffle files are removed as soon as its table is written, so the job only needs
    enough disk for its largest step. Use ``materialise`` for results read after the block exits.
    """
    scratch_dir = new_scratch_path(spark, "steps")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield lambda rows: _write_and_read_back(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
        _delete_dir(spark, scratch_dir)


def release_scratch(spark: SparkSession) -> None:
    """Delete the tables written by ``materialise``. Call only when they are no longer needed."""
    while _materialised_paths:
        _delete_dir(spark, _materialised_paths.pop())


def _delete_dir(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the block exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def caching() -> Iterator[Materialise]:
    """Yield a function that keeps any number of DataFrames :func:`cached` until the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in the given order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
