"""Find hash index entries with duplicate keys.

Nearly all keys in such an index are unique, so an aggregation would hash and shuffle a row per key
only to drop it. Instead, entries are shuffled as packed binary buffers, one per key range, and each
range is sorted to make equal keys adjacent.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.llm.batches import ColumnBatch, map_partitions
from stallbook.llm.text import lengths_to_offsets, splitmix64

# Number of entries per in-memory sort, which uses about 30 MB.
ENTRIES_PER_SORT = 1 << 19

_ENTRY = np.dtype([("id", "<i8"), ("key", "<i8")])


def filter_duplicate_keys(
    entries: DataFrame, entries_per_sort: int = ENTRIES_PER_SORT
) -> DataFrame:
    """Return the rows of ``entries`` (``id``, ``key``, both non-null longs) with a duplicate key.

    In each sorted run, the first two entries of a key go to that key's partition, which is enough
    to detect the duplicate there. The rest are partitioned by id and passed through, so a hot key
    does not skew any one task. ``entries`` is read twice.

    A retried task must send each entry to the same partition, so row order within an input
    partition must be deterministic, as it is in a materialised table or after a sort.
    """
    min_partitions = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(entries.count() / entries_per_sort), min_partitions)
    pack = partial(
        _partition_by_key_range, ranges=num_partitions, run_length=entries_per_sort
    )
    packed = map_partitions(entries, pack, "range int, settled boolean, entries binary")
    return map_partitions(
        packed.repartitionById(num_partitions, "range"),
        _find_duplicate_entries,
        "id long, key long",
    )


def _batch_entries(
    parts: Iterator[pa.RecordBatch], run_length: int
) -> Iterator[np.ndarray]:
    """Yield the entries of ``parts`` in key-sorted runs of about ``run_length`` entries."""
    run, num_buffered = [], 0
    for batch in parts:
        entries = np.empty(len(batch), _ENTRY)
        entries["id"], entries["key"] = batch["id"], batch["key"]
        run.append(entries)
        num_buffered += len(entries)
        if num_buffered >= run_length:
            yield _sort_by_key(run)
            run, num_buffered = [], 0
    if run:
        yield _sort_by_key(run)


def _sort_by_key(chunks: list[np.ndarray]) -> np.ndarray:
    entries = np.frombuffer(b"".join(chunks), _ENTRY)
    return entries.take(np.argsort(entries["key"]))


def _partition_by_key_range(
    parts: Iterator[pa.RecordBatch], ranges: int, run_length: int
) -> Iterator[ColumnBatch]:
    for run in _batch_entries(parts, run_length):
        is_confirmed = np.zeros(len(run), bool)
        is_confirmed[2:] = run["key"][2:] == run["key"][:-2]
        hashes = splitmix64(
            np.where(is_confirmed, run["id"], run["key"]).view(np.uint64)
        )
        bucket_ids = (hashes % ranges * 2 + is_confirmed).astype(
            np.min_scalar_type(2 * ranges)
        )
        order = np.argsort(bucket_ids, kind="stable")
        sizes = np.bincount(bucket_ids)
        nonempty_buckets = np.flatnonzero(sizes)
        chunks = np.split(
            run.take(order), lengths_to_offsets(sizes[nonempty_buckets])[1:-1]
        )
        yield {
            "range": nonempty_buckets // 2,
            "settled": nonempty_buckets % 2 == 1,
            "entries": [chunk.tobytes() for chunk in chunks],
        }


def _find_duplicate_entries(parts: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    candidates = []
    for batch in parts:
        duplicates = []
        for is_confirmed, payload in zip(
            batch["settled"].to_pylist(), batch["entries"].to_pylist()
        ):
            (duplicates if is_confirmed else candidates).append(
                np.frombuffer(payload, _ENTRY)
            )
        if duplicates:
            yield _to_columns(np.concatenate(duplicates))
    entries = _sort_by_key(candidates)
    match_idx = np.flatnonzero(entries["key"][1:] == entries["key"][:-1])
    is_duplicate = np.zeros(len(entries), bool)
    is_duplicate[match_idx] = is_duplicate[match_idx + 1] = True
    yield _to_columns(entries[is_duplicate])


def _to_columns(entries: np.ndarray) -> ColumnBatch:
    return {name: entries[name] for name in _ENTRY.names}
