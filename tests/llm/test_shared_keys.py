"""Tests for duplicate index keys, checked against a simple count, and for hot key partitioning."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from stallbook.llm import shared_keys
from stallbook.llm.shared_keys import filter_duplicate_keys
from tests.llm.support import table
from tests.support import to_multiset

ENTRIES_SCHEMA = "id long, key long"


def test_returns_exactly_the_entries_with_duplicate_keys(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(1)
    keys = [rng.randint(-2_000, 2_000) for _ in range(2_000)] + [0] * 1_000
    keys += [-(2**63), -(2**63), 2**63 - 1]
    rng.shuffle(keys)
    rows = [(-1, 10**6), *enumerate(keys), (-1, 10**6)]
    key_counts = Counter(key for _, key in rows)

    duplicates_df = filter_duplicate_keys(
        table(spark, rows, ENTRIES_SCHEMA), entries_per_sort=250
    )
    assert to_multiset(duplicates_df) == Counter(
        row for row in rows if key_counts[row[1]] > 1
    )


def test_range_partitions_stay_balanced_with_hot_key():
    ids = np.arange(30_000)
    batch = pa.record_batch({"id": ids, "key": np.where(ids % 3, ids, 0)})
    input_batches = (batch.slice(start, 1_000) for start in range(0, len(batch), 1_000))
    bytes_per_range = Counter()
    for output_batch in shared_keys._partition_by_key_range(
        input_batches, ranges=20, run_length=2_000
    ):
        for range_id, payload in zip(
            output_batch["range"], output_batch["entries"], strict=True
        ):
            bytes_per_range[range_id] += len(payload)
    assert bytes_per_range.total() == batch.nbytes
    assert max(bytes_per_range.values()) < 1.2 * bytes_per_range.total() / 20


def test_empty_index_returns_no_rows(spark):
    assert filter_duplicate_keys(table(spark, [], ENTRIES_SCHEMA)).collect() == []
