"""Append rows to stored tables, deduplicating within and across batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import sieve
from stallbook.session import cached
from stallbook.sources.store import Store
from stallbook.sources.tables import Table

FINGERPRINT = "fingerprint"


def add_unseen(
    store: Store, table: Table, rows: DataFrame, distinct: bool = False
) -> int:
    """Append the distinct ``rows`` not already in ``table`` and return the number appended.

    Each row is stored with its SHA-256 hash, so later batches only need to scan that column.
    Set ``distinct`` if the input is already deduplicated to skip the deduplication shuffle.
    """
    target_table = Table(table.name, table.columns | {FINGERPRINT: "binary"})
    row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    rows = rows.select(*table.columns)
    rows = (rows if distinct else rows.distinct()).withColumn(FINGERPRINT, row_hash)
    if not store.holds(target_table):
        return store.add(target_table, rows)["rows"]
    with cached(rows):
        existing = sieve(
            store.read(target_table).select(FINGERPRINT),
            rows,
            [FINGERPRINT],
            rows.count(),
        )
        return store.add(target_table, rows.join(existing, FINGERPRINT, "left_anti"))[
            "rows"
        ]
