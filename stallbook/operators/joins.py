"""Large-to-small join helpers for keys that may be heavily skewed."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A million rows with a few numeric columns take tens of megabytes on each executor.
BROADCAST_ROWS = 1_000_000

# An IN list of this size is still quick to plan and to evaluate against file statistics.
MAX_IN_LIST_IDS = 1_000

# Bloom filter size in 64-bit words. The false positive rate is about 1% at two million hashes.
FILTER_WORDS = 1 << 19

DIGEST_COLUMN = "_digest"


def with_digest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a hash of ``key``. Collisions are harmless because the keys are always compared too."""
    return rows.withColumn(DIGEST_COLUMN, F.xxhash64(*key))


def secondary_digest(key: Sequence[str]) -> Column:
    """Hash ``key`` with a second hash function, extending its digest to 96 bits.

    With a hundred million keys, the probability of any collision on both hashes is below 1e-13.
    """
    return F.hash(*key)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` already grouped by ``key``, avoiding skewed tasks.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A side that is already partitioned by the key is not shuffled again, so all rows
    of a hot key land in one task. Adding a hash of the key to the join key forces that shuffle, and
    also avoids most comparisons of long string keys. A lookup that turns out to be small is still
    broadcast.
    """
    return (
        with_digest(rows, key)
        .join(with_digest(lookup, key), [DIGEST_COLUMN, *key], how)
        .drop(DIGEST_COLUMN)
    )


def is_broadcastable(counted: int) -> bool:
    """Return whether ``counted`` fixed-width rows are within the broadcast threshold."""
    return counted <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, counted: int) -> DataFrame:
    """Broadcast fixed-width ``rows`` if their maximum row count, ``counted``, is small enough.

    Spark estimates a filtered table at its unfiltered size, and would start shuffling the other
    side of the join before it has runtime statistics. Above the threshold, Spark picks the strategy.
    """
    return F.broadcast(rows) if is_broadcastable(counted) else rows


def build_id_filter(
    ids: DataFrame, column: str, counted: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows whose integer ``column`` is in ``ids``, which has ``counted`` rows.

    A small set of ids becomes an IN predicate, which is pushed down to the scan for file skipping.
    """
    ids = ids.select(column)
    if not is_broadcastable(counted):
        bitmap = build_id_bitmap(ids, column)
        return partial(in_bitmap, column=column, bitmap=bitmap, words=bitmap.count())
    if counted > MAX_IN_LIST_IDS:
        return lambda rows: rows.join(F.broadcast(ids), column, "left_semi")
    in_list = ", ".join(f"{value:d}L" for (value,) in ids.dropna().collect())
    return lambda rows: rows.filter(f"{column} in ({in_list or 'null'})")


def build_id_bitmap(rows: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Encode each group's integer ``column`` values as the set ``bits`` of 64-bit words."""
    word_index, mask = _get_word_index_and_mask(column)
    return rows.groupBy(*group_cols, word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )


def in_bitmap(rows: DataFrame, column: str, bitmap: DataFrame, words: int) -> DataFrame:
    """Return exactly the rows whose ``column`` is in a bitmap from :func:`build_id_bitmap`.

    ``words`` is the bitmap's row count. Adjacent ids share a word, so up to 64 times as many can be
    broadcast as in a plain list.
    """
    word_index, mask = _get_word_index_and_mask(column)
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(mask) != 0)
    return rows.join(broadcast_if_small(bitmap, words), is_set, "left_semi")


def _get_word_index_and_mask(column: str) -> tuple[Column, Column]:
    return F.shiftright(column, 6), F.expr(f"shiftleft(1L, cast({column} & 63 as int))")


def sieve(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], counted: int
) -> DataFrame:
    """Pre-filter ``rows`` before a join to ``wanted``, which has at most ``counted`` rows.

    Only the key hashes are broadcast, at eight bytes each regardless of key length. Every row with
    a matching key is kept. If there are too many keys to broadcast, no rows are filtered out.
    """
    if not is_broadcastable(counted):
        return rows
    digests = with_digest(wanted, key).select(DIGEST_COLUMN)
    return rows.join(
        F.broadcast(digests), F.xxhash64(*key) == F.col(DIGEST_COLUMN), "left_semi"
    )


def flag_bloom_matches(
    rows: DataFrame, key: Sequence[str], digests: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true wherever the hash of ``key`` is in ``digests``.

    ``rows`` are checked against a broadcast Bloom filter of bounded size, without a shuffle. False
    positives increase as the filter fills up, so flagged rows need an exact check afterwards.
    """

    def get_bloom_index_and_mask(digest: Column) -> tuple[Column, Column]:
        offsets = (
            F.shiftrightunsigned(digest, shift).cast("int") % 64
            for shift in (46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        )
        return F.pmod(digest, F.lit(FILTER_WORDS)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = get_bloom_index_and_mask(F.col(DIGEST_COLUMN))
    bloom_filter = digests.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = get_bloom_index_and_mask(F.xxhash64(*key))
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return joined.select(
        *rows.columns, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
    )


def thin_out(rows: DataFrame, key: Sequence[str], digests: DataFrame) -> DataFrame:
    """Return the rows flagged by :func:`flag_bloom_matches`: all matches, plus false positives."""
    return (
        flag_bloom_matches(rows, key, digests, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def filter_latest_candidates(
    rows: DataFrame, key: Sequence[str], day: str
) -> DataFrame:
    """Return a superset of the rows with the latest ``day`` per ``key``. Null dates sort first.

    Only hashes and dates are shuffled, regardless of row width. Keys must not contain nulls.
    """
    hashed = rows.withColumns(
        {"_first": F.xxhash64(*key), "_second": secondary_digest(key)}
    )
    latest = hashed.groupBy("_first", "_second").agg(F.max(day).alias(day))
    filter_key = ["_first", day]
    return thin_out(hashed, filter_key, with_digest(latest, filter_key)).select(
        *rows.columns
    )
