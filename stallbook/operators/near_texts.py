"""Fuzzy matching of strings within edit distance 1, without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_within_one_edit(
    left: DataFrame, right: DataFrame, block_col: str, text_col: str
) -> DataFrame:
    """Join rows that share a blocking key and whose ``text_col`` is within edit distance 1.

    The result has ``block_col``, ``left_text``, ``right_text``, the other columns of both sides,
    whose names must differ, and the number of ``edits``.

    Uses symmetric deletion: two strings can only be that close if deleting at most one code point
    from each makes them equal. Each string is indexed by itself and by its deletion variants, and
    only strings that share an index entry are compared. The cost scales with the number of near
    matches, not the square of the block size, so a huge block caused by a placeholder value is
    harmless. The index stores only hashes, so its rows stay narrow regardless of string length.
    """
    pairs = (
        _generate_deletion_variants(left, block_col, text_col, "left_digest")
        .join(
            _generate_deletion_variants(right, block_col, text_col, "right_digest"),
            ["shortened", block_col],
        )
        .drop("shortened")
        .distinct()
    )
    for side, df in (("left", left), ("right", right)):
        digest_col = f"{side}_digest"
        df = df.withColumn(digest_col, F.xxhash64(text_col)).withColumnRenamed(
            text_col, f"{side}_text"
        )
        pairs = pairs.join(df, [block_col, digest_col]).drop(digest_col)
    edit_distance = F.levenshtein("left_text", "right_text", threshold=1)
    return pairs.withColumn("edits", edit_distance).filter(F.col("edits") >= 0)


def _generate_deletion_variants(
    df: DataFrame, block_col: str, text_col: str, digest_col: str
) -> DataFrame:
    value = F.col(text_col)
    position = F.col("position")
    # The position past the end deletes nothing. In a run of equal characters, delete only the last.
    is_past_end = position > F.length(value)
    is_run_end = F.substring(value, position, 1) != F.substring(value, position + 1, 1)
    variant = F.overlay(value, F.lit(""), position, F.lit(1))
    return (
        df.select(block_col, text_col)
        .distinct()
        .withColumn(digest_col, F.xxhash64(value))
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length(value) + 1)))
        .filter(is_past_end | is_run_end)
        .select(F.xxhash64(variant).alias("shortened"), block_col, digest_col)
    )
