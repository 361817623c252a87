"""Top-k candidate selection from ranked item lists (shelves), excluding items already owned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.ordered import SortOrder, add_exclusive_running_sum

# Number of ranks that one task generates at a time for an owner with many items.
RANKS_PER_BLOCK = 1024


def get_top_unowned_candidates(
    wanted: DataFrame, shelves: DataFrame, owned: DataFrame, order: SortOrder, k: int
) -> DataFrame:
    """Return a superset of the top ``k`` unowned items for each ``wanted`` (``owner``, ``shelf``).

    ``shelves`` has distinct (``shelf``, ``item``), ranked by ``order``, and ``owned`` has distinct
    (``owner``, ``item``). The result has the columns of ``wanted`` and ``shelves`` plus ``place``,
    the item's zero-based rank within its shelf, so the caller can select the top items.

    If an owner has m items of a shelf, the top k unowned items are within its first m + k ranks.
    Only those ranks are checked, so the cost is linear in the number of owned items, and the result
    is exact even for an owner of nearly every item.
    """
    ranked = add_exclusive_running_sum(shelves, ["shelf"], order, F.lit(1), "place")
    owned_counts = owned.join(shelves, "item").groupBy("owner", "shelf").count()
    max_rank = F.zeroifnull("count") + (k - 1)
    block_start = F.col("first_place")
    block_starts = F.sequence(F.lit(0), max_rank, F.lit(RANKS_PER_BLOCK))
    block_ranks = F.sequence(
        block_start, F.least(max_rank, block_start + (RANKS_PER_BLOCK - 1))
    )
    candidate_ranks = (
        wanted.join(owned_counts, ["owner", "shelf"], "left")
        .withColumn("first_place", F.explode(block_starts))
        .repartition("owner", "shelf", "first_place")
        .select(*wanted.columns, F.explode(block_ranks).alias("place"))
    )
    return candidate_ranks.join(ranked, ["shelf", "place"]).join(
        owned, ["owner", "item"], "left_anti"
    )
