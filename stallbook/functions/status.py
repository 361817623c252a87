"""Order status expressions. Matching is exact: ``Done`` and ``done `` do not match ``done``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in lifecycle sequence.
STATUSES = ("created", "in progress", "delivery", "done")
OPEN_STATUSES = STATUSES[:-1]
DONE = STATUSES[-1]


def is_done() -> Column:
    """Return whether the order is done, or null if its status is null."""
    return F.col("order_status") == DONE


def is_open() -> Column:
    """Return whether the order has an open status, or null if its status is null."""
    return F.col("order_status").isin(*OPEN_STATUSES)


def order_state() -> Column:
    """Build a struct of status and completion date that sorts by lifecycle progress.

    Unknown and null statuses sort before all known ones. Ties are broken by completion date, then
    by status string, so the maximum state is deterministic regardless of row order.
    """
    progress = F.coalesce(
        F.array_position(F.lit(list(STATUSES)), F.col("order_status")), F.lit(0)
    )
    return F.struct(progress.alias("progress"), "order_completion_date", "order_status")


def status_counts() -> list[Column]:
    """Return aggregates that count orders by status. Null statuses are excluded from all counts."""
    counts = [
        F.count_if(F.col("order_status") == status).alias(
            f"count_order_{status.replace(' ', '_')}"
        )
        for status in STATUSES
    ]
    return [*counts, F.count_if(~is_done()).alias("count_order_not_done")]
