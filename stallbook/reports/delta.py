"""Watermark-based change detection on the star schema, for incremental report refreshes."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import LAST_REFRESH
from stallbook.functions.keys import any_of
from stallbook.functions.periods import timestamp_literal
from stallbook.operators.joins import is_broadcastable, broadcast_if_small
from stallbook.sources.tables import CUSTOMER_COLUMNS
from stallbook.warehouse.entities import DIMENSIONS, ENTITIES, ORDER, Entity
from stallbook.warehouse.star import LOAD_TIMESTAMP_COLUMNS, Star

# The watermark of a report whose log is empty.
INITIAL_WATERMARK = datetime(1900, 1, 1)

# The load timestamp up to which each table has been processed. Watermarks are tracked per table so
# that no rows are skipped when one table is written earlier or later than the others.
Watermarks = Mapping[Entity, datetime]


def build_uniform_watermarks(watermark: datetime) -> Watermarks:
    """Return the same watermark for all four tables."""
    return dict.fromkeys(ENTITIES, watermark)


@dataclass(frozen=True)
class Delta:
    """The orders whose fact row or any dimension row was loaded after its table's watermark."""

    star: Star
    since: Watermarks

    def is_newer(self, entity: Entity) -> Column:
        """Flag rows of :meth:`orders` whose ``entity`` row was loaded after its watermark."""
        return F.col(LOAD_TIMESTAMP_COLUMNS[entity]) > timestamp_literal(
            self.since[entity]
        )

    def is_empty(self) -> bool:
        """Return True if no table has rows newer than its watermark."""
        return not any(count for count, _ in self._newer.values())

    def next_watermarks(self) -> Watermarks:
        """Return each table's latest load timestamp, or its watermark if it has no newer rows."""
        return {
            entity: latest or self.since[entity]
            for entity, (_, latest) in self._newer.items()
        }

    def orders(self) -> DataFrame:
        """Return one denormalised row per changed order, excluding orders missing a dimension row.

        An OR across the four load timestamps cannot be pushed below the joins. When few dimension
        rows have changed, their ids are broadcast and only the affected facts are joined; if none
        have changed, this reduces to a filter on the fact scan. Otherwise every fact is joined
        once to each dimension and then filtered on the load timestamps.
        """
        if not all(
            is_broadcastable(self._newer[dimension][0]) for dimension in DIMENSIONS
        ):
            return self.star.flatten().filter(any_of(map(self.is_newer, ENTITIES)))
        return self.star.with_orders(self._touched(self.star[ORDER])).flatten()

    def parties(self) -> DataFrame:
        """Return the customer and craftsman ids for each row of :meth:`orders`."""
        orders = (
            self.orders()
            if self.star.joined is None
            else self._touched(self.star.joined)
        )
        return orders.select("customer_id", "craftsman_id")

    def _touched(self, facts: DataFrame) -> DataFrame:
        flagged = facts
        is_changed = F.col("load_dttm") > timestamp_literal(self.since[ORDER])
        for dimension in DIMENSIONS:
            if changed_count := self._newer[dimension][0]:
                flag = f"{dimension.name}_changed"
                ids = self._newer_rows(dimension).select(
                    dimension.id, F.lit(True).alias(flag)
                )
                flagged = flagged.join(
                    broadcast_if_small(ids, changed_count), dimension.id, "left"
                )
                is_changed |= F.col(flag).isNotNull()
        return flagged.filter(is_changed).select(*facts.columns)

    def _newer_rows(self, entity: Entity) -> DataFrame:
        return self.star[entity].filter(
            F.col("load_dttm") > timestamp_literal(self.since[entity])
        )

    @cached_property
    def _newer(self) -> dict[Entity, tuple[int, datetime | None]]:
        """The count and latest load timestamp of the rows newer than each table's watermark."""
        summaries = (
            self._newer_rows(entity).agg(
                F.lit(entity.name), F.count("*"), F.max("load_dttm")
            )
            for entity in ENTITIES
        )
        stats = {
            row[0]: row[1:] for row in reduce(DataFrame.union, summaries).collect()
        }
        return {entity: stats[entity.name] for entity in ENTITIES}


def report_delta_rows(
    spark: SparkSession, folder: str, watermark: datetime = LAST_REFRESH
) -> DataFrame:
    """Return orders of any age that changed after ``watermark``, with all four load timestamps."""
    orders = Delta(
        Star.read(spark, folder), build_uniform_watermarks(watermark)
    ).orders()
    return orders.select(
        "order_id",
        *CUSTOMER_COLUMNS,
        "craftsman_id",
        "product_id",
        "product_price",
        "product_type",
        "diff_order_date",
        "order_status",
        "report_period",
        *LOAD_TIMESTAMP_COLUMNS.values(),
    )
