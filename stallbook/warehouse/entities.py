"""Natural keys and merge precedence rules for the four warehouse tables.

Source ids are source-specific, so rows are matched to the warehouse by natural key and assigned
surrogate keys. Keys are compared exactly, and a key containing a null never matches.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import functions as F

from stallbook.functions.status import order_state
from stallbook.operators.merge import MergeRule
from stallbook.sources.tables import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, F_ORDER, Table

# Date of the order that supplied a dimension row's attribute values.
VALUES_DATE = "values_date"
# Set on rows populated by a load. Any incoming row takes precedence over a pre-existing row that
# was only adopted.
RECEIVED = "received"
_METADATA_COLUMN_TYPES = {VALUES_DATE: "date", RECEIVED: "boolean"}


@dataclass(frozen=True)
class Entity(MergeRule):
    """A warehouse table together with its merge rule."""

    name: str
    table: Table
    month_of: str | None = None

    @cached_property
    def stored(self) -> Table:
        """The stored table definition, with metadata columns and the id as its upsert key."""
        return Table(
            self.table.name,
            self.table.columns
            | {name: _METADATA_COLUMN_TYPES[name] for name in self.notes},
            required=(
                *(name for name in self.table.columns if name.endswith("_id")),
                "load_dttm",
            ),
            key=(self.id,),
            month_of=self.month_of,
        )


def _build_dimension(
    name: str, table: Table, key: tuple[str, ...], values: tuple[str, ...]
) -> Entity:
    """Build an SCD Type 1 dimension. Orders carry point-in-time attributes, so the latest wins."""
    return Entity(
        name=name,
        table=table,
        id=f"{name}_id",
        key=key,
        values=values,
        notes=(RECEIVED, VALUES_DATE),
        rank=lambda: F.struct(RECEIVED, VALUES_DATE, *values),
    )


CRAFTSMAN = _build_dimension(
    "craftsman",
    D_CRAFTSMAN,
    key=("craftsman_name", "craftsman_email"),
    values=("craftsman_address", "craftsman_birthday"),
)
PRODUCT = _build_dimension(
    "product",
    D_PRODUCT,
    key=("product_name", "product_description", "product_price"),
    values=("product_type",),
)
CUSTOMER = _build_dimension(
    "customer",
    D_CUSTOMER,
    key=("customer_name", "customer_email"),
    values=("customer_address", "customer_birthday"),
)
ORDER = Entity(
    name="order",
    table=F_ORDER,
    id="order_id",
    key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    values=("order_completion_date", "order_status"),
    notes=(RECEIVED,),
    rank=lambda: F.struct(
        RECEIVED, order_state(), "order_completion_date", "order_status"
    ),
    month_of="order_created_date",
)

DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)
ENTITIES = (*DIMENSIONS, ORDER)

# Natural key of a staged order, before surrogate key lookup.
STAGED_ORDER_KEY = (*CRAFTSMAN.key, *PRODUCT.key, *CUSTOMER.key, "order_created_date")
