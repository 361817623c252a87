"""Schema definitions for the source tables and the star schema warehouse."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and storage options.

    ``required`` columns are enforced as not null on write. Rows added to a stored table are
    upserted on ``key``, or appended if there is no key. ``month_of`` names the date column used
    for monthly partitioning. ``comments`` are the column comments shown by SQL's ``describe``.
    """

    name: str
    columns: dict[str, str] = field(repr=False)
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    month_of: str | None = None
    comments: dict[str, str] = field(default_factory=dict, repr=False)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        comments = {name: f" comment {text!r}" for name, text in self.comments.items()}
        return ", ".join(
            f"{n} {dtype}{comments.get(n, '')}" for n, dtype in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognises as empty."""
        nulls = [
            f"cast(null as {dtype}) as {name}" for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*nulls).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. A null in a required column fails the job."""
        columns = []
        for name, dtype in self.columns.items():
            expr = f"cast({name} as {dtype})"
            if name in self.required:
                expr = f"coalesce({expr}, raise_error('{self.name}.{name} must not be null'))"
            columns.append(f"{expr} as {name}")
        return df.selectExpr(*columns)


ORDER_COLUMNS = {
    "order_id": "bigint",
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
CRAFTSMAN_COLUMNS = {
    "craftsman_id": "bigint",
    "craftsman_name": "string",
    "craftsman_address": "string",
    "craftsman_birthday": "date",
    "craftsman_email": "string",
}
PRODUCT_COLUMNS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": "bigint",
}
CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "customer_name": "string",
    "customer_address": "string",
    "customer_birthday": "date",
    "customer_email": "string",
}
STAGING_COLUMNS = ORDER_COLUMNS | CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS | CUSTOMER_COLUMNS


def _id_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


SRC1_WIDE = Table("src1_wide", STAGING_COLUMNS)
SRC2_OFFERS = Table("src2_masters_products", CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS)
SRC2_ORDERS = Table(
    "src2_orders_customers",
    ORDER_COLUMNS | _id_columns("product_id", "craftsman_id") | CUSTOMER_COLUMNS,
)
SRC3_ORDERS = Table(
    "src3_orders",
    ORDER_COLUMNS | PRODUCT_COLUMNS | _id_columns("craftsman_id", "customer_id"),
)
SRC3_CRAFTSMEN = Table("src3_craftsmen", CRAFTSMAN_COLUMNS)
SRC3_CUSTOMERS = Table("src3_customers", CUSTOMER_COLUMNS)
EXT_ORDERS = Table(
    "ext_products_orders",
    _id_columns("id")
    | CRAFTSMAN_COLUMNS
    | PRODUCT_COLUMNS
    | ORDER_COLUMNS
    | _id_columns("customer_id"),
)
EXT_CUSTOMERS = Table("ext_customers", CUSTOMER_COLUMNS)

_LOAD_TIMESTAMP_COLUMN = {"load_dttm": "timestamp_ntz"}

D_CRAFTSMAN = Table("d_craftsman", CRAFTSMAN_COLUMNS | _LOAD_TIMESTAMP_COLUMN)
D_PRODUCT = Table("d_product", PRODUCT_COLUMNS | _LOAD_TIMESTAMP_COLUMN)
D_CUSTOMER = Table("d_customer", CUSTOMER_COLUMNS | _LOAD_TIMESTAMP_COLUMN)
F_ORDER = Table(
    "f_order",
    _id_columns("order_id", "product_id", "craftsman_id", "customer_id")
    | ORDER_COLUMNS
    | _LOAD_TIMESTAMP_COLUMN,
)
