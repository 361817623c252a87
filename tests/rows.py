"""Test data factories. All people, addresses, emails and products are fictitious."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources import tables
from stallbook.sources.feeds import STAGED_ORDERS
from stallbook.sources.tables import Table
from stallbook.warehouse.entities import CRAFTSMAN, CUSTOMER, ORDER, PRODUCT
from stallbook.warehouse.star import Star
from tests.support import arrow_table

DAY_1, DAY_2, DAY_3 = (datetime(2024, 6, day) for day in (1, 2, 3))


def make_person(role: str, number: int, **changes) -> dict:
    return {
        f"{role}_id": number,
        f"{role}_name": f"{role} {number}",
        f"{role}_address": f"{number} High Street",
        f"{role}_birthday": date(1980, 1, 1),
        f"{role}_email": f"{role}{number}@example.test",
        "load_dttm": DAY_1,
    } | changes


def customer(number: int = 1, **changes) -> dict:
    return make_person("customer", number, **changes)


def craftsman(number: int = 1, **changes) -> dict:
    return make_person("craftsman", number, **changes)


def product(
    number: int = 1, price: int | None = 100, kind: str | None = "soap", **changes
) -> dict:
    return {
        "product_id": number,
        "product_name": f"product {number}",
        "product_description": "handmade",
        "product_type": kind,
        "product_price": price,
        "load_dttm": DAY_1,
    } | changes


def make_fact(
    number: int,
    created: date | None = date(2024, 1, 10),
    days: int | None = None,
    status: str | None = "created",
    **changes,
) -> dict:
    return {
        "order_id": number,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": created,
        "order_completion_date": None if days is None else created + timedelta(days),
        "order_status": status,
        "load_dttm": DAY_1,
    } | changes


def make_source_order(number: int = 1, **changes) -> dict:
    """Build a denormalised source order with craftsman, product and customer attributes."""
    order = make_fact(number, **changes)
    person_attributes = customer(order["customer_id"]) | craftsman(
        order["craftsman_id"]
    )
    return person_attributes | product(order["product_id"]) | order


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.empty(spark).schema)


def make_staged_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, STAGED_ORDERS, list(rows))


def make_star(
    spark: SparkSession, facts, products=None, customers=None, craftsmen=None
) -> Star:
    """Build a star schema from ``facts``. Omitted dimensions get a default row per referenced id."""
    rows_by_entity = {ORDER: facts}
    for entity, dimension_rows, row_factory in (
        (PRODUCT, products, product),
        (CUSTOMER, customers, customer),
        (CRAFTSMAN, craftsmen, craftsman),
    ):
        rows_by_entity[entity] = dimension_rows or [
            row_factory(entity_id) for entity_id in {row[entity.id] for row in facts}
        ]
    return Star(
        {
            entity: make_df(spark, entity.table, rows)
            for entity, rows in rows_by_entity.items()
        }
    )


# Deliberately dirty values: near-duplicate text, NFC and NFD accents, extremes and boundary values.
NAMES = [
    "Ann Lee",
    "ann lee",
    " Ann Lee ",
    "Anne Lee",
    "An Lee",
    "O'Hara\n",
    "",
    "  ",
    None,
]
NAMES += ["Zoë", "Zoë", "Zoa", "Зоя", "Зоя🎁"]
EMAILS = ["a@example.test", " A@example.test", "", " ", None]
EMAILS += [f"{n}@example.test" for n in range(20)]
ADDRESSES = ["1 Mill Lane", "2 Quay", "～ Row", "🏠 Row", "", "far " * 300, None]
BIRTHDAYS = [
    date(1900, 1, 1),
    date(1994, 3, 1),
    date(1993, 2, 28),
    date(2030, 1, 1),
    None,
]
BIRTHDAYS += [date(1984, 2, 29)] * 2
DESCRIPTIONS = ["oak", "Oak", "", "wax " * 3000, "wool", "clay", None]
TYPES = ["soap", "soap", "Soap", "soap ", "toys", "toys", "", "～", "🕯", None]
PRICES = [0, -5, 1, 1, 10, 10, 33, 250, 99_999_999, 999_999_999, -(10**13), None]
STATUSES = [
    "created",
    "in progress",
    "delivery",
    "Done",
    "done ",
    "cancelled",
    "",
    None,
]
STATUSES += ["done"] * 5
EARLY_DAYS = [
    date(2022, 12, 31),
    date(2023, 2, 28),
    date(2023, 3, 1),
    date(2023, 10, 5),
    None,
]
EARLY_DAYS += [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 6, 30),
]
LATE_DAYS = [date(2024, 7, 1), date(2024, 9, 30), date(2024, 10, 1), date(2024, 12, 31)]
LATE_DAYS += [date(2025, 1, 1)]
LOAD_TIMESTAMPS = [datetime(2023, 5, 1, 2, 30)] * 12
LOAD_TIMESTAMPS += [
    datetime(2024, 10, 1),
    datetime(2024, 10, 20),
    datetime(2024, 11, 30, 23, 59),
]
LOAD_TIMESTAMPS += [
    datetime(2024, 12, 25),
    datetime(2024, 12, 25, microsecond=1),
    datetime(2025, 1, 1, 2),
]
ARRIVAL_DAYS = [date(2025, 1, 1), date(2025, 1, 3)]
