"""DuckDB SQL reference implementation of the load, used by the tests to verify the Spark jobs.

The assignment of new ids to rows is an implementation detail, so results exclude new ids.
"""

from stallbook.sources.sql import (
    DELIVERED_ORDERS,
    STAGED_EXTERNAL_ORDERS,
    STAGED_ORDERS,
)

KEYS = {
    "craftsman": "craftsman_name, craftsman_email",
    "product": "product_name, product_description, product_price",
    "customer": "customer_name, customer_email",
    "order": "product_id, craftsman_id, customer_id, order_created_date",
}
VALUES = {
    "craftsman": ["craftsman_address", "craftsman_birthday"],
    "product": ["product_type"],
    "customer": ["customer_address", "customer_birthday"],
    "order": ["order_completion_date", "order_status"],
}
TABLES = {
    "craftsman": "d_craftsman",
    "product": "d_product",
    "customer": "d_customer",
    "order": "f_order",
}
ORDER_KEY = (
    f"{KEYS['craftsman']}, {KEYS['product']}, {KEYS['customer']}, order_created_date"
)
RUN_TIME = "timestamp '2025-01-21'"

STATUS_PRECEDENCE_ORDER = """
    case order_status
        when 'done' then 4 when 'delivery' then 3 when 'in progress' then 2 when 'created' then 1
        else 0
    end desc,
    order_completion_date desc nulls last,
    order_status desc nulls last
"""


def not_null_condition(key: str) -> str:
    """Build a predicate requiring every column of ``key`` to be non-null."""
    return "(" + " and ".join(f"{name} is not null" for name in key.split(", ")) + ")"


def _merge_sql(entity: str, target: str, source: str, last_id: int = 1 << 62) -> str:
    key, values = KEYS[entity], VALUES[entity]
    latest_first = ", ".join(
        f"{name} desc nulls last" for name in ["order_created_date", *values]
    )
    merged_cols = ", ".join(
        f"if(w.hit, w.{name}, s.{name}) as {name}" for name in [*values, "load_dttm"]
    )
    return f"""
    with winners as (
        select {key}, {", ".join(values)}, {RUN_TIME} as load_dttm, true as hit
        from {source}
        where {not_null_condition(key)}
        qualify row_number() over (
            partition by {key}
            order by {STATUS_PRECEDENCE_ORDER if entity == "order" else latest_first}
        ) = 1
    )
    select {entity}_id as prior_id, {entity}_id, {key}, {merged_cols}, w.hit,
        w.hit and ({" or ".join(f"w.{v} is distinct from s.{v}" for v in values)}) as changed
    from {target} s left join winners w using ({key})
    union all by name
    select {last_id} + row_number() over (order by {key}) as {entity}_id, * exclude (hit)
    from winners anti join {target} s using ({key})
    """


def _fact_candidates_sql(prefix: str, staged: str = "staged") -> str:
    joins = "\n".join(
        f"""join (select {KEYS[e]}, min({e}_id) as {e}_found from {prefix}{TABLES[e]} group by all)
            using ({KEYS[e]})"""
        for e in ("craftsman", "product", "customer")
    )
    return f"""
    select product_found as product_id, craftsman_found as craftsman_id,
        customer_found as customer_id, order_created_date, order_completion_date, order_status
    from {staged} {joins}
    """


def after_load(
    query: str, staged: str = STAGED_ORDERS, start_empty: bool = False
) -> str:
    """Wrap ``query`` with CTEs for the post-load tables, ``new_d_craftsman`` to ``new_f_order``."""
    ctes = [f"staged as materialized ({staged})"]
    for entity, table in TABLES.items():
        target = f"(select * from {table} where {not start_empty})"
        source = f"({_fact_candidates_sql('new_')})" if entity == "order" else "staged"
        ctes.append(
            f"new_{table} as materialized ({_merge_sql(entity, target, source)})"
        )
    return f"with {', '.join(ctes)} select * from ({query})"


def after_deliveries(query: str, max_deliveries: int) -> str:
    """Wrap ``query`` with CTEs for ``days`` and the daily snapshots (``day0_f_order`` and so on).

    SQL has no loops, so the statement is unrolled for up to ``max_deliveries`` deliveries.
    """
    ctes = [
        f"delivered as materialized ({DELIVERED_ORDERS})",
        "days as (select arrival_date, rank() over (order by arrival_date) as day"
        " from delivered group by arrival_date)",
        *(f"day0_{table} as (from {table})" for table in TABLES.values()),
    ]
    for day in range(1, max_deliveries + 1):
        staged = f"(from delivered join days using (arrival_date) where day = {day})"
        for entity, table in TABLES.items():
            columns = ", ".join(
                [f"{entity}_id", KEYS[entity], *VALUES[entity], "load_dttm"]
            )
            source = (
                f"({_fact_candidates_sql(f'day{day}_', staged)})"
                if entity == "order"
                else staged
            )
            merge_query = _merge_sql(
                entity, f"day{day - 1}_{table}", source, (1 << 62) + (day << 40)
            )
            ctes.append(f"merged{day}_{table} as materialized ({merge_query})")
            ctes.append(
                f"day{day}_{table} as (select {columns} from merged{day}_{table})"
            )
    return f"with {', '.join(ctes)} select * from ({query})"


def rows_written_daily(max_deliveries: int) -> str:
    """Build a query for the rows that each delivery inserts or changes, excluding new ids.

    Only the first ``max_deliveries`` deliveries are included.
    """

    def written_rows_sql(day: int, entity: str, table: str) -> str:
        dimensions = [e for e in TABLES if e != "order"] if entity == "order" else []
        joins = " ".join(
            f"join day{day}_{TABLES[e]} using ({e}_id)" for e in dimensions
        )
        values = [name for e in (entity, *dimensions) for name in VALUES[e]]
        return f"""
        select (select arrival_date from days where day = {day}) as arrival_date,
            '{table}' as table_name, if(prior_id is null, 'inserted', 'changed') as action,
            if({entity}_id < {1 << 62}, {entity}_id, null) as prior_id,
            {ORDER_KEY if dimensions else KEYS[entity]}, {", ".join(values)}
        from (from merged{day}_{table} where prior_id is null or changed) {joins}
        """

    queries = (
        written_rows_sql(day + 1, *names)
        for day in range(max_deliveries)
        for names in TABLES.items()
    )
    return after_deliveries(" union all by name ".join(queries), max_deliveries)


def _upsert_sql(entity: str, source: str = "staged") -> str:
    return f"""
    with staged as ({STAGED_ORDERS})
    select * exclude ({entity}_id, hit, changed) from ({_merge_sql(entity, TABLES[entity], source)})
    """


UPSERTED_CRAFTSMEN = _upsert_sql("craftsman")
UPSERTED_PRODUCTS = _upsert_sql("product")
UPSERTED_CUSTOMERS = _upsert_sql("customer")
FACT_CANDIDATES = f"with staged as ({STAGED_ORDERS}) {_fact_candidates_sql('')}"
UPSERTED_ORDERS = f"""
select * rename (prior_id as prior_order_id) from ({_upsert_sql("order", f"({_fact_candidates_sql('')})")})
"""

_DENORMALISED_ORDERS = f"""
select f.prior_id as prior_order_id, order_completion_date, order_status, {ORDER_KEY},
    craftsman_address, craftsman_birthday, product_type, customer_address, customer_birthday,
    f.load_dttm
from new_f_order f
left join new_d_craftsman using (craftsman_id)
left join new_d_product using (product_id)
left join new_d_customer using (customer_id)
"""

LOADED_ORDERS = after_load(_DENORMALISED_ORDERS)

INITIALLY_LOADED_ORDERS = after_load(
    f"select * exclude (prior_order_id, load_dttm) from ({_DENORMALISED_ORDERS})",
    start_empty=True,
)

CHANGED_VALUES = after_load(" union all ".join(f"""
        select '{table}' as table_name, {entity}_id as row_id, '{name}' as column_name,
            o.{name}::varchar as old_value, n.{name}::varchar as new_value
        from {table} o join new_{table} n using ({entity}_id)
        where o.{name} is distinct from n.{name}
        """ for entity, table in TABLES.items() for name in VALUES[entity]))

ONBOARDING_COUNTS = after_load(
    " union all ".join(f"""
        select '{table}' as table_name,
            count(prior_id) as rows_before,
            count(*) - count(prior_id) as rows_inserted,
            count(*) filter (hit) as rows_matched,
            count(*) filter (changed) as rows_changed,
            (select count(*) from staged
             where not {not_null_condition(ORDER_KEY if entity == "order" else KEYS[entity])}) as rows_rejected,
            count(*) as rows_after
        from new_{table}
        """ for entity, table in TABLES.items()),
    staged=STAGED_EXTERNAL_ORDERS,
)

REJECTED_ORDERS = f"""
select *,
    not {not_null_condition(KEYS["craftsman"])} as no_craftsman_key,
    not {not_null_condition(KEYS["product"])} as no_product_key,
    not {not_null_condition(KEYS["customer"])} as no_customer_key,
    order_created_date is null as no_created_date
from ({STAGED_ORDERS})
where not {not_null_condition(ORDER_KEY)}
"""

MERGED_CUSTOMERS = f"""
with kept as (
    select customer_id, min(customer_id) over (partition by {KEYS["customer"]}) as kept_id,
        (select count(*) from f_order f where f.customer_id = d.customer_id) as orders
    from d_customer d
    where {not_null_condition(KEYS["customer"])}
)
select customer_id as removed_id, kept_id, orders as moved_orders,
    (sum(orders) over (partition by kept_id))::bigint as orders_after
from kept
qualify customer_id <> kept_id
"""


def flat_orders(prefix: str = "") -> str:
    """Build a query that joins the facts to all three dimensions.

    ``last_stamp`` is the latest load timestamp of the four joined rows.
    """
    return f"""
    select * exclude (load_dttm),
        (order_completion_date - order_created_date)::int as diff_order_date,
        strftime(order_created_date, '%Y-%m') as report_period,
        f.load_dttm as order_load_dttm, m.load_dttm as craftsman_load_dttm,
        c.load_dttm as customers_load_dttm, p.load_dttm as products_load_dttm,
        greatest(f.load_dttm, m.load_dttm, c.load_dttm, p.load_dttm) as last_stamp
    from {prefix}f_order f
    join {prefix}d_craftsman m using (craftsman_id)
    join {prefix}d_customer c using (customer_id)
    join {prefix}d_product p using (product_id)
    """


FLAT_ORDERS = flat_orders()

ORDER_STAR = f"""
select order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
    craftsman_id, craftsman_name, product_id, product_name, product_price, product_type,
    diff_order_date, order_status, report_period
from ({FLAT_ORDERS})
"""

ADDRESS_HISTORY = f"""
with days as (
    select {KEYS["customer"]}, order_created_date as day, max(customer_address) as customer_address
    from ({STAGED_ORDERS})
    where {not_null_condition(KEYS["customer"] + ", order_created_date, customer_address")}
    group by all
),
stays as (
    select *,
        row_number() over (partition by {KEYS["customer"]} order by day)
            - row_number() over (partition by {KEYS["customer"]}, customer_address order by day)
            as stay
    from days
)
select {KEYS["customer"]}, (row_number() over w)::int as address_no, customer_address,
    min(day) as valid_from, lead(min(day)) over w - 1 as valid_to
from stays
group by {KEYS["customer"]}, customer_address, stay
window w as (partition by {KEYS["customer"]} order by min(day))
"""
