"""DuckDB reference queries that the tests use to verify the Spark data quality jobs."""

from stallbook.reports.sql import EARLIER_CUSTOMER_REPORT, WATERMARK
from stallbook.sources.feeds import FEEDS
from stallbook.sources.sql import STAGED_ORDERS
from stallbook.warehouse.sql import (
    FLAT_ORDERS,
    STATUS_PRECEDENCE_ORDER,
    KEYS,
    ORDER_KEY,
    TABLES,
    VALUES,
    not_null_condition,
)

# Distinct counts are exact here, whereas the Spark job approximates them.
COLUMN_PROFILES = " union all ".join(
    f"""
    select '{table.name}' as table_name, '{name}' as column_name, count(*) as row_count,
        count(*) - count({name}) as null_count,
        {f"count(*) filter (trim({name}, ' ') = '')" if data_type == "string" else "null"}
            as blank_count,
        {f"max(length({name}))" if data_type == "string" else "null"} as max_length,
        count(distinct {name}) as distinct_values
    from {table.name}
    """
    for feed in FEEDS
    for table in feed.tables
    for name, data_type in table.columns.items()
)

_LOOKUPS = (
    (
        "source2",
        "src2_orders_customers",
        "src2_masters_products",
        "product_id, craftsman_id",
    ),
    ("source3", "src3_orders", "src3_craftsmen", "craftsman_id"),
    ("source3", "src3_orders", "src3_customers", "customer_id"),
    ("external", "ext_products_orders", "ext_customers", "customer_id"),
)

LOOKUP_AUDITS = " union all ".join(f"""
    select '{lookup}' as lookup_table,
        (select count(*) from {orders}) as order_rows,
        (select count(*) from {orders} where not {not_null_condition(key)}) as null_key_rows,
        (select count(*) from {orders} anti join {lookup} using ({key}) where {not_null_condition(key)})
            as orphan_rows,
        (select count(*) from {orders}
         semi join (select {key} from {lookup} group by all having count(*) > 1) using ({key}))
            as multiplied_rows,
        (select count(*) from {orders} join {lookup} using ({key})) as matched_pairs,
        (select count(*)
         from (select {key} from {lookup} where {not_null_condition(key)} group by all having count(*) > 1))
            as repeated_keys,
        (select count(*) from {lookup} anti join {orders} using ({key})) as unused_lookup_rows
    """ for _, orders, lookup, key in _LOOKUPS)

ORPHAN_ORDERS = " union all ".join(f"""
    select '{source}' as source_name, '{lookup}' as lookup_table, order_id, {KEYS["order"]},
        {source != "external"} as lost, count(*) as source_rows
    from {orders} anti join {lookup} using ({key})
    group by all
    """ for source, orders, lookup, key in _LOOKUPS)

DIMENSION_CONFLICTS = f"with staged as ({STAGED_ORDERS})" + " union all ".join(
    f"""
    select '{entity}' as dimension, {entity}_name as key_name, {detail_col} as key_detail,
        {price_expr}::bigint as key_price,
        count(distinct row({", ".join(VALUES[entity])})) as variants, count(*) as staged_rows
    from staged
    where {not_null_condition(KEYS[entity])}
    group by {KEYS[entity]}
    having variants > 1
    """
    for entity, detail_col, price_expr in (
        ("craftsman", "craftsman_email", "null"),
        ("customer", "customer_email", "null"),
        ("product", "product_description", "product_price"),
    )
)

ORDER_KEY_COLLISIONS = f"""
select {ORDER_KEY}, count(*) as staged_rows, count(distinct order_id) as source_orders,
    count(distinct row(order_status, order_completion_date)) as states
from ({STAGED_ORDERS})
where {not_null_condition(ORDER_KEY)}
group by all
having count(*) > 1
"""

_CHECKS = [
    *(
        (table, "null_key", f"not {not_null_condition(KEYS[entity])}")
        for entity, table in TABLES.items()
    ),
    *(
        (
            table,
            "repeated_key",
            f"{not_null_condition(KEYS[e])} and count(*) over (partition by {KEYS[e]}) > 1",
        )
        for e, table in TABLES.items()
    ),
    ("d_product", "price_not_positive", "product_price <= 0"),
    ("f_order", "orphan", f"order_id not in (select order_id from ({FLAT_ORDERS}))"),
    (
        "f_order",
        "unknown_status",
        "coalesce(order_status, '') not in ('created', 'in progress', 'delivery', 'done')",
    ),
    (
        "f_order",
        "done_without_date",
        "order_status = 'done' and order_completion_date is null",
    ),
    (
        "f_order",
        "completed_before_created",
        "order_completion_date < order_created_date",
    ),
]

INTEGRITY_CHECKS = " union all ".join(f"""
    select '{table}' as table_name, '{check}' as check_name, count(*) as checked_rows,
        count(*) filter (failed) as failed_rows
    from (select {condition} as failed from {table})
    """ for table, check, condition in _CHECKS)

RECONCILIATION = f"""
with sent as (
    select {ORDER_KEY}, order_status as sent_status, order_completion_date as sent_date,
        true as in_sources
    from ({STAGED_ORDERS})
    qualify row_number() over (partition by {ORDER_KEY} order by {STATUS_PRECEDENCE_ORDER}) = 1
),
outcomes as (
    select {ORDER_KEY},
        case
            when count(order_id) = 0 then 'missing'
            when count(in_sources) = 0 then 'gone'
            when bool_and(order_status is not distinct from sent_status
                and order_completion_date is not distinct from sent_date) then 'equal'
            else 'stale'
        end as outcome
    from (select * from sent full join ({FLAT_ORDERS}) using ({ORDER_KEY}))
    where {not_null_condition(ORDER_KEY)}
    group by all
)
select strftime(order_created_date, '%Y-%m') as report_period, outcome, count(*) as order_keys,
    sum(product_price)::bigint as money
from outcomes
group by all
"""

ORDER_COUNT_RECONCILIATION = f"""
with placed as (
    select strftime(f.order_created_date, '%Y-%m') as period,
        case
            when last_stamp is null then 'orphan'
            when last_stamp > {WATERMARK} then 'unaccounted'
            when r.count_order is null then 'refused'
            else 'reported'
        end as place
    from f_order f
    left join ({FLAT_ORDERS}) o using (order_id)
    left join ({EARLIER_CUSTOMER_REPORT}) r
        on r.customer_id = o.customer_id and r.report_period = o.report_period
)
select period as report_period, count(*) as warehouse_orders,
    count(*) filter (place = 'reported') as reported_orders,
    count(*) filter (place = 'refused') as refused_orders,
    count(*) filter (place = 'orphan') as orphan_orders,
    count(*) filter (place = 'unaccounted') as unaccounted_orders
from placed
group by period
"""
