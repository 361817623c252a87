"""DuckDB reference queries that fully recompute the reports, used to test the Spark jobs.

Report rows omit the surrogate ``id``.
"""

from stallbook.warehouse.sql import FLAT_ORDERS

WATERMARK = "timestamp '2024-12-25'"

_STATUS_COUNTS = """
    count(*) filter (order_status = 'created') as count_order_created,
    count(*) filter (order_status = 'in progress') as count_order_in_progress,
    count(*) filter (order_status = 'delivery') as count_order_delivery,
    count(*) filter (order_status = 'done') as count_order_done,
    count(*) filter (order_status <> 'done') as count_order_not_done
"""


def orders_as_of(cutoff: str) -> str:
    """Return SQL for denormalised orders with all four load timestamps at or before ``cutoff``."""
    return f"select * from ({FLAT_ORDERS}) where last_stamp <= {cutoff}"


def _most_frequent_sql(column: str, group_by: str) -> str:
    return f"""
    select {group_by}, {column} as commonest_{column} from orders
    where {column} is not null
    group by {group_by}, {column}
    qualify row_number() over (partition by {group_by} order by count(*) desc, {column}) = 1
    """


def _customer_months_sql(orders: str) -> str:
    return f"""
    with orders as materialized ({orders}),
    months as (
        select customer_id, customer_name, customer_address, customer_birthday, customer_email,
            report_period, sum(product_price) as money, count(product_price) as prices,
            count(product_type) as types, count(*) as count_order,
            round_even(median(diff_order_date), 0)::bigint as median_time_order_completed,
            {_STATUS_COUNTS}
        from orders
        group by all
    )
    select months.*,
        sign(money) * ((200 * abs(money) + prices) // (2 * nullif(prices, 0))) as mean_cents,
        commonest_product_type as top_product_category,
        commonest_craftsman_id::varchar as top_craftsman_id_customer,
        report_period is null as no_period,
        customer_name is null or customer_address is null or customer_birthday is null
            or customer_email is null as customer_incomplete,
        prices = 0 as no_price,
        types = 0 as no_category,
        coalesce(abs(money) >= {10**13} or abs(mean_cents) >= {10**10}, false) as too_large,
        no_period or customer_incomplete or no_price or no_category or too_large as refused
    from months
    left join ({_most_frequent_sql("product_type", "customer_id, report_period")})
        using (customer_id, report_period)
    join ({_most_frequent_sql("craftsman_id", "customer_id")}) using (customer_id)
    """


def customer_report(orders: str) -> str:
    """Return SQL for the customer report over the denormalised ``orders`` query."""
    return f"""
    select * exclude (
            money, prices, types, mean_cents,
            no_period, customer_incomplete, no_price, no_category, too_large, refused
        ),
        money::decimal(15, 2) as customer_money_pay,
        (money::decimal(15, 2) * 0.1)::decimal(15, 2) as platform_money,
        (mean_cents::decimal(12, 0) * 0.01)::decimal(10, 2) as avg_price_order
    from ({_customer_months_sql(orders)})
    where not refused
    """


CUSTOMER_REPORT = customer_report(FLAT_ORDERS)
EARLIER_CUSTOMER_REPORT = customer_report(orders_as_of(WATERMARK))

REJECTED_MONTHS = f"""
select customer_id, report_period, count_order,
    no_period, customer_incomplete, no_price, no_category, too_large
from ({_customer_months_sql(FLAT_ORDERS)})
where refused
"""

CHANGED_ORDERS = f"""
select order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
    craftsman_id, product_id, product_price, product_type, diff_order_date, order_status,
    report_period, order_load_dttm, craftsman_load_dttm, customers_load_dttm, products_load_dttm
from ({FLAT_ORDERS})
where last_stamp > {WATERMARK}
"""

REREAD_ORDERS = f"""
select order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
    product_id, product_price, product_type, diff_order_date, order_status, report_period
from ({FLAT_ORDERS})
qualify max(last_stamp) over (partition by customer_id) > {WATERMARK}
"""

REFRESHED_CUSTOMER_REPORT = f"""
select *, customer_id in (select customer_id from ({CHANGED_ORDERS})) as recomputed
from ({CUSTOMER_REPORT})
"""


def run_counts(since: str, until: str) -> str:
    """Return SQL for the run metrics of a customer report refresh from ``since`` to ``until``."""
    return f"""
    with delta as (select customer_id from ({orders_as_of(until)}) where last_stamp > {since}),
    months as (
        select refused, known, customer_id in (select customer_id from delta) as recomputed
        from ({_customer_months_sql(orders_as_of(until))})
        left join (select *, true as known from ({customer_report(orders_as_of(since))}))
            using (customer_id, report_period)
    )
    select (select count(*) from delta) as delta_orders,
        (select count(distinct customer_id) from delta) as changed_customers,
        count(*) filter (recomputed and not refused and known is null) as rows_inserted,
        count(*) filter (recomputed and not refused and known) as rows_updated,
        count(*) filter (recomputed and refused) as rows_refused,
        count(*) filter (not refused) as report_rows
    from months
    """


RUN_LOG = f"""
select 1::bigint as id, {WATERMARK} as order_load_dttm, {WATERMARK} as craftsman_load_dttm,
    {WATERMARK} as customers_load_dttm, {WATERMARK} as products_load_dttm, *
from ({run_counts("timestamp '1900-01-01'", WATERMARK)})
union all
select 2,
    (select greatest(max(load_dttm), {WATERMARK}) from f_order),
    (select greatest(max(load_dttm), {WATERMARK}) from d_craftsman),
    (select greatest(max(load_dttm), {WATERMARK}) from d_customer),
    (select greatest(max(load_dttm), {WATERMARK}) from d_product), *
from ({run_counts(WATERMARK, "timestamp '9999-12-31'")})
"""

REFRESH_PLAN = f"""
select customer_id,
    if(customer_id in (select customer_id from ({EARLIER_CUSTOMER_REPORT})), 'update', 'insert')
        as action,
    count(*) filter (last_stamp > {WATERMARK}) as changed_orders,
    count(*) as all_orders,
    max(order_load_dttm) > {WATERMARK} as by_order,
    max(craftsman_load_dttm) > {WATERMARK} as by_craftsman,
    max(customers_load_dttm) > {WATERMARK} as by_customer,
    max(products_load_dttm) > {WATERMARK} as by_product
from ({FLAT_ORDERS})
group by customer_id
having changed_orders > 0
"""

LOAD_DATE_ENTRY = f"""
select *,
    coalesce(
        greatest(craftsman_load_dttm, customers_load_dttm, products_load_dttm)::date,
        date '2025-01-21'
    ) as load_date,
    greatest(load_date, {WATERMARK}::date) as next_watermark
from (select count(*) as delta_rows, max(columns('_load_dttm$')) from ({CHANGED_ORDERS}))
"""

REPORT_CHANGES = f"""
with o as (select * exclude (top_craftsman_id_customer) from ({EARLIER_CUSTOMER_REPORT})),
n as (select * exclude (top_craftsman_id_customer) from ({CUSTOMER_REPORT})),
unchanged as (select * from o intersect select * from n)
select customer_id, report_period,
    case when o.count_order is null then 'inserted' when n.count_order is null then 'removed'
        else 'updated' end as change,
    o.count_order as old_count_order, n.count_order as new_count_order,
    o.customer_money_pay as old_money, n.customer_money_pay as new_money,
    o.top_product_category as old_top_category, n.top_product_category as new_top_category
from (from o except from unchanged) o
full join (from n except from unchanged) n using (customer_id, report_period)
"""

CATEGORY_RANKS = f"""
select customer_id, report_period, product_type, count(*) as count_product,
    (rank() over (partition by customer_id, report_period order by count(*) desc))::int
        as category_rank
from ({FLAT_ORDERS})
where report_period is not null and product_type is not null
group by customer_id, report_period, product_type
"""

TOP_CRAFTSMEN = f"""
select *, count(*) over (partition by customer_id) as tied_craftsmen
from (
    select customer_id, craftsman_id, count(*) as count_order_craftsman,
        (sum(count(*)) over (partition by customer_id))::bigint as count_order
    from ({FLAT_ORDERS})
    group by customer_id, craftsman_id
    qualify rank() over (partition by customer_id order by count(*) desc) = 1
)
"""

REOPENED_MONTHS = """
select strftime(order_created_date, '%Y-%m') as report_period,
    strftime(load_dttm, '%Y-%m') as load_period,
    count(*) as count_order, count(distinct customer_id) as count_customer,
    max(load_dttm::date - order_created_date)::int as max_delay_days
from f_order
where date_trunc('month', load_dttm) > date_trunc('month', order_created_date)
group by all
"""

_SALES = """
    sum(product_price)::bigint as sales_money,
    (sum(product_price)::decimal(25, 2) * 0.1)::decimal(25, 2) as platform_money,
    sum(product_price)::double / nullif(count(product_price), 0) as avg_price_order,
    median(diff_order_date)::double as median_days
"""


def craftsman_report(orders: str) -> str:
    """Return SQL for the craftsman report over the denormalised ``orders`` query."""
    return f"""
    with orders as (select * from ({orders}) where report_period is not null)
    select craftsman_id, report_period, craftsman_name,
        count(*) as count_order, count(distinct customer_id) as count_customer, {_SALES},
        commonest_product_type as top_product_category,
        count(*) filter (order_status = 'done') as count_order_done,
        count(*) filter (order_status <> 'done') as count_order_not_done
    from orders
    left join ({_most_frequent_sql("product_type", "craftsman_id, report_period")})
        using (craftsman_id, report_period)
    group by all
    """


def marketplace_report(orders: str) -> str:
    """Return SQL for the marketplace report over the denormalised ``orders`` query."""
    return f"""
    select report_period, count(*) as count_order, count(distinct customer_id) as count_customer,
        count(distinct craftsman_id) as count_craftsman, {_SALES}, {_STATUS_COUNTS}
    from ({orders})
    group by report_period
    """


CRAFTSMAN_REPORT = craftsman_report(FLAT_ORDERS)
MARKETPLACE_REPORT = marketplace_report(FLAT_ORDERS)
