"""DuckDB reference queries for testing the streaming aggregates once all input is processed."""

from stallbook.warehouse.sql import STATUS_PRECEDENCE_ORDER

ORDER_STATUSES = f"""
select order_id, order_status, order_completion_date,
    count(*) over (partition by order_id) as rows_seen,
    count(distinct order_status) over (partition by order_id) as statuses_seen
from src1_wide
where order_id is not null
qualify row_number() over (partition by order_id order by {STATUS_PRECEDENCE_ORDER}) = 1
"""

DAILY_SALES = """
select order_created_date, product_type, count(*) as count_order,
    count(*) filter (order_status = 'done') as count_order_done,
    coalesce(sum(product_price), 0)::bigint as sales_money,
    (sales_money::decimal(25, 2) * 0.1)::decimal(25, 2) as platform_money
from f_order join d_product using (product_id)
where order_created_date is not null
group by order_created_date, product_type
"""
