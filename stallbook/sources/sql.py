"""DuckDB reference queries for normalised and staged orders, used to test the Spark jobs."""

STAGING_SELECT_LIST = """
    order_id, order_created_date, order_completion_date, order_status,
    craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
    product_id, product_name, product_description, product_type, product_price,
    customer_id, customer_name, customer_address, customer_birthday, customer_email
"""

WIDE_ORDERS = f"select {STAGING_SELECT_LIST} from src1_wide"

TWO_TABLE_ORDERS = f"""
select {STAGING_SELECT_LIST}
from src2_orders_customers join src2_masters_products using (product_id, craftsman_id)
"""

THREE_TABLE_ORDERS = f"""
select {STAGING_SELECT_LIST}
from src3_orders join src3_craftsmen using (craftsman_id) join src3_customers using (customer_id)
"""

EXTERNAL_ORDERS = f"""
select {STAGING_SELECT_LIST} from ext_products_orders left join ext_customers using (customer_id)
"""

ORDERS_BY_SOURCE = f"""
select *, 1 as source_no from ({WIDE_ORDERS})
union all select *, 2 from ({TWO_TABLE_ORDERS})
union all select *, 3 from ({THREE_TABLE_ORDERS})
union all select *, 4 from ({EXTERNAL_ORDERS})
"""

STAGED_ORDERS = f"select distinct * exclude (source_no) from ({ORDERS_BY_SOURCE})"
DELIVERED_ORDERS = f"""
select arrival_date, {STAGING_SELECT_LIST} from src1_wide_daily
union select arrival_date, {STAGING_SELECT_LIST}
from src2_orders_customers_daily join src2_masters_products using (product_id, craftsman_id)
union select arrival_date, {STAGING_SELECT_LIST} from src3_orders_daily
join src3_craftsmen using (craftsman_id) join src3_customers using (customer_id)
union select arrival_date, {STAGING_SELECT_LIST}
from ext_products_orders_daily left join ext_customers using (customer_id)
"""
STAGED_TWO_TABLE_ORDERS = f"select distinct * from ({TWO_TABLE_ORDERS})"
STAGED_EXTERNAL_ORDERS = f"select distinct * from ({EXTERNAL_ORDERS})"
