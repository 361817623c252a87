"""Expected query output schemas. Downstream consumers depend on column names, order and types."""

_STAGED_SCHEMA = (
    "order_id bigint, order_created_date date, order_completion_date date, order_status string, "
    "craftsman_id bigint, craftsman_name string, craftsman_address string, "
    "craftsman_birthday date, craftsman_email string, product_id bigint, product_name string, "
    "product_description string, product_type string, product_price bigint, customer_id bigint, "
    "customer_name string, customer_address string, customer_birthday date, customer_email string"
)
_REPORT_SCHEMA = (
    "id bigint, customer_id bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string, customer_money_pay decimal(15,2), "
    "platform_money decimal(15,2), count_order bigint, avg_price_order decimal(10,2), "
    "median_time_order_completed bigint, top_product_category string, "
    "top_craftsman_id_customer string, count_order_created bigint, "
    "count_order_in_progress bigint, count_order_delivery bigint, count_order_done bigint, "
    "count_order_not_done bigint, report_period string"
)
_DENORMALISED_SCHEMA = (
    "order_created_date date, order_completion_date date, order_status string, "
    "craftsman_name string, craftsman_address string, craftsman_birthday date, "
    "craftsman_email string, product_name string, product_description string, "
    "product_type string, product_price bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string"
)
