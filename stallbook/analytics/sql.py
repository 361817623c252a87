"""DuckDB SQL reference implementations of the analytics jobs, used to test the Spark results.

The queries favour simplicity over scalability.
"""

from stallbook.reports.sql import CUSTOMER_REPORT
from stallbook.sources.sql import ORDERS_BY_SOURCE
from stallbook.warehouse.sql import ORDER_KEY, not_null_condition

_DATED_ORDERS = """
select * exclude (load_dttm), p.load_dttm is not null as has_product,
    coalesce(product_price, 0) as price, date_trunc('month', order_created_date)::date as month,
    strftime(order_created_date, '%Y-%m') as report_period
from f_order left join d_product p using (product_id)
where order_created_date is not null
"""


def _normalise_text_sql(column: str) -> str:
    return f"nullif(lower(trim({column}, ' ')), '')"


AUDIENCE_OVERLAP = f"""
with visits as (
    select {_normalise_text_sql("customer_email")} as buyer,
        strftime(order_created_date, '%Y-%m') as report_period,
        bool_or(source_no < 4) as own, bool_or(source_no = 4) as acquired
    from ({ORDERS_BY_SOURCE})
    where buyer is not null and order_created_date is not null
    group by all
)
select report_period,
    count(*) filter (not acquired) as own_only,
    count(*) filter (not own) as acquired_only,
    count(*) filter (own and acquired) as both_sites,
    count(*) filter (buyer not in (select buyer from visits where own)) as new_audience
from visits
group by report_period
"""

SALES_BY_SOURCE = f"""
with orders as (
    select {ORDER_KEY}, strftime(order_created_date, '%Y-%m') as report_period,
        ['source1', 'source2', 'source3', 'external'][min(source_no)] as source_name,
        count(distinct source_no) as sources
    from ({ORDERS_BY_SOURCE})
    where {not_null_condition(ORDER_KEY)}
    group by {ORDER_KEY}
)
select report_period, source_name, count(*) as count_order,
    count(*) filter (sources > 1) as shared_orders, sum(product_price)::bigint as sales_money,
    (sales_money::decimal(25, 2) * 0.1)::decimal(25, 2) as platform_money,
    count(*) / sum(count(*)) over (partition by report_period) as order_share
from orders
group by report_period, source_name
"""

CUSTOMER_CROSSWALK = " union all ".join(
    f"""
    select '{table}' as source_table, customer_id as source_customer_id,
        customer_name, customer_email, count(*) as source_rows,
        (select min(d.customer_id) from d_customer d
         where d.customer_name = s.customer_name and d.customer_email = s.customer_email)
            as warehouse_customer_id
    from {table} s
    where customer_id is not null
    group by customer_id, customer_name, customer_email
    """
    for table in (
        "src1_wide",
        "src2_orders_customers",
        "src3_customers",
        "ext_customers",
    )
)

# DuckDB's edit distance counts bytes, so check for a single code point edit explicitly.
PROBABLE_MATCHES = f"""
with pairs as (
    select e.customer_id as external_customer_id, w.customer_id as warehouse_customer_id,
        {_normalise_text_sql("e.customer_name")} as a, {_normalise_text_sql("w.customer_name")} as b
    from (from ext_customers anti join d_customer using (customer_name, customer_email)) e
    join d_customer w using (customer_birthday)
    where e.customer_id is not null
),
positions as (select *, unnest(range(greatest(length(a), length(b)))) as n from pairs)
select external_customer_id, warehouse_customer_id, min((a <> b)::int) as name_edits
from positions
where left(a, n) = left(b, n)
    and (a[n + 2:] = b[n + 2:] or a[n + 1:] = b[n + 2:] or a[n + 2:] = b[n + 1:])
group by all
"""

IDENTITY_CLUSTERS = f"""
with recursive mentions as (
    select {{'side': side, 'id': customer_id}} as account, customer_birthday as birthday,
        {_normalise_text_sql("customer_name")} as name, {_normalise_text_sql("customer_email")} as email
    from (
        select 1 as side, * from d_customer union all by name select 2 as side, * from ext_customers
    )
    where customer_id is not null
),
links as (
    select a.account, b.account as other from mentions a join mentions b using (email)
    union
    select a.account, b.account from mentions a join mentions b using (name, birthday)
),
reachable as (
    select account, account as other from mentions
    union
    select r.account, l.other from reachable r join links l on l.account = r.other
)
select ['warehouse', 'external'][account.side] as origin, account.id as customer_id,
    ['warehouse', 'external'][min(other).side] as person_origin, min(other).id as person_id,
    count(distinct other) as accounts
from reachable
group by account
"""

LOYALTY_TIERS = f"""
with ranked as (
    select customer_id, sum(customer_money_pay)::decimal(25, 2) as money,
        sum(platform_money)::decimal(25, 2) as platform_money,
        sum(count_order)::bigint as count_order, count(*) as active_months,
        rank() over (order by sum(customer_money_pay) desc) as spend_rank, count(*) over () as n
    from ({CUSTOMER_REPORT})
    where report_period between '2024-01' and '2024-12'
    group by customer_id
)
select * exclude (n),
    case when 100 * (spend_rank - 1) < 5 * n then 'gold'
        when 100 * (spend_rank - 1) < 20 * n then 'silver'
        when 100 * (spend_rank - 1) < 50 * n then 'bronze'
        else 'basic' end as tier
from ranked
"""

RFM_SCORES = f"""
with customers as (
    select customer_id, (date '2025-01-01' - max(order_created_date))::int as recency_days,
        count(*) as count_order, sum(price)::bigint as money
    from ({_DATED_ORDERS})
    where order_created_date < date '2025-01-01'
    group by customer_id
)
select *,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as r_score,
    (1 + 5 * (rank() over (order by count_order) - 1) // count(*) over ())::int as f_score,
    (1 + 5 * (rank() over (order by money) - 1) // count(*) over ())::int as m_score
from customers
"""

PURCHASE_STREAKS = f"""
with active as (
    select customer_id, month, report_period, count(*) as orders,
        month - interval 1 month is distinct from
            lag(month) over (partition by customer_id order by month) as begins
    from ({_DATED_ORDERS})
    where order_status = 'done'
    group by customer_id, month, report_period
),
streaks as (
    select customer_id, min(report_period) as first_period, max(report_period) as last_period,
        count(*)::int as months, sum(orders)::bigint as count_order
    from (select *, sum(begins::int) over (partition by customer_id order by month) n from active)
    group by customer_id, n
)
select *,
    row_number() over (partition by customer_id order by months desc, first_period desc) = 1
        as is_longest
from streaks
"""

COHORT_RETENTION = f"""
with orders as (
    select *, min(month) over (partition by customer_id) as cohort from ({_DATED_ORDERS})
),
sizes as (select cohort, count(distinct customer_id) as cohort_size from orders group by cohort)
select strftime(cohort, '%Y-%m') as cohort_period,
    date_diff('month', cohort, month)::int as months_since, cohort_size,
    count(distinct customer_id) as active_customers, active_customers / cohort_size as retention,
    sum(price)::bigint as money,
    ((sum(sum(price)) over (partition by cohort order by month))::decimal(25, 2) * 0.1)
        ::decimal(25, 2) as platform_money_to_date
from orders join sizes using (cohort)
group by cohort, month, cohort_size
"""

_MONTH_SERIES = (
    "unnest(generate_series(min(month), max(month), interval 1 month))::date as month"
)

SPEND_TRENDS = f"""
with orders as ({_DATED_ORDERS}),
months as (
    select customer_id, strftime(month, '%Y-%m') as report_period, count(order_id) as count_order,
        coalesce(sum(price), 0)::bigint as money
    from (select customer_id, {_MONTH_SERIES} from orders group by customer_id)
    left join orders using (customer_id, month)
    group by customer_id, month
)
select *, money - lag(money) over w as money_change,
    money + lag(money, 1, 0) over w + lag(money, 2, 0) over w as money_3_months,
    (sum(money) over w)::bigint as money_to_date
from months
window w as (partition by customer_id order by report_period)
"""

LIFECYCLE_FLOWS = f"""
with active as (
    select distinct customer_id, month, min(month) over (partition by customer_id) as first_month
    from ({_DATED_ORDERS})
),
just_before as (
    select customer_id, (month + interval 1 month)::date as month, true as was_active from active
)
select strftime(month, '%Y-%m') as report_period, count(first_month) as active_customers,
    count(*) filter (first_month = month) as new_customers,
    count(first_month) filter (was_active) as retained_customers,
    count(*) filter (first_month < month and was_active is null) as returned_customers,
    count(*) filter (first_month is null and was_active) as lapsed_customers
from (select {_MONTH_SERIES} from active)
left join (from active full join just_before using (customer_id, month)) using (month)
group by month
"""

CATEGORY_AFFINITY = """
select customer_id, product_type, count(*) as count_order,
    count(*) / sum(count(*)) over (partition by customer_id) as customer_share,
    customer_share / (sum(count(*)) over (partition by product_type) / sum(count(*)) over ())
        as lift
from f_order join d_product using (product_id)
where product_type is not null
group by customer_id, product_type
"""

CATEGORY_SHIFTS = f"""
select from_category, to_category, count(*) as shifts, count(distinct customer_id) as customers,
    count(*) / sum(count(*)) over (partition by from_category) as share
from (
    select customer_id, top_product_category as to_category,
        lag(top_product_category) over (partition by customer_id order by report_period)
            as from_category
    from ({CUSTOMER_REPORT})
)
where from_category is not null
group by from_category, to_category
"""

AGE_BAND_INTERESTS = """
with aged as (
    select customer_id, product_type, product_price,
        floor((strftime(order_created_date, '%Y%m%d')::int
            - strftime(customer_birthday, '%Y%m%d')::int) / 10000)::int as age
    from f_order join d_customer using (customer_id) join d_product using (product_id)
    where product_type is not null
)
select age_band, product_type, count(*) as count_order,
    count(distinct customer_id) as count_customer, sum(product_price)::bigint as sales_money
from (select *, if(age between 0 and 99, age // 10 * 10, -1) as age_band from aged)
group by cube (age_band, product_type)
"""

BEST_SELLERS = f"""
select report_period, product_type, product_id,
    (row_number() over (chart order by count(*) desc, product_id))::int as sales_rank,
    product_name, count(*) as count_order, count(distinct customer_id) as count_customer,
    count(*) / sum(count(*)) over chart as order_share
from ({_DATED_ORDERS})
where product_type is not null
group by report_period, product_type, product_id, product_name
window chart as (partition by report_period, product_type)
qualify sales_rank <= 10
"""

PRICE_HISTORY = f"""
select min(product_id) as product_id, product_name, product_price,
    lag(product_price) over (article order by min(order_created_date), product_price)
        as previous_price,
    count(*) as count_order,
    min(order_created_date) as first_order_date, max(order_created_date) as last_order_date
from ({_DATED_ORDERS})
where {not_null_condition("product_name, product_description, product_price")}
group by product_name, product_description, product_price
window article as (partition by product_name, product_description)
qualify count(*) over article > 1
"""

BOUGHT_TOGETHER = """
with purchases as (
    select *, count(*) over (partition by product_id) as buyers
    from (select distinct customer_id, product_id from f_order)
)
select a.product_id, b.product_id as related_product_id,
    (row_number() over (partition by a.product_id order by count(*) desc, b.product_id))::int
        as related_rank,
    count(*) as common_buyers, count(*) / (a.buyers + b.buyers - count(*)) as jaccard
from purchases a join purchases b on a.customer_id = b.customer_id and a.product_id <> b.product_id
group by a.product_id, b.product_id, a.buyers, b.buyers
having count(*) >= 3
qualify related_rank <= 10
"""

BASKET_RULES = f"""
with recursive contents as materialized (
    select distinct dense_rank() over (order by customer_id, order_created_date) as basket,
        product_type as item
    from ({_DATED_ORDERS})
    where product_type is not null
),
total as (select count(distinct basket) as n from contents),
subsets as (
    select basket, [item] as items from contents
    union all
    select basket, list_append(items, item) from subsets join contents using (basket)
    where item > items[-1]
),
frequent as materialized (
    select items, count(*) as baskets from subsets
    group by items
    having count(*) >= 2 and 500 * count(*) >= (select n from total)
),
rules as (
    select list_filter(items, lambda item: item <> consequent) as antecedent, consequent, baskets
    from (select *, unnest(items) as consequent from frequent)
)
select antecedent, consequent, r.baskets, r.baskets / a.baskets as confidence,
    confidence / (c.baskets / (select n from total)) as lift
from rules r join frequent a on a.items = antecedent join frequent c on c.items = [consequent]
where 10 * r.baskets >= a.baskets
"""

WINBACK_AUDIENCE = f"""
with orders as (select * from ({_DATED_ORDERS}) where has_product),
favourites as (
    select customer_id, product_type from orders
    where product_type is not null
    group by customer_id, product_type
    qualify row_number() over (partition by customer_id order by count(*) desc, product_type) = 1
),
recent as (
    select product_type, product_id, count(*) as sold from orders
    where order_created_date >= date '2024-07-01'
    group by all
),
offers as (
    select customer_id, first(product_id order by sold desc, product_id) as offer_product_id
    from favourites join recent using (product_type)
    anti join orders using (customer_id, product_id)
    group by customer_id
)
select customer_id, customer_email, count_order, last_order_date,
    product_type as favourite_category, offer_product_id
from (
    select customer_id, count(*) as count_order, max(order_created_date) as last_order_date
    from orders group by customer_id
)
join d_customer using (customer_id)
left join favourites using (customer_id)
left join offers using (customer_id)
where count_order >= 3 and last_order_date < date '2024-07-01' and trim(customer_email, ' ') <> ''
"""

DAILY_BACKLOG = f"""
select day::date as backlog_date, product_type, count(*) as open_orders,
    sum(price)::bigint as open_money
from ({_DATED_ORDERS})
join generate_series(date '2024-01-01', date '2024-12-31', interval 1 day) days(day)
    on day >= order_created_date
where has_product and coalesce(
    day < order_completion_date, order_status in ('created', 'in progress', 'delivery')
)
group by all
"""

OVERDUE_ORDERS = """
with finished as (
    select craftsman_id, order_completion_date - order_created_date as days from f_order
    where order_status = 'done' and order_completion_date >= order_created_date
),
waiting as (
    select order_id, craftsman_id, customer_id, order_status,
        (date '2025-01-01' - order_created_date)::int as age_days,
        coalesce(own_days, (select median(days) from finished)) as usual_days
    from f_order
    left join (
        select craftsman_id, median(days) as own_days from finished
        group by craftsman_id having count(*) >= 5
    ) using (craftsman_id)
    where order_status in ('created', 'in progress', 'delivery')
)
select * from waiting where age_days > 2 * usual_days
"""

# The next four queries return exact values that the Spark jobs approximate or use as input.

SORTED_DURATIONS = f"""
select product_type, report_period,
    list_sort(list(order_completion_date - order_created_date)) as days
from ({_DATED_ORDERS})
where has_product and order_completion_date is not null
group by all
"""

EXACT_BUYER_REACH = f"""
with orders as (select * from ({_DATED_ORDERS}) where product_type is not null)
select m.product_type, m.report_period, count(*) filter (o.month = m.month) as count_order,
    count(distinct customer_id) filter (o.month = m.month) as buyers,
    count(distinct customer_id) as buyers_12_months
from (select distinct product_type, report_period, month from orders) m
join orders o
    on o.product_type = m.product_type and date_diff('month', o.month, m.month) between 0 and 11
group by all
"""

ORDERS_PER_KEY = " union all ".join(
    f"select '{kind}' as key_kind, {kind}_id as key_id, count(*) from f_order group by all"
    for kind in ("customer", "craftsman", "product")
)

CRAFTSMAN_SEQUENCES = """
select list(craftsman_id order by order_created_date, order_id) as craftsmen
from f_order
where order_created_date is not null
group by customer_id
"""
