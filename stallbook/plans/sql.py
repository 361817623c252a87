"""DuckDB reference queries that the tests use to verify the results of multi-job pipelines."""

from itertools import pairwise

from stallbook.reports.sql import (
    CUSTOMER_REPORT,
    EARLIER_CUSTOMER_REPORT,
    craftsman_report,
    customer_report,
    marketplace_report,
    run_counts,
)
from stallbook.sources.sql import DELIVERED_ORDERS
from stallbook.warehouse.sql import (
    MERGED_CUSTOMERS,
    RUN_TIME,
    TABLES,
    after_deliveries,
    after_load,
    flat_orders,
)

# Excludes the columns that hold surrogate ids generated by the load.
_LOADED_REPORT = f"""
select if(customer_id in (select customer_id from d_customer), customer_id, null)
        as prior_customer_id,
    * exclude (customer_id, top_craftsman_id_customer)
from ({customer_report(flat_orders("new_"))})
"""

REPORT_AFTER_LOAD = after_load(_LOADED_REPORT)
REPORT_AFTER_DELIVERIES = after_load(_LOADED_REPORT, DELIVERED_ORDERS)


def daily_report_changes(num_deliveries: int) -> str:
    """Build SQL that diffs fully rebuilt reports after each of the first ``num_deliveries``."""
    reports = {
        "customer": (customer_report, "customer_id"),
        "craftsman": (craftsman_report, "craftsman_id"),
        "marketplace": (marketplace_report, "0"),
    }
    versions = " union all ".join(
        f"""
        select {day} as version, '{name}' as report_name, report_period, {owner_expr} as owner,
            count_order, count_order_done, platform_money, to_json(r) as content
        from (
            select columns(lambda name: name <> 'top_craftsman_id_customer')
            from ({build_report_sql(flat_orders(f"day{day}_"))})
        ) r
        """
        for day in range(num_deliveries + 1)
        for name, (build_report_sql, owner_expr) in reports.items()
    )
    return after_deliveries(
        f"""
        select arrival_date, report_name, report_period,
            count(*) filter (old is null) as rows_inserted,
            count(*) filter (old <> new.content) as rows_changed,
            count(*) filter (new is null) as rows_removed,
            count(new) as report_rows,
            coalesce(sum(new.count_order), 0)::bigint as count_order,
            coalesce(sum(new.count_order_done), 0)::bigint as count_order_done,
            coalesce(sum(new.platform_money), 0)::decimal(25, 2) as platform_money
        from (
            select arrival_date, report_name, report_period, owner,
                any_value(content) filter (version < day) as old,
                any_value(v) filter (version = day) as new
            from ({versions}) v join days on version in (day - 1, day)
            group by all
        )
        group by all
        """,
        num_deliveries,
    )


REPORT_AFTER_REPAIR = f"""
with merged as ({MERGED_CUSTOMERS}),
new_d_craftsman as (from d_craftsman),
new_d_product as (from d_product),
new_d_customer as (from d_customer anti join merged on customer_id = removed_id),
new_f_order as (
    select f.* replace (coalesce(kept_id, customer_id) as customer_id)
    from f_order f left join merged on customer_id = removed_id
)
select * from ({customer_report(flat_orders("new_"))})
"""

_CATCH_UP_BOUNDS = (
    "1900-01-01",
    "2024-10-01",
    "2024-11-01",
    "2024-12-01",
    "9999-12-31",
)

CATCH_UP_COUNTS = " union all ".join(
    f"""
    select {run_number}::int as run_no, * exclude (rows_refused)
    from ({run_counts(f"timestamp '{since}'", f"timestamp '{until}'")})
    """ for run_number, (since, until) in enumerate(pairwise(_CATCH_UP_BOUNDS), start=1)
)

RESTARTED_LOAD_COUNTS = after_load(
    " union all ".join(
        f"""
        select '{stage}' as stage, '{table}' as table_name, count(*) as row_count,
            count(distinct {entity}_id) as distinct_ids,
            count(*) - count(prior_id) as rows_inserted,
            count(*) filter (load_dttm = {RUN_TIME}) as rows_stamped
        from new_{table}
        """
        for stage in ("after_restart", "after_repeat")
        for entity, table in TABLES.items()
    )
)

RESTARTED_REPORT_TOTALS = " union all ".join(
    f"""
    select unnest({stages}) as stage, report_period, count(*) as report_rows,
        sum(count_order)::bigint as count_order,
        sum(customer_money_pay)::decimal(25, 2) as customer_money_pay
    from ({report_sql})
    group by report_period
    """
    for stages, report_sql in (
        (["first_run", "after_stop"], EARLIER_CUSTOMER_REPORT),
        (["after_restart", "after_repeat"], CUSTOMER_REPORT),
    )
)
