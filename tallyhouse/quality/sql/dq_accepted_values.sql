with codes as (
    select country_code, acquisition_channel from raw_customers
    union all by name select category from raw_products
    union all by name select order_status, sales_channel, currency from raw_orders
    union all by name select payment_method, payment_status from raw_payments
    union all by name select return_reason from raw_returns
)
select 'raw_' || source as table_name, column_name, bad_value, count(*) as occurrences
from (unpivot codes on columns(*) into name column_name value bad_value)
join (${code_lists}) l using (column_name)
where not list_contains(l.codes, bad_value)
group by all
