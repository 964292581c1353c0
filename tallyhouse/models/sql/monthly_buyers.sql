-- The exact counts that the sketches estimate.
select cast(date_trunc('month', order_date) as date) as order_month,
    coalesce(sales_channel, 'ALL') as sales_channel,
    count(*) as order_count,
    count(distinct customer_id) as customers
from (${sales}) s
group by grouping sets ((order_month, s.sales_channel), (order_month))
