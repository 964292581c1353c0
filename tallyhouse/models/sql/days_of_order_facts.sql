-- Daily sales over a relation `order_facts`, which the including statement defines.
select concat(order_date, '-', sales_channel) as daily_sales_key, *
from (
    select cast(timezone('UTC', f.ordered_at) as date) as order_date, f.sales_channel,
        cast(count(f.order_id) as int) as order_count,
        cast(count(distinct f.customer_id) as int) as unique_customers,
        cast(sum(f.units) as int) as units,
        cast(sum(f.gross_amount) as decimal(16, 2)) as gross_sales,
        cast(sum(f.discount_amount) as decimal(16, 2)) as discounts,
        cast(sum(f.refund_amount) as decimal(16, 2)) as refunds,
        cast(sum(columns(['post_refund_revenue', 'margin'])) as decimal(16, 2))
    from order_facts f
    where f.order_status in ('paid', 'completed')
    group by 1, 2
)
