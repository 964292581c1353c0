select c.country_code, c.acquisition_channel,
    count(*) as customers,
    count(*) filter (c.total_orders > 0) as buyers,
    count(*) filter (c.total_orders > 1) as repeat_buyers,
    cast(sum(c.total_orders) as bigint) as total_orders,
    cast(sum(c.post_refund_revenue) as decimal(20, 2)) as post_refund_revenue,
    cast(coalesce(round((sum(c.post_refund_revenue) * 100)::bigint / nullif(sum(c.total_orders), 0)), 0)::bigint * 0.01
        as decimal(16, 2)) as average_order_value
from (${mart_customer_360}) c
group by 1, 2
