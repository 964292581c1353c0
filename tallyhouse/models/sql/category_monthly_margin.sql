select cast(date_trunc('month', s.order_date) as date) as order_month, p.category,
    count(distinct s.order_id) as order_count,
    cast(sum(i.quantity) as bigint) as units,
    cast(sum(i.net_sales) as decimal(20, 2)) as net_sales,
    cast(sum(i.refund_amount) as decimal(20, 2)) as refunds,
    cast(sum(i.post_refund_revenue) as decimal(20, 2)) as post_refund_revenue,
    cast(sum(i.margin) as decimal(20, 2)) as margin
from (${sales}) s
join (${fct_order_items}) i on i.order_id = s.order_id
join (${dim_products}) p on p.product_id = i.product_id
group by 1, 2
