with sales as (${sales}),
bought as (
    select s.customer_id, count(distinct i.product_id) as products, sum(i.return_event_count) as return_events
    from sales s join (${fct_order_items}) i on i.order_id = s.order_id
    group by all
)
select c.customer_id, c.email, c.country_code, c.acquisition_channel,
    cast(count(s.order_id) as int) as total_orders,
    cast(coalesce(sum(s.units), 0) as int) as total_units,
    cast(coalesce(sum(s.returned_quantity), 0) as int) as returned_quantity,
    cast(coalesce(sum(s.gross_amount), 0) as decimal(16, 2)) as gross_sales,
    cast(coalesce(sum(s.discount_amount), 0) as decimal(16, 2)) as discounts,
    cast(coalesce(sum(s.net_sales), 0) as decimal(16, 2)) as net_sales,
    cast(coalesce(sum(s.refund_amount), 0) as decimal(16, 2)) as refunds,
    cast(coalesce(sum(s.post_refund_revenue), 0) as decimal(16, 2)) as post_refund_revenue,
    cast(coalesce(sum(s.margin), 0) as decimal(16, 2)) as margin,
    cast(coalesce(round((sum(s.post_refund_revenue) * 100)::bigint / count(*)), 0)::bigint * 0.01
        as decimal(16, 2)) as average_order_value,
    min(s.order_date) as first_order_date,
    max(s.order_date) as latest_order_date,
    cast(date '2026-01-05' - max(s.order_date) as int) as recency_days,
    total_orders as frequency,
    cast(count(*) filter (s.discount_amount > 0) as int) as discounted_order_count,
    cast(count(*) filter (s.refund_amount > 0) as int) as returned_order_count,
    cast(coalesce(max(b.products), 0) as int) as distinct_products_purchased,
    cast(coalesce(max(b.return_events), 0) as int) as return_event_count,
    cast(coalesce(round(10000 * sum(s.returned_quantity) / nullif(sum(s.units), 0)), 0)::bigint * 0.0001
        as decimal(10, 4)) as unit_return_rate
from (${dim_customers}) c
left join sales s on s.customer_id = c.customer_id
left join bought b on b.customer_id = c.customer_id
group by 1, 2, 3, 4
