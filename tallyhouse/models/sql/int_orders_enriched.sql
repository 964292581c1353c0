select o.order_id, o.customer_id, o.order_status, o.sales_channel, o.currency, o.ordered_at,
    o.updated_at as order_updated_at,
    l.* exclude (order_id, changed_at),
    coalesce(p.payment_attempt_count, 0) as payment_attempt_count,
    coalesce(p.successful_payment_count, 0) as successful_payment_count,
    coalesce(p.successful_paid_amount, 0) as successful_paid_amount,
    p.latest_payment_status,
    greatest(o.updated_at, o.source_loaded_at, l.changed_at, p.payment_updated_at) as source_updated_at
from (${stg_orders}) o
join (
    select order_id,
        cast(count(*) as int) as order_line_count,
        cast(sum(quantity) as int) as units,
        cast(sum(returned_quantity) as int) as returned_quantity,
        cast(sum(columns('_amount|net_sales|revenue|^cost|margin')) as decimal(14, 2)),
        max(source_updated_at) as changed_at
    from (${fct_order_items})
    group by order_id
) l on l.order_id = o.order_id
left join (${int_payments_by_order}) p on p.order_id = o.order_id
