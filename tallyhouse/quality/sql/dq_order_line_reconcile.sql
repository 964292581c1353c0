with order_amounts as (
    unpivot (select order_id, columns('_amount|net_sales|revenue|cost|margin') from (${fct_orders_incremental}))
    on columns(* exclude (order_id)) into name measure value amount
),
line_amounts as (
    unpivot (
        with ${sources_after_feeds}
        select order_id, columns('_amount|net_sales|revenue|^cost|margin') from (${fct_order_items})
    ) on columns(* exclude (order_id)) into name measure value amount
)
select order_id, measure, cast(o.amount as decimal(16, 2)) as order_value,
    cast(sum(l.amount) as decimal(16, 2)) as line_value
from order_amounts o
join line_amounts l using (order_id, measure)
group by order_id, measure, o.amount
having abs(o.amount - sum(l.amount)) > 0.01
