select coalesce(s.order_id, f.order_id) as order_id,
    case when s.order_id is null then 'missing' when f.order_id is null then 'leftover' else 'outdated' end as drift,
    s.source_updated_at as stored_updated_at, f.source_updated_at as fresh_updated_at,
    s.post_refund_revenue as stored_revenue, f.post_refund_revenue as fresh_revenue
from (${fct_orders_incremental}) s
full join (${fct_orders_after_feeds}) f on f.order_id = s.order_id
where s is distinct from f
