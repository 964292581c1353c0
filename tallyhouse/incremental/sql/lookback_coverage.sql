with stored as (${fct_orders}),
orders as (
    select f is distinct from s as has_changed, f.order_id is null as is_gone,
        (select epoch_us(max(source_updated_at)) from stored) - epoch_us(f.source_updated_at) as age
    from (${fct_orders_after_feeds}) f
    full join stored s on s.order_id = f.order_id
)
select days as lookback_days,
    (select count(*) from orders where has_changed) as orders_changed,
    (select count(*) from orders where not is_gone and coalesce(age, 0) <= days * 86400000000) as orders_reprocessed,
    (select count(*) from orders where is_gone or has_changed and age > days * 86400000000) as orders_missed
from (select unnest([0, 1, 3, 7, 14, 30]) as days)
