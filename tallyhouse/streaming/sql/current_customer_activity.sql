with ${sources_after_feeds}
select customer_id, cast(count(*) as int) as total_orders,
    cast(timezone('UTC', min(ordered_at)) as date) as first_order_date,
    cast(timezone('UTC', max(ordered_at)) as date) as latest_order_date
from (${stg_orders})
where order_status in ('paid', 'completed')
group by 1
