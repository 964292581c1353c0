select distinct on (o.order_id) o.order_id, o.customer_id, p.payment_id,
    greatest(p.attempted_at, p.updated_at) as confirmed_at,
    cast(timezone('UTC', greatest(o.ordered_at, o.updated_at, confirmed_at)) as date) as qualifies_from
from (${stg_orders}) o
join (${stg_payments}) p on p.order_id = o.order_id
where o.order_status in ('paid', 'completed') and p.payment_status = 'succeeded'
order by confirmed_at, p.payment_id
