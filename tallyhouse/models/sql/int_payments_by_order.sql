select p.order_id,
    cast(count(p.payment_id) as int) as payment_attempt_count,
    cast(count_if(p.payment_status = 'succeeded') as int) as successful_payment_count,
    cast(sum(if(p.payment_status = 'succeeded', p.amount, 0)) as decimal(14, 2)) as successful_paid_amount,
    last(p.payment_status order by greatest(p.updated_at, p.source_loaded_at), p.payment_id) as latest_payment_status,
    greatest(max(p.updated_at), max(p.source_loaded_at)) as payment_updated_at
from (${stg_payments}) p
group by all
