select method as payment_method,
    count(*) as order_count,
    cast(sum(attempts) as bigint) as attempt_count,
    count(*) filter (status = 'failed') as first_failed,
    count(*) filter (status = 'failed' and was_paid) as recovered,
    cast(coalesce(round(10000 * recovered / nullif(first_failed, 0)), 0)::bigint * 0.0001
        as decimal(10, 4)) as recovery_rate
from (
    select first(payment_method order by attempted_at, payment_id) as method,
        first(payment_status order by attempted_at, payment_id) as status,
        count(*) as attempts,
        bool_or(payment_status = 'succeeded') as was_paid
    from (${stg_payments})
    group by order_id
)
group by 1
