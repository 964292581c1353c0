select batch_no,
    case
        when load_seq not in (select load_seq from delta_payments where columns(*) is not null) then 'null_value'
        when payment_method not in ('card', 'paypal', 'bank_transfer') then 'bad_code'
        when payment_status not in ('pending', 'succeeded', 'failed') then 'bad_code'
        when amount < 0 then 'negative_amount'
        else 'accepted'
    end as outcome,
    count(*) as deliveries,
    cast(coalesce(sum(amount), 0) as decimal(20, 2)) as total_amount
from (select distinct on (load_seq) * from delta_payments)
group by 1, 2
