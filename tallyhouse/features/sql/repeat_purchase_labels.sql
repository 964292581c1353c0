with cutoffs as (${monthly_cutoffs}), ${events_at_cutoffs}
select c.cutoff as prediction_cutoff_date, o.customer_id,
    cast(count(distinct o.order_id) as int) as purchase_count, min(o.day) as first_purchase_date
from cutoffs c
join dated_orders o on o.day between c.cutoff + 1 and c.cutoff + 30
join dated_payments p on p.order_id = o.order_id and greatest(p.day, p.updated) <= c.cutoff + 30
where o.order_status in ('paid', 'completed') and p.payment_status = 'succeeded'
group by 1, 2
