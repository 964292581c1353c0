with cutoffs as (${monthly_cutoffs}), ${events_at_cutoffs}
select cutoff as prediction_cutoff_date, count(*) as order_count,
    cast(sum(revenue) as decimal(20, 2)) as known_revenue,
    cast(sum(later_refunds) as decimal(20, 2)) as later_refunds,
    count(*) filter (later_returns > 0) as affected_orders
from known_orders
group by 1
