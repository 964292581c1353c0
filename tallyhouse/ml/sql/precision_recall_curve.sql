select *, tp / (tp + fp) as "precision", tp / greatest(max(tp) over (), 1) as recall,
    fp / greatest(max(fp) over (), 1) as false_positive_rate
from (
    select distinct lifetime_revenue_before_cutoff as threshold,
        count(*) filter (repeat_purchase_30d = 1) over at_least as tp,
        count(*) filter (repeat_purchase_30d = 0) over at_least as fp
    from (${ml_customer_training_dataset})
    window at_least as (order by lifetime_revenue_before_cutoff desc)
)
