-- The exact metrics that the histogram estimates.
with scores as (
    select prediction_cutoff_date as part, lifetime_revenue_before_cutoff as score, repeat_purchase_30d as label
    from (${ml_customer_training_dataset})
)
select part as prediction_cutoff_date, * exclude (part) from (${ranking_of_scores})
