with cutoffs as (select cast(timezone('UTC', max(ordered_at)) as date) as cutoff, cutoff as last_day from raw_orders)
select customer_id, prediction_cutoff_date as scoring_date, columns('days|_30d|_90d|lifetime')
from (${features_at_cutoffs})
