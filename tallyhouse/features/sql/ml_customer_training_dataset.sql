select f.*, f.prediction_cutoff_date + 30 as observation_end_date,
    cast(l.purchase_count is not null as int) as repeat_purchase_30d
from (${ml_customer_features}) f
left join (${repeat_purchase_labels}) l using (customer_id, prediction_cutoff_date)
