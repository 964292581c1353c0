select customer_id, prediction_cutoff_date, split, repeat_purchase_30d from (${split_dataset})
