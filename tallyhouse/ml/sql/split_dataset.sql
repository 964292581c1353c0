-- The training rows with their split, features and label.
select customer_id, prediction_cutoff_date,
    coalesce(['test', 'validation'][dense_rank() over (order by prediction_cutoff_date desc)], 'train') as split,
    columns('days|last_30d|_90d|lifetime'), repeat_purchase_30d
from (${ml_customer_training_dataset})
