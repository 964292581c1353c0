select prediction_cutoff_date, ${confusion_columns}
from (select *, 30 / (30 + days_since_last_order) as probability from (${ml_customer_training_dataset}))
group by 1
