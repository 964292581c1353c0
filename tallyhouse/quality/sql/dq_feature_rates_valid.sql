select customer_id, prediction_cutoff_date, columns('_rate')
from (${ml_customer_features})
where least(*columns('_rate')) < 0 or greatest(*columns('_rate')) > 1
