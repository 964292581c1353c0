select prediction_cutoff_date, observation_end_date, dataset_observation_end_date,
    cast(dataset_observation_end_date - observation_end_date as int) as spare_days,
    count(*) as rows_checked, if(spare_days < 0, count(*), 0) as rows_failing
from (${ml_customer_training_dataset})
group by 1, 2, 3
