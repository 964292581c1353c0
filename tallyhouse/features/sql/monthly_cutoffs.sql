select prediction_cutoff_date as cutoff, dataset_observation_end_date as last_day from (${ml_prediction_cutoffs})
