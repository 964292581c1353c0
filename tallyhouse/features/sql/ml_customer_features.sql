with cutoffs as (${monthly_cutoffs})
select * from (${features_at_cutoffs})
